"""Output projections of scored sites."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitemod.schema import SCORE_COLUMNS


def project_scores(scored: DataFrame) -> DataFrame:
    """Keep sample, transcript, position and score; the kmer is dropped.

    Two kmers at one position therefore give two rows with the same
    transcript and position, as the score files have always had.
    """
    return scored.select("sample", *SCORE_COLUMNS)
