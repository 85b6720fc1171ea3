"""Calls of modified sites: a score cut-off from held-out genes, applied to the study's cell lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sitemod.operators import model as mdl
from sitemod.operators.distributions import running_counts
from sitemod.plans import features as fplans
from sitemod.plans import ingest, scoring
from sitemod.plans.model import fold_rows, gene_folds, stored_site_model
from sitemod.schema import ROLE_TRAIN, SITE_KEYS
from sitemod.session import work_dir
from sitemod.sources import signals, tables


def heldout_scores(sites: DataFrame, k: int) -> DataFrame:
    """Every labelled site's score from the model that never saw its gene; ``sites`` have a ``fold`` below ``k``."""
    parts = []
    for fold in range(k):
        train_rows, test_rows = fold_rows(sites, fold)
        scored = mdl.score(mdl.train_classifier(train_rows), test_rows, keep=[*SITE_KEYS, "gene_id", "label"])
        parts.append(scored.withColumn("fold", F.lit(fold)))
    return reduce(DataFrame.unionByName, parts)


def best_threshold(scored: DataFrame) -> Row | None:
    """threshold, precision, recall and f1 of the cut-off with the highest F1; of several, the highest cut-off.

    None if no site is labelled modified.
    """
    positive = F.col("label").cast("long")
    values = scored.select(F.lit(0).alias("all"), F.col("score").alias("value"), positive.alias("pos"), (1 - positive).alias("neg"))
    ranked = running_counts(values, ["all"], ["pos", "neg"], bands_per_unit=10_000).where("pos_total > 0")
    hits, misses = (F.col(f"{n}_total") - F.col(f"{n}_upto") + F.col(n) for n in ("pos", "neg"))
    cuts = ranked.select(
        F.col("value").alias("threshold"), (hits / (hits + misses)).alias("precision"), (hits / F.col("pos_total")).alias("recall"),
        (2 * hits / (hits + misses + F.col("pos_total"))).alias("f1"),
    )
    return cuts.orderBy(F.desc("f1"), F.desc("threshold")).first()


def call_sites(scores: DataFrame, sheet: DataFrame, threshold: float) -> DataFrame:
    """Mean score of each cell line's samples at every site, and whether it reaches the threshold."""
    lines = sheet.where("cell_line IS NOT NULL").select("sample", "cell_line")
    mean = F.avg("score")
    return scores.join(F.broadcast(lines), "sample").groupBy("cell_line", "transcript_id", "transcript_position", "kmer").agg(
        F.count(F.lit(1)).alias("n_samples"), mean.alias("score"), F.lit(threshold).alias("threshold"), (mean >= threshold).alias("modified")
    )


def call_modified_sites(spark: SparkSession, tables_dir: str, k: int = 3, out_path: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """From signal files and labels to the modified sites of each cell line.

    Writes under ``out_path``: ``heldout`` (every held-out score with fold and label), ``threshold``
    (the cut-off with its precision and recall), and rejected lines of training and study files.
    Study samples have no part in the cut-off. Fails if the training sites hold one class only.
    """
    out_path = out_path or work_dir(spark, "calls")
    parsed = signals.parse_signal_lines(tables.lines_of_samples(spark, tables_dir, role=ROLE_TRAIN), keep=True)
    ingest.report_rejects(parsed.rejects, f"{out_path}/training_rejects")
    sites = fplans.keep(gene_folds(fplans.labelled_sites(parsed.reads, tables.label_info(spark, tables_dir)), k))
    heldout_scores(sites, k).write.parquet(f"{out_path}/heldout")
    best = best_threshold(spark.read.parquet(f"{out_path}/heldout"))
    if best is None:
        raise ValueError("no training site is labelled modified, so no threshold can be chosen")
    spark.createDataFrame([best]).write.parquet(f"{out_path}/threshold")
    # Read counts are scaled here, as in training.
    reads = scoring.study_reads(spark, tables_dir, f"{out_path}/staged")
    scores = mdl.score(stored_site_model(spark, tables_dir, model_path), fplans.sample_model_features(reads, scale_count=True), keep=SITE_KEYS)
    return call_sites(scores, tables.sample_sheet(spark, tables_dir), best["threshold"])
