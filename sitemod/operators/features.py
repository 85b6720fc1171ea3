"""Site feature tables: full summary, sequence flags, the model shortlist and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemod.functions.sequence import (
    flank_flag_columns,
    motif_flag_columns,
    sequence_flag_columns,
    split_kmer_columns,
)
from sitemod.operators.statistics import site_statistics
from sitemod.schema import (
    MODEL_INPUTS,
    READ_COUNT,
    SEQUENCE_FLAGS,
    SHORTLIST_STATS,
    SITE_KEYS,
    STAT_COLUMNS,
)


def with_sequence_flags(sites: DataFrame, kmer: str = "kmer") -> DataFrame:
    """Append the 26 sequence flags; the kmer itself stays as a key column."""
    return sites.withColumns(sequence_flag_columns(kmer))


def with_split_kmer(sites: DataFrame) -> DataFrame:
    return sites.withColumns(split_kmer_columns())


def with_motif_flags(sites: DataFrame) -> DataFrame:
    return sites.withColumns(motif_flag_columns())


def with_flank_flags(sites: DataFrame) -> DataFrame:
    return sites.withColumns(flank_flag_columns())


def site_feature_columns(reads: DataFrame, keys: list[str] = SITE_KEYS) -> DataFrame:
    """Wide site table: keys, the 54 statistics, read_count and the 26 flags.

    One aggregation computes everything; the flags are a projection of the
    key, so no join is needed.  Unused statistics are pruned by the optimizer
    together with the scan columns behind them.
    """
    return with_sequence_flags(site_statistics(reads, keys=keys))


MODEL_STATS = ["min", "std", "last"]


def model_feature_columns(reads: DataFrame, keys: list[str] = SITE_KEYS) -> DataFrame:
    """Site table with only what the model uses: min, std and last of each measure,
    read_count and the 26 flags (the shortlist then picks 12 of the statistics)."""
    return with_sequence_flags(site_statistics(reads, stats=MODEL_STATS, keys=keys))


def site_features_map(wide: DataFrame, keys: list[str] = SITE_KEYS) -> DataFrame:
    """Packed form of the wide table: ``stats`` and ``flags`` maps keyed by column name."""
    stats = F.create_map(*[x for c in STAT_COLUMNS for x in (F.lit(c), F.col(c))])
    flags = F.create_map(*[x for c in SEQUENCE_FLAGS for x in (F.lit(c), F.col(c))])
    return wide.select(*keys, stats.alias("stats"), F.col(READ_COUNT), flags.alias("flags"))


def shortlist(sites: DataFrame, extra: list[str] = (), keys_first: bool = True) -> DataFrame:
    """Keys and the 40 model inputs, in model order, chosen by name.

    With ``keys_first`` the columns are sample, transcript_id,
    transcript_position, kmer, then the 39 remaining inputs; otherwise
    sample, transcript_id, kmer, then all 40 inputs from transcript_position.
    """
    if keys_first:
        cols = SITE_KEYS + SHORTLIST_STATS + [READ_COUNT] + SEQUENCE_FLAGS
    else:
        cols = ["sample", "transcript_id", "kmer"] + MODEL_INPUTS
    return sites.select(*cols, *extra)


def feature_array(sites: DataFrame, inputs: list[str] = MODEL_INPUTS, keys: list[str] = SITE_KEYS,
                  extra: list[str] = ()) -> DataFrame:
    """The model inputs as one ordered ``array<double>`` column ``features``; null becomes 0.0."""
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in inputs])
    return sites.select(*keys, arr.alias("features"), *extra)
