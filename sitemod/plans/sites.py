"""Site summary jobs over the staged reads table.

Each statistic job is a projection of the same single aggregation; Catalyst
prunes the statistics (and scan columns) a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitemod.operators import features as feat
from sitemod.operators.ordering import number_rows
from sitemod.operators.statistics import (
    approx_site_medians,
    exact_site_medians,
    site_keys,
    site_read_count,
    site_statistics,
)
from sitemod.schema import (
    MEASURES,
    READ_COUNT,
    SEQUENCE_FLAGS,
    SITE_KEYS,
)
from sitemod.plans.sql import KEYS, flag_columns, site_stats_select
from sitemod.schema import SHORTLIST_STATS
from sitemod.sources import tables

# Reference SQL: what each site job returns, over the site_reads view.
SITE_MEAN_SQL = site_stats_select(["mean"], count=False)
SITE_MEDIAN_SQL = site_stats_select(["median"], count=False)
SITE_MIN_SQL = site_stats_select(["min"], count=False)
SITE_MAX_SQL = site_stats_select(["max"], count=False)
SITE_STD_SQL = site_stats_select(["std"], count=False)
SITE_LAST_SQL = site_stats_select(["last"], count=False)
SITE_READ_COUNT_SQL = f"SELECT {KEYS}, CAST(count(*) AS BIGINT) AS read_count FROM site_reads GROUP BY {KEYS}"
MERGE_SITE_STATISTICS_SQL = site_stats_select(["mean", "median", "min", "max", "std", "last"], count=True)
DISTINCT_SITES_SQL = f"SELECT DISTINCT {KEYS} FROM site_reads"
SPLIT_KMER_SQL = (
    f"SELECT {KEYS}, substr(kmer, 1, 1) AS first_base, "
    "CASE WHEN length(kmer) >= 2 THEN substr(kmer, 2, length(kmer) - 2) ELSE '' END AS middle, "
    "CASE WHEN length(kmer) >= 2 THEN substr(kmer, length(kmer), 1) ELSE '' END AS last_base "
    f"FROM ({DISTINCT_SITES_SQL})"
)
MOTIF_FLAGS_SQL = f"SELECT {KEYS}, {', '.join(flag_columns()[:18])} FROM ({DISTINCT_SITES_SQL})"
FLANK_ONE_HOT_SQL = f"SELECT {KEYS}, {', '.join(flag_columns()[18:])} FROM ({DISTINCT_SITES_SQL})"
SEQUENCE_FEATURES_SQL = f"SELECT {KEYS}, {', '.join(flag_columns())} FROM ({DISTINCT_SITES_SQL})"
SHORTLIST_FEATURES_SQL = (
    f"SELECT sample, transcript_id, kmer, transcript_position, {', '.join(SHORTLIST_STATS)}, read_count, "
    f"{', '.join(flag_columns())} FROM ({MERGE_SITE_STATISTICS_SQL})"
)
ORDER_SITES_SQL = (
    f"SELECT {KEYS}, read_count, CAST(row_number() OVER (ORDER BY {KEYS}) AS BIGINT) AS site_rank "
    f"FROM ({SITE_READ_COUNT_SQL}) ORDER BY site_rank"
)


def _one_stat(spark: SparkSession, tables_dir: str, stat: str) -> DataFrame:
    reads = tables.site_reads(spark, tables_dir)
    return site_statistics(reads, stats=[stat], with_count=False)


def site_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure over the reads of every site (missing values skipped)."""
    return _one_stat(spark, tables_dir, "mean")


def site_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each measure at every site; even counts average the middle two."""
    return _one_stat(spark, tables_dir, "median")


def exact_deep_site_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same medians by ranking values in bands, for tables where one site may hold most reads."""
    return exact_site_medians(tables.site_reads(spark, tables_dir))


def site_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_stat(spark, tables_dir, "min")


def site_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_stat(spark, tables_dir, "max")


def site_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population standard deviation of each measure at every site (one value gives 0)."""
    return _one_stat(spark, tables_dir, "std")


def site_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last non-missing value of each measure in file order (greatest read_idx), per column."""
    return _one_stat(spark, tables_dir, "last")


def site_read_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads per site, counting reads with missing measures and repeated rows."""
    return site_read_count(tables.site_reads(spark, tables_dir))


def merge_site_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 54 statistics and the read count in one row per site, from one aggregation."""
    return site_statistics(tables.site_reads(spark, tables_dir))


def site_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site ``stats`` map (54 statistics), read_count and ``flags`` map (26 sequence flags)."""
    return feat.site_features_map(feat.site_feature_columns(tables.site_reads(spark, tables_dir)))


def shortlist_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and the 40 model inputs, unscaled: sample, transcript_id, kmer, position, ..."""
    wide = feat.model_feature_columns(tables.site_reads(spark, tables_dir))
    return feat.shortlist(wide, keys_first=False)


def _distinct_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_keys(tables.site_reads(spark, tables_dir))


def split_kmer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First letter, middle letters and last letter of every site's kmer."""
    return feat.with_split_kmer(_distinct_sites(spark, tables_dir))


def motif_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the 18 DRACH motifs each site's middle letters contain."""
    return feat.with_motif_flags(_distinct_sites(spark, tables_dir))


def flank_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot first and last letters over A, C, G, T; other letters give zeros."""
    return feat.with_flank_flags(_distinct_sites(spark, tables_dir))


def sequence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 26 sequence flags of every site."""
    return feat.with_sequence_flags(_distinct_sites(spark, tables_dir)).select(*SITE_KEYS, *SEQUENCE_FLAGS)


def order_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with read counts in output order, with their 1-based rank in that order."""
    counts = site_read_count(tables.site_reads(spark, tables_dir))
    return number_rows(counts, SITE_KEYS, "site_rank").sortWithinPartitions("site_rank")


def approx_site_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of every measure at every site, from bounded quantile summaries."""
    reads = tables.site_reads(spark, tables_dir)
    out = approx_site_medians(reads)
    return out.select(*SITE_KEYS, *[f"{m}_median_approx" for m in MEASURES], READ_COUNT)
