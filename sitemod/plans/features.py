"""Feature jobs: standardised site values and model input rows.

Two scalings are offered:

* per dataset (single-dataset and training flows): all 55 site values,
  read count included, z-scored over the dataset's sites, then shortlisted;
* per sample (multi-sample flow): shortlist first, then the 12 statistics
  z-scored within the sample, read count left raw (or scaled on request).

Every site table that feeds both a per-sample aggregate and the rows it
scales is written once, so the reads are scanned and shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.operators import features as feat
from sitemod.operators import labels as lab
from sitemod.operators import scaling
from sitemod.schema import (
    FORMAT_GZIP,
    READ_COUNT,
    ROLE_TRAIN,
    SHORTLIST_STATS,
    SITE_KEYS,
    SITE_VALUES,
)
from sitemod.plans.sql import KEYS, flag_columns, site_stats_select, zscore_sql
from sitemod.schema import SEQUENCE_FLAGS, STAT_COLUMNS
from sitemod.session import checkpoint_root
from sitemod.sources import signals, tables

# Reference SQL over the site_reads view, with the window form of scaling.
_SITE_TABLE = (
    f"SELECT *, {', '.join(flag_columns())} "
    f"FROM ({site_stats_select(['mean', 'median', 'min', 'max', 'std', 'last'], count=True)})"
)
STANDARDIZE_DATASET_SQL = (
    f"SELECT {KEYS}, {', '.join(f'{zscore_sql(c)} AS {c}' for c in SITE_VALUES)} FROM ({_SITE_TABLE})"
)


def _per_sample_sql(scale_count: bool) -> str:
    count = f"{zscore_sql(READ_COUNT)} AS read_count" if scale_count else "read_count"
    stats = ", ".join(f"{zscore_sql(c)} AS {c}" for c in SHORTLIST_STATS)
    return f"SELECT {KEYS}, {stats}, {count}, {', '.join(SEQUENCE_FLAGS)} FROM ({_SITE_TABLE})"


STANDARDIZE_PER_SAMPLE_SQL = _per_sample_sql(False)
STANDARDIZE_PER_SAMPLE_WITH_COUNT_SQL = _per_sample_sql(True)
SCALING_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT sample, '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n_sites, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_pop(CAST({c} AS DOUBLE)) AS std FROM ({_SITE_TABLE}) GROUP BY sample"
    for c in STAT_COLUMNS + [READ_COUNT]
)
FEATURE_MATRIX_SQL = (
    f"SELECT {KEYS}, [CAST(transcript_position AS DOUBLE), "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in SHORTLIST_STATS + [READ_COUNT] + SEQUENCE_FLAGS)
    + f"] AS features FROM ({STANDARDIZE_PER_SAMPLE_SQL})"
)


def keep(df: DataFrame) -> DataFrame:
    """Write a site-level table that two branches of a plan read to the checkpoint folder.

    Nothing stays cached on executors, and a lost one costs no second scan of the reads.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


MODEL_SCALED = SHORTLIST_STATS + [READ_COUNT]


def dataset_model_features(reads: DataFrame) -> DataFrame:
    """Per-dataset model inputs: the 12 statistics and read_count z-scored over the dataset.

    A z-score depends on its own column only, so scaling just the 13 kept
    columns gives the same rows as scaling all 55 site values and then
    keeping 13, and lets Catalyst drop the unused statistics from the
    aggregation.
    """
    short = keep(feat.shortlist(feat.model_feature_columns(reads)))
    return scaling.standardize(short, MODEL_SCALED, cast_double=[READ_COUNT])


def sample_model_features(reads: DataFrame, scale_count: bool = False) -> DataFrame:
    """Per-sample features: shortlist, 12 statistics z-scored within the sample.

    ``read_count`` stays the raw count unless ``scale_count`` is set, in which
    case it is z-scored like the statistics (as training scales it).
    """
    short = keep(feat.shortlist(feat.model_feature_columns(reads)))
    cols = SHORTLIST_STATS + ([READ_COUNT] if scale_count else [])
    return scaling.standardize(short, cols, cast_double=[READ_COUNT] if scale_count else [])


def standardize_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 55 site values of the staged reads, z-scored within each sample."""
    wide = keep(feat.site_feature_columns(tables.site_reads(spark, tables_dir)))
    scaled = scaling.standardize(wide, SITE_VALUES, cast_double=[READ_COUNT])
    return scaled.select(*SITE_KEYS, *SITE_VALUES)


def standardize_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features per staged sample with read count left raw."""
    return sample_model_features(tables.site_reads(spark, tables_dir))


def standardize_per_sample_with_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features per staged sample with read count z-scored too."""
    return sample_model_features(tables.site_reads(spark, tables_dir), scale_count=True)


def scaling_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and site value: n_sites, mean and population deviation used for scaling."""
    wide = feat.site_feature_columns(tables.site_reads(spark, tables_dir))
    return scaling.scaling_statistics(wide, SITE_VALUES)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample model inputs as one 40-value ``features`` array per site."""
    return feat.feature_array(standardize_per_sample(spark, tables_dir))


def site_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs of every site of each gzipped benchmark dataset, scaled within the dataset."""
    reads = signals.parse_signal_lines(tables.lines_of_samples(spark, tables_dir, format=FORMAT_GZIP)).reads
    return dataset_model_features(reads)


def labelled_sites(reads: DataFrame, labels: DataFrame) -> DataFrame:
    """Unscaled shortlist of the reads' labelled sites, with gene_id and label."""
    return lab.label_sites(feat.shortlist(feat.model_feature_columns(reads)), labels)


def labelled_training_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled shortlist of the training sites, with gene_id and label."""
    reads = signals.parse_signal_lines(tables.lines_of_samples(spark, tables_dir, role=ROLE_TRAIN)).reads
    return labelled_sites(reads, tables.label_info(spark, tables_dir))


def weighted_training_rows(sites: DataFrame, columns: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Labelled training sites with ``columns`` scaled over ``fit_on`` (default: themselves), and each site's weight."""
    scaled = scaling.standardize(sites, columns, cast_double=[READ_COUNT], fit_on=fit_on)
    w = lab.positive_weight(sites if fit_on is None else fit_on)
    return scaled.withColumn("weight", F.when(F.col("label") == 1, F.lit(w)).otherwise(F.lit(1.0)))


def scaled_training_rows(sites: DataFrame, fit_on: DataFrame | None = None, scale_count: bool = True) -> DataFrame:
    """Scale labelled training sites over ``fit_on`` (default: themselves) and add weights.

    Keeps gene_id, label and weight next to the shortlist. Without ``scale_count``
    the read count stays raw, as the per-sample features carry it.
    """
    weighted = weighted_training_rows(sites, MODEL_SCALED if scale_count else SHORTLIST_STATS, fit_on)
    return feat.shortlist(weighted, extra=["gene_id", "label", "weight"])


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows: labelled training sites scaled over themselves, with label and weight.

    Fails unless both classes occur among the training sites.
    """
    sites = keep(labelled_training_sites(spark, tables_dir))
    return scaled_training_rows(sites).drop("gene_id")


def standardize_with_training_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged samples scaled with the training sites' statistics instead of their own.

    The reference statistics are one row (13 means and deviations), brought to
    the driver and applied as literals, so a site's row depends on no other
    site of its sample.
    """
    cols = SHORTLIST_STATS + [READ_COUNT]
    reference = scaling.reference_statistics(labelled_training_sites(spark, tables_dir), cols)
    short = feat.shortlist(feat.model_feature_columns(tables.site_reads(spark, tables_dir)))
    short = short.withColumn(READ_COUNT, F.col(READ_COUNT).cast("double"))
    return scaling.standardize_with(short, cols, reference)
