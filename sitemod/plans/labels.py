"""Label jobs: projected labels, labelled reads and sites, class balance, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitemod.operators import features as feat
from sitemod.operators import labels as lab
from sitemod.operators.statistics import site_keys
from sitemod.schema import LABEL_JOIN_KEYS, ROLE_TRAIN, SITE_KEYS
from sitemod.plans.sql import KEYS
from sitemod.sources import signals, tables

# Reference SQL over the label_info and site_reads views.
PROJECT_LABEL_COLUMNS_SQL = (
    "SELECT NULLIF(gene_id, '') AS gene_id, transcript_id, CAST(transcript_position AS BIGINT) AS transcript_position, "
    "CAST(label AS INTEGER) AS label FROM label_info"
)
_DISTINCT_LABELS = f"SELECT DISTINCT * FROM ({PROJECT_LABEL_COLUMNS_SQL})"
LABEL_READS_SQL = (
    "SELECT l.gene_id, r.sample, r.transcript_id, r.transcript_position, r.kmer, r.read_idx, "
    "r.dwell_m1, r.sd_m1, r.mean_m1, r.dwell_c, r.sd_c, r.mean_c, r.dwell_p1, r.sd_p1, r.mean_p1, l.label "
    f"FROM site_reads r LEFT JOIN ({_DISTINCT_LABELS}) l "
    "ON r.transcript_id = l.transcript_id AND r.transcript_position = l.transcript_position"
)
DROP_UNLABELLED_READS_SQL = f"SELECT * FROM ({LABEL_READS_SQL}) WHERE gene_id IS NOT NULL"
LABEL_SITE_COVERAGE_SQL = (
    "SELECT s.sample, CAST(count(*) AS BIGINT) AS n_sites, CAST(count(l.label) AS BIGINT) AS n_labelled, "
    "CAST(count(*) FILTER (WHERE l.label = 1) AS BIGINT) AS n_positive, "
    "CAST(count(*) - count(l.label) AS BIGINT) AS n_unlabelled "
    f"FROM (SELECT DISTINCT {KEYS} FROM site_reads) s LEFT JOIN "
    f"({_DISTINCT_LABELS} WHERE gene_id IS NOT NULL) l "
    "ON s.transcript_id = l.transcript_id AND s.transcript_position = l.transcript_position GROUP BY s.sample"
)


def project_label_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four label columns by name, gene_id first; empty gene ids become null."""
    return lab.project_label_columns(tables.label_info(spark, tables_dir))


def label_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged read with its position's gene and label (null when there is none).

    Read columns are passed through unchanged, NaN included.
    """
    reads = tables.site_reads(spark, tables_dir, normalize=False)
    return lab.label_reads(reads, tables.label_info(spark, tables_dir))


def drop_unlabelled_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reads that carry a gene id."""
    return lab.drop_unlabelled_reads(label_reads(spark, tables_dir))


def label_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site features joined to usable labels; unlabelled sites and read-less labels drop out."""
    packed = feat.site_features_map(feat.site_feature_columns(tables.site_reads(spark, tables_dir)))
    return lab.label_sites(packed, tables.label_info(spark, tables_dir))


def training_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site keys of the training samples' accepted reads that have a usable label."""
    reads = signals.parse_signal_lines(tables.lines_of_samples(spark, tables_dir, role=ROLE_TRAIN)).reads
    return site_keys(reads).join(
        lab.usable_labels(tables.label_info(spark, tables_dir)).select(*LABEL_JOIN_KEYS, "gene_id", "label"),
        LABEL_JOIN_KEYS,
        "inner",
    ).select(*SITE_KEYS, "gene_id", "label")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative and positive training sites and their ratio; fails unless both classes occur."""
    return lab.class_counts(training_sites(spark, tables_dir))


def label_site_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged sample: sites, sites with a usable label, positives, unlabelled sites."""
    sites = site_keys(tables.site_reads(spark, tables_dir, normalize=False))
    out = lab.label_site_coverage(sites, tables.label_info(spark, tables_dir))
    return out.select("sample", "n_sites", "n_labelled", "n_positive", "n_unlabelled")
