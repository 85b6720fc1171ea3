"""Site labels: projection, joins to reads and sites, class balance and coverage.

Labels are keyed by transcript and position (no kmer), so two sequences at
one position both take that position's label.  Repeated label rows count
once; a row whose gene id is null or empty is not usable for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemod.schema import LABEL_JOIN_KEYS, MEASURES, SITE_KEYS


def project_label_columns(labels: DataFrame) -> DataFrame:
    """gene_id, transcript_id, transcript_position, label by name; empty gene id as null."""
    gene = F.when(F.col("gene_id") == "", F.lit(None).cast("string")).otherwise(F.col("gene_id"))
    return labels.select(
        gene.alias("gene_id"),
        F.col("transcript_id").cast("string"),
        F.col("transcript_position").cast("bigint"),
        F.col("label").cast("int"),
    )


def distinct_labels(labels: DataFrame) -> DataFrame:
    """One label row per transcript position (repeated rows never disagree)."""
    return project_label_columns(labels).dropDuplicates(LABEL_JOIN_KEYS)


def usable_labels(labels: DataFrame) -> DataFrame:
    """Distinct label rows that carry a gene id."""
    return distinct_labels(labels).where(F.col("gene_id").isNotNull())


def label_reads(reads: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join each read to its position's label: one row per read, never more.

    The label side has one row per position.  Adaptive execution broadcasts it
    when its measured size is small and otherwise splits skewed partitions of
    the read side, so a hot transcript does not stall one task.
    """
    joined = reads.join(distinct_labels(labels), LABEL_JOIN_KEYS, "left")
    return joined.select(
        "gene_id", "sample", "transcript_id", "transcript_position", "kmer", "read_idx", *MEASURES, "label"
    )


def drop_unlabelled_reads(labelled: DataFrame) -> DataFrame:
    """Reads that carry a gene, as needed before grouping for training."""
    return labelled.where(F.col("gene_id").isNotNull())


def label_sites(sites: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of sites to usable labels on transcript and position.

    Sites are aggregated before this join, so it touches one row per site,
    not one per read.  Columns: the site key, gene_id, label, then the
    remaining site columns.
    """
    joined = sites.join(usable_labels(labels), LABEL_JOIN_KEYS, "inner")
    rest = [c for c in sites.columns if c not in SITE_KEYS]
    return joined.select(*SITE_KEYS, "gene_id", "label", *rest)


def class_counts(labelled_sites: DataFrame) -> DataFrame:
    """n_negative, n_positive and positive_weight = n_negative / n_positive.

    Evaluating the result fails with a clear error unless both classes occur.
    """
    counts = labelled_sites.agg(
        F.count_if(F.col("label") == 0).alias("n_negative"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    )
    weight = F.when(
        (F.col("n_negative") == 0) | (F.col("n_positive") == 0),
        F.raise_error(F.lit("training sites must contain both classes (label 0 and label 1)")),
    ).otherwise(F.col("n_negative") / F.col("n_positive"))
    return counts.select("n_negative", "n_positive", weight.cast("double").alias("positive_weight"))


def positive_weight(labelled_sites: DataFrame) -> float:
    """The class ratio as a number; raises ValueError unless both classes occur."""
    row = labelled_sites.agg(
        F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos")
    ).first()
    if not row["neg"] or not row["pos"]:
        raise ValueError(
            f"training sites must contain both classes; got {row['neg']} negative and {row['pos']} positive"
        )
    return row["neg"] / row["pos"]


def label_site_coverage(sites: DataFrame, labels: DataFrame) -> DataFrame:
    """Per sample: n_sites, n_labelled, n_positive, n_unlabelled over distinct site keys."""
    joined = sites.select(*SITE_KEYS).join(
        usable_labels(labels).select(*LABEL_JOIN_KEYS, "label"), LABEL_JOIN_KEYS, "left"
    )
    return joined.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count("label").alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    ).withColumn("n_unlabelled", F.col("n_sites") - F.col("n_labelled"))
