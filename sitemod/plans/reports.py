"""Data quality reports over the staged reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.operators.statistics import site_read_count
from sitemod.schema import MEASURES, SITE_KEYS
from sitemod.plans.sql import is_nan
from sitemod.sources import tables

# Reference SQL over the site_reads view.
MEASURE_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT sample, '{m}' AS measure, CAST(count(*) AS BIGINT) AS n_reads, "
    f"CAST(count(*) FILTER (WHERE {m} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) FILTER (WHERE {is_nan(m)}) AS BIGINT) AS n_nan FROM site_reads GROUP BY sample"
    for m in MEASURES
)


# Sites with fewer reads than this are counted as shallow.
SHALLOW_DEPTH = 20

SITE_DEPTH_SUMMARY_SQL = (
    "SELECT sample, CAST(count(*) AS BIGINT) AS n_sites, CAST(sum(read_count) AS BIGINT) AS n_reads, "
    "avg(read_count) AS mean_depth, CAST(quantile_cont(read_count, 0.5) AS DOUBLE) AS median_depth, "
    "CAST(quantile_cont(read_count, 0.9) AS DOUBLE) AS p90_depth, CAST(max(read_count) AS BIGINT) AS max_depth, "
    f"CAST(count(*) FILTER (WHERE read_count < {SHALLOW_DEPTH}) AS BIGINT) AS n_shallow_sites "
    "FROM (SELECT sample, count(*) AS read_count FROM site_reads GROUP BY sample, transcript_id, transcript_position, kmer) "
    "GROUP BY sample"
)


def site_depth_summary(spark: SparkSession, tables_dir: str, shallow: int = SHALLOW_DEPTH) -> DataFrame:
    """Per sample: sites, reads, and the distribution of reads per site (read depth).

    Depth drives how much a site's statistics can be trusted; ``n_shallow_sites``
    counts sites with fewer than ``shallow`` reads.  Reads are first counted per
    site (one shuffle, partial per task), then sites are summarised per sample;
    the exact percentiles keep one count per distinct depth.
    """
    depth = site_read_count(tables.site_reads(spark, tables_dir, normalize=False))
    return depth.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("read_count").cast("bigint").alias("n_reads"),
        F.avg("read_count").alias("mean_depth"),
        F.percentile("read_count", 0.5).alias("median_depth"),
        F.percentile("read_count", 0.9).alias("p90_depth"),
        F.max("read_count").alias("max_depth"),
        F.count_if(F.col("read_count") < shallow).alias("n_shallow_sites"),
    )


def measure_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and measure: rows, rows with a null value and rows with NaN (counted apart).

    One grouped aggregate per sample computes all 27 counts; only that small
    result is reshaped to one row per measure.
    """
    reads = tables.site_reads(spark, tables_dir, normalize=False)
    aggs = [F.count(F.lit(1)).alias("n_reads")]
    for m in MEASURES:
        aggs += [F.count_if(F.col(m).isNull()).alias(f"null__{m}"), F.count_if(F.isnan(m)).alias(f"nan__{m}")]
    wide = reads.groupBy("sample").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"null__{m}").alias("n_null"), F.col(f"nan__{m}").alias("n_nan"))
        for m in MEASURES
    ])
    return wide.select("sample", "n_reads", F.inline(entries)).select(
        "sample", "measure", "n_reads", "n_null", "n_nan"
    )


def approx_sample_coverage(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per sample: exact read count and HyperLogLog++ estimates of distinct sites and transcripts.

    The sketches merge map-side, so their size per sample is fixed by ``rsd``
    however many reads a sample has.
    """
    reads = tables.site_reads(spark, tables_dir, normalize=False)
    site = F.struct(*[F.col(k) for k in SITE_KEYS[1:]])
    return reads.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.approx_count_distinct(site, rsd).alias("approx_sites"),
        F.approx_count_distinct("transcript_id", rsd).alias("approx_transcripts"),
    )
