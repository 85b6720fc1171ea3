"""The four input tables of a deployment, read from one folder of Parquet tables.

* ``sample_sheet``  one row per sample: cell line, raw path, format and role.
* ``signal_lines``  raw signal file lines with their file and line number.
* ``site_reads``    staged reads, one row per read.
* ``label_info``    known modification status of transcript positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.functions.measures import normalize_measures
from sitemod.schema import READS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def sample_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "sample_sheet"))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer partitions than task slots.

    A wide table of many files already has enough partitions and is left alone,
    so no shuffle is added.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys)


def deal_lines(lines: DataFrame) -> DataFrame:
    """Deal signal lines out one by one, so that every task slot parses its share.

    Parsing is CPU-heavy, and a sample's lines often lie in one row group: then
    a single task would parse them all, however many partitions the scan has.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, lines.rdd.getNumPartitions())
    return lines.repartition(tasks, "file_path", "line_no")


def signal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = spark.read.parquet(table_path(tables_dir, "signal_lines")).select(
        "sample", "file_path", "line_no", "line"
    )
    return deal_lines(lines)


def site_reads(spark: SparkSession, tables_dir: str, normalize: bool = True) -> DataFrame:
    """Staged reads; with ``normalize`` NaN measures become null (both mean missing).

    An under-partitioned scan is spread by (sample, read_idx), which is even
    whatever the site skew, so map-side aggregation runs on every task slot.
    """
    cols = [f.split(" ")[0] for f in READS_SCHEMA.split(", ")]
    df = spread(spark.read.parquet(table_path(tables_dir, "site_reads")).select(*cols), ["sample", "read_idx"])
    return normalize_measures(df) if normalize else df


def label_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "label_info"))


def samples_where(spark: SparkSession, tables_dir: str, **conditions: str) -> DataFrame:
    """Sample names whose sample-sheet columns equal the given values."""
    df = sample_sheet(spark, tables_dir)
    for col, value in conditions.items():
        df = df.where(F.col(col) == value)
    return df.select("sample")


def sample_names(spark: SparkSession, tables_dir: str, **conditions: str) -> list[str]:
    """The chosen sample names as a list; bounded by the sample sheet, one row per sample."""
    return sorted(r["sample"] for r in samples_where(spark, tables_dir, **conditions).collect())


def lines_of_samples(spark: SparkSession, tables_dir: str, **conditions: str) -> DataFrame:
    """Signal lines of the samples selected by sample-sheet conditions.

    The sample names become a literal ``IN`` filter, which reaches the Parquet
    scan (row-group skipping, or partition pruning on a sample-partitioned
    table) before any line is read or parsed.
    """
    names = sample_names(spark, tables_dir, **conditions)
    lines = spark.read.parquet(table_path(tables_dir, "signal_lines")).select(
        "sample", "file_path", "line_no", "line"
    ).where(F.col("sample").isin(names))
    return deal_lines(lines)


def reads_of_samples(spark: SparkSession, tables_dir: str, **conditions: str) -> DataFrame:
    names = sample_names(spark, tables_dir, **conditions)
    return site_reads(spark, tables_dir).where(F.col("sample").isin(names))
