"""Ingest jobs: signal lines in, typed reads and reject reports out.

Each job takes the folder of input tables and returns a lazy DataFrame.  Jobs
that stage data write it partitioned by sample under the session's shared
checkpoint folder (or a path given by the caller) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.operators.labels import label_reads
from sitemod.schema import FORMAT_GZIP, FORMAT_JSON, ROLE_TRAIN
from sitemod.session import work_dir
from sitemod.sources import signals, sinks, tables


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.classify_lines(tables.signal_lines(spark, tables_dir))


def flatten_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per read of every accepted signal line, with its raw values."""
    return signals.flatten_reads(_classified(spark, tables_dir))


def name_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened reads with the nine measures as named columns."""
    return signals.name_measures(flatten_reads(spark, tables_dir))


def cast_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed reads of all accepted lines (numeric position, no file columns)."""
    return signals.cast_position(name_measures(spark, tables_dir))


def reject_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal lines that are not valid JSON, with their place in their file."""
    return signals.malformed_lines(_classified(spark, tables_dir))


def reject_bad_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid JSON signal lines that cannot be used, with the first reason."""
    return signals.bad_shape_lines(_classified(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: lines, rejects by kind, accepted lines, reads, sites and missing values.

    Every line is parsed once. What lines hold is summed per site first, so a
    site continued on later lines counts once, and then per sample.
    """
    contents = signals.line_contents(_classified(spark, tables_dir))
    reason = F.col("reason")
    per_site = contents.groupBy("sample", "transcript_id", "transcript_position", "kmer").agg(
        F.count_if("first").alias("n_lines"),
        F.count_if(F.col("first") & (reason == signals.REASON_INVALID_JSON)).alias("n_invalid_json"),
        F.count_if(F.col("first") & reason.isin(signals.SHAPE_REASONS)).alias("n_bad_shape"),
        F.sum("n_reads").alias("n_reads"),
        F.sum("n_missing").alias("n_missing_values"),
    )
    lines = ["n_lines", "n_invalid_json", "n_bad_shape"]
    per_sample = per_site.groupBy("sample").agg(
        *[F.sum(c).alias(c) for c in lines],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_reads", "n_missing_values")],
        F.count("transcript_id").alias("n_sites"),
    )
    accepted = F.col("n_lines") - F.col("n_invalid_json") - F.col("n_bad_shape")
    return per_sample.select("sample", *lines, accepted.alias("n_accepted"), "n_reads", "n_sites", "n_missing_values")


def report_rejects(rejects: DataFrame, path: str, samples: list[str] | None = None) -> None:
    """Write a reject report (sample, file_path, line_no, line, reason) partitioned by sample."""
    sinks.write_by_sample(rejects, path, samples=samples)


def parse_samples(spark: SparkSession, tables_dir: str, **conditions: str) -> signals.ParsedSignals:
    """Reads and rejects of the signal lines of samples chosen by sample-sheet columns.

    The parse is kept, so reporting the rejects and using the reads parse
    each line once.
    """
    return signals.parse_signal_lines(tables.lines_of_samples(spark, tables_dir, **conditions), keep=True)


def ingest_reads(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed reads of every gzipped benchmark dataset; rejected lines are reported.

    The reject report goes to ``rejects_path`` (default: a new folder under
    the checkpoint root).
    """
    parsed = parse_samples(spark, tables_dir, format=FORMAT_GZIP)
    report_rejects(parsed.rejects, rejects_path or work_dir(spark, "rejects-ingest-reads"))
    return parsed.reads


def ingest_labelled_reads(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Reads of the training dataset with each read's gene and label (null when unlabelled)."""
    parsed = parse_samples(spark, tables_dir, role=ROLE_TRAIN)
    report_rejects(parsed.rejects, rejects_path or work_dir(spark, "rejects-ingest-labelled"))
    return label_reads(parsed.reads, tables.label_info(spark, tables_dir))


def stage_lines(spark: SparkSession, lines: DataFrame, staged_path: str, rejects_path: str,
                samples: list[str] | None = None) -> DataFrame:
    """Parse signal lines and stage their reads, one partition per sample.

    Only ``samples`` (default: those present in ``lines``) are replaced in ``staged_path``; the
    rejects go to ``rejects_path`` the same way.  Returns the staged reads of
    those samples, read back.
    """
    # One name per sample reaches the driver; the read-back prunes to their partitions.
    written = samples or [r["sample"] for r in lines.select("sample").distinct().collect()]
    # Both outputs come from the same parse.
    parsed = signals.parse_signal_lines(lines, keep=True)
    sinks.write_staged_reads(parsed.reads, staged_path, written)
    report_rejects(parsed.rejects, rejects_path, written)
    return sinks.read_staged_reads(spark, staged_path).where(F.col("sample").isin(written))


def folder_samples(lines: DataFrame) -> DataFrame:
    """Name each line's sample after its folder in ``data/<sample>/data.json``."""
    return lines.withColumn("sample", signals.sample_from_folder(F.col("file_path")))


def ingest_samples(spark: SparkSession, tables_dir: str, staged_path: str | None = None,
                   rejects_path: str | None = None) -> DataFrame:
    """Stage every sample folder's signal file as typed reads, all samples in one job.

    Samples are the json-format entries of the sample sheet; each is named
    after its folder.  A rerun replaces those samples' partitions and never
    appends.
    """
    staged_path = staged_path or work_dir(spark, "staged-reads")
    rejects_path = rejects_path or work_dir(spark, "rejects-ingest-samples")
    lines = folder_samples(tables.lines_of_samples(spark, tables_dir, format=FORMAT_JSON))
    return stage_lines(spark, lines, staged_path, rejects_path)


def restage_sample(spark: SparkSession, tables_dir: str, sample: str, staged_path: str | None = None) -> DataFrame:
    """Stage all sample folders, then stage ``sample`` again into the same table.

    Returns the whole staged table after both runs: the rerun sample's
    partition is replaced, every other partition is left as it was.
    """
    staged_path = staged_path or work_dir(spark, "restaged-reads")
    ingest_samples(spark, tables_dir, staged_path=staged_path)
    lines = folder_samples(tables.lines_of_samples(spark, tables_dir, format=FORMAT_JSON))
    one = lines.where(F.col("sample") == sample)
    stage_lines(spark, one, staged_path, work_dir(spark, "rejects-restage"))
    return sinks.read_staged_reads(spark, staged_path)


def sink_reads_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the sample folders' reads into a fresh folder and read the table back."""
    path = work_dir(spark, "sink-reads")
    ingest_samples(spark, tables_dir, staged_path=path)
    return sinks.read_staged_reads(spark, path)
