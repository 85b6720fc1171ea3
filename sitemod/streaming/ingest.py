"""Stage signal lines continuously as they land.

Landed lines (sample, file_path, line_no, line) arrive as Parquet files in a
landing folder.  Each micro-batch is parsed with the batch parser; its reads
are appended to the staged table per sample and its rejected lines to a side
table.  ``read_idx`` comes from the line number, so a late line keeps its
place in its file whatever its arrival.

Exactly once: the stream's checkpoint records which files each batch took,
and every batch writes into its own ``batch_id`` partitions with dynamic
overwrite, so a batch that is retried after a failure replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitemod.schema import READS_SCHEMA
from sitemod.sources import signals

LANDED_LINES_SCHEMA = "sample string, file_path string, line_no bigint, landed_at timestamp, line string"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent append: the batch's rows go to (sample, batch_id) partitions it alone owns."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sample", "batch_id")
        .parquet(path)
    )


#: Lines that one task parses and keeps; their reads take several times the room of the landed files.
TASK_LINES = 5_000


def stage_landed_batch(batch: DataFrame, batch_id: int, staged_path: str, rejects_path: str,
                       task_lines: int = TASK_LINES) -> None:
    """Stage a batch's reads and rejects; a larger batch has more tasks, not larger ones."""
    tasks = max(batch.sparkSession.sparkContext.defaultParallelism, -(-batch.count() // task_lines))
    classified = signals.classify_lines(batch.repartition(tasks, "file_path", "line_no"))
    # The text of an accepted line has served its purpose.
    classified = classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reads = signals.cast_position(signals.name_measures(signals.flatten_reads(classified)))
        write_batch(reads, staged_path, batch_id)
        write_batch(signals.rejected_lines(classified), rejects_path, batch_id)
    finally:
        classified.unpersist()


def start_signal_staging(
    spark: SparkSession,
    landing_path: str,
    staged_path: str,
    rejects_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the staging stream; with ``available_now`` it stops once the landed files are done."""
    lines = (
        spark.readStream.schema(LANDED_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_path)
        .select("sample", "file_path", "line_no", "line")
    )
    writer = lines.writeStream.foreachBatch(
        lambda df, bid: stage_landed_batch(df, bid, staged_path, rejects_path)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """The staged reads written by the stream, across all batches."""
    cols = [f.split(" ")[0] for f in READS_SCHEMA.split(", ")]
    return spark.read.schema(f"{READS_SCHEMA}, batch_id bigint").parquet(staged_path).select(*cols)


REJECTS_SCHEMA = "sample string, file_path string, line_no bigint, line string, reason string, batch_id bigint"


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path).select(*signals.REJECT_COLUMNS)
