"""Score staged samples as their reads arrive.

Scaling uses all of a sample's sites, so a sample can only be scored once
all its reads are in.  Producers announce a finished sample in a manifest
table (sample, n_reads).  Each micro-batch appends its reads to a staging
table and its per-sample row counts to a small counts table (both
idempotently, under its batch id), then scores every announced sample whose
counted rows have reached the announced count, unless its scores already rest
on just these rows. Rows that arrive later thus lead to new scores.
Scores are written per sample with dynamic partition overwrite, so a retried
batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitemod.functions.measures import normalize_measures
from sitemod.operators import model as mdl
from sitemod.plans import features as fplans
from sitemod.schema import READS_SCHEMA, SITE_KEYS
from sitemod.session import path_exists
from sitemod.sources import sinks
from sitemod.streaming.ingest import read_staged, write_batch

SCORES_SCHEMA = "transcript_id string, transcript_position bigint, kmer string, score double, sample string"


def samples_to_score(spark: SparkSession, staged_path: str, manifest: DataFrame) -> DataFrame:
    """Announced samples whose rows have all arrived, and that were not yet scored with just these rows.

    ``_counts`` holds one row per sample and batch and ``_scored`` one per
    sample, so this check never reads the staged reads themselves.
    """
    counts = spark.read.schema("sample string, n bigint, batch_id bigint").parquet(f"{staged_path}/_counts")
    staged = counts.groupBy("sample").agg(F.sum("n").alias("n"))
    ready = staged.join(manifest, "sample").where(F.col("n") >= F.col("n_reads")).select("sample", "n").distinct()
    if not path_exists(spark, f"{staged_path}/_scored"):
        return ready
    scored = spark.read.schema("n bigint, sample string").parquet(f"{staged_path}/_scored")
    return ready.join(scored, ["sample", "n"], "left_anti")


def score_complete(spark: SparkSession, model: PipelineModel, staged_path: str, manifest_path: str,
                   scores_path: str) -> None:
    """Score the complete samples, also those that got further rows after they were scored."""
    if not path_exists(spark, f"{staged_path}/_counts"):
        return
    # One row per sample reaches the driver.
    todo = {r["sample"]: r["n"] for r in samples_to_score(spark, staged_path, spark.read.parquet(manifest_path)).collect()}
    if not todo:
        return
    reads = normalize_measures(read_staged(spark, f"{staged_path}/reads").where(F.col("sample").isin(list(todo))))
    scores = mdl.score(model, fplans.sample_model_features(reads), keep=SITE_KEYS)
    sinks.write_by_sample(scores.select("transcript_id", "transcript_position", "kmer", "score", "sample"),
                          scores_path)
    done = spark.createDataFrame([(n, sample) for sample, n in todo.items()], "n bigint, sample string")
    sinks.write_by_sample(done, f"{staged_path}/_scored")


def start_sample_scoring(
    spark: SparkSession,
    model: PipelineModel,
    reads_path: str,
    manifest_path: str,
    staged_path: str,
    scores_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that stages arriving reads and scores each sample once it is complete.

    The manifest is followed too, so a sample announced after its last read is scored as well.
    """
    source = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("recursiveFileLookup", "true")
    reads = source.schema(READS_SCHEMA).parquet(reads_path)
    announced = source.schema("sample string, n_reads bigint").parquet(manifest_path)
    arrivals = reads.unionByName(announced, allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Counting reads only the sample column of the batch's files again, so no batch has to fit in memory.
        kept = batch.where("n_reads IS NULL").drop("n_reads")
        write_batch(kept, f"{staged_path}/reads", batch_id)
        write_batch(kept.groupBy("sample").agg(F.count(F.lit(1)).alias("n")), f"{staged_path}/_counts", batch_id)
        score_complete(spark, model, staged_path, manifest_path, scores_path)

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    df = spark.read.schema(SCORES_SCHEMA).parquet(scores_path)
    return df.select(*SITE_KEYS, "score")
