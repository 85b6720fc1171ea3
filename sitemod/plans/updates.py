"""Keep study scores current as signal lines arrive, from the new lines and what was stored before.

A store is a folder with these tables, each in one part per delivery:

* ``summaries``  mergeable site summaries of every sample that the delivery brought reads of.
* ``scores``     those samples' site scores and read counts.
* ``rejects``    the delivery's rejected lines with sample and reason.
* ``log``        one row per delivery and changed sample, written last.

The log names the part that holds a sample's latest rows. Nothing is overwritten, and a part that
the log does not name is never read, so a delivery that broke off can simply be repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitemod.operators import features as feat
from sitemod.operators import model as mdl
from sitemod.operators import scaling
from sitemod.operators.summaries import merge_summaries, summarize_sites, summary_statistics
from sitemod.plans import features as fplans
from sitemod.schema import READ_COUNT, SHORTLIST_STATS, SITE_KEYS
from sitemod.session import path_exists
from sitemod.sources import signals

LOG_SCHEMA = "step bigint, delivery string, part string, sample string"
SCORES_SCHEMA = "transcript_id string, transcript_position bigint, kmer string, read_count bigint, score double, sample string"


def delivery_log(spark: SparkSession, store: str) -> DataFrame:
    """Deliveries taken in so far, in order of ``step``; ``sample`` is null where one changed no sample."""
    path = f"{store}/log"
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def _latest(spark: SparkSession, store: str, table: str, schema: StructType, parts: dict[str, str]) -> DataFrame:
    """Rows of each sample from the part that ``parts`` names for it; other parts are not even listed."""
    if not parts:
        return spark.createDataFrame([], schema)
    samples: dict[str, list[str]] = {}
    for sample, part in parts.items():
        samples.setdefault(part, []).append(sample)
    wanted = reduce(or_, [(F.col("part") == part) & F.col("sample").isin(own) for part, own in samples.items()])
    rows = spark.read.schema(StructType(list(schema.fields)).add("part", "string")).option("basePath", f"{store}/{table}")
    return rows.parquet(*[f"{store}/{table}/part={part}" for part in samples]).where(wanted).select(schema.names)


def _score(model: PipelineModel, summaries: DataFrame) -> DataFrame:
    sites = fplans.keep(feat.shortlist(feat.with_sequence_flags(summary_statistics(summaries))))
    # The model sees the scaled row, so the count is carried beside it.
    return mdl.score(model, scaling.standardize(sites, SHORTLIST_STATS), keep=[*SITE_KEYS, READ_COUNT])


def score_delivery(spark: SparkSession, lines: DataFrame, model: PipelineModel, store: str, delivery: str) -> DataFrame:
    """Take newly delivered signal lines into ``store`` and show what they changed at each site.

    Gives, for every site stored by now, read_count_before and read_count_after, and score_before
    and score_after; a site that is new has count 0 and score null before. Scaling is per sample,
    so all sites of a sample with new reads are scored again, from their summaries; other samples'
    rows stay as they are. Lines may arrive in any order: the last read is the last in its file.

    ``delivery`` names the lines: a name that the store knows is not taken in twice. One delivery
    at a time may be written to a store, and all should use the same model.
    """
    # One row per delivery and sample reaches the driver.
    log = sorted(delivery_log(spark, store).collect())
    before = {r["sample"]: r["part"] for r in log if r["sample"] is not None}
    after = dict(before)
    if delivery not in {r["delivery"] for r in log}:
        part = uuid.uuid4().hex
        parsed = signals.parse_signal_lines(lines, keep=True)
        parsed.rejects.write.partitionBy("sample").parquet(f"{store}/rejects/part={part}")
        new = fplans.keep(summarize_sites(parsed.reads))
        changed = sorted(r["sample"] for r in new.select("sample").distinct().collect())
        if changed:
            old = _latest(spark, store, "summaries", new.schema, {s: before[s] for s in changed if s in before})
            merge_summaries(old, new).write.partitionBy("sample").parquet(f"{store}/summaries/part={part}")
            merged = _latest(spark, store, "summaries", new.schema, dict.fromkeys(changed, part))
            _score(model, merged).write.partitionBy("sample").parquet(f"{store}/scores/part={part}")
            after |= dict.fromkeys(changed, part)
        step = max((r["step"] for r in log), default=0) + 1
        entry = spark.createDataFrame([(step, delivery, part, s) for s in changed or [None]], LOG_SCHEMA)
        # A single file appears as a whole or not at all.
        entry.coalesce(1).write.mode("append").parquet(f"{store}/log")
    return _changes(*[stored_scores(spark, store, parts) for parts in (before, after)])


def stored_scores(spark: SparkSession, store: str, parts: dict[str, str] | None = None) -> DataFrame:
    """Current read count and score of every site in ``store``, or those of the given part of each sample."""
    if parts is None:
        parts = {r["sample"]: r["part"] for r in sorted(delivery_log(spark, store).where("sample IS NOT NULL").collect())}
    schema = spark.createDataFrame([], SCORES_SCHEMA).schema
    return _latest(spark, store, "scores", schema, parts).select(*SITE_KEYS, READ_COUNT, "score")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select(*SITE_KEYS, F.col(READ_COUNT).alias("read_count_before"), F.col("score").alias("score_before"))
    return after.join(old, SITE_KEYS, "left").select(
        *SITE_KEYS, F.coalesce("read_count_before", F.lit(0)).alias("read_count_before"),
        F.col(READ_COUNT).alias("read_count_after"), "score_before", F.col("score").alias("score_after"),
    )
