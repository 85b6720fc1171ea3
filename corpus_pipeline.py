"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before it
kept. ``run`` writes every stage's result as Parquet under the session's checkpoint folder
and reads it back for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.llm.contamination import add_contamination
from sitemod.llm.mixing import KEPT_SHARE, mix_documents
from sitemod.llm.near_duplicates import drop_near_duplicates
from sitemod.llm.sharding import add_shards
from sitemod.llm.toxicity import THRESHOLD, add_toxicity, is_held_out, train_toxicity
from sitemod.session import work_dir
from sitemod.sources.tables import table_path

#: Shards hold at most about so many bytes of text, however large the corpus is.
SHARD_BYTES = 256 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~is_held_out())
    scored = add_toxicity(docs, train_toxicity(docs, labels), name="__toxicity")
    return scored.where(F.col("__toxicity") < THRESHOLD).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs, min_percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with passages of benchmark items."""
    found = add_contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")), "__contamination")
    return found.where(F.size("__contamination.passages") == 0).select(docs.columns)


def draw_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that small sources and languages get more weight; those without text add nothing and go."""
    return mix_documents(docs, kept_share=KEPT_SHARE, prefix="__mixed_").where("__mixed_drawn and __mixed_tokens > 0").select(docs.columns)


def assign_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return add_shards(docs, ["lang"], target_bytes=SHARD_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_contaminated),
    ("mixture", draw_mixture),
    ("shards", assign_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
