"""Whole-table jobs over one folder of Parquet tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.llm.collocations import find_collocations
from sitemod.llm.contamination import find_contamination, n_hit_words
from sitemod.llm.licenses import find_licenses
from sitemod.llm.mixing import KEPT_SHARE, mix_documents
from sitemod.llm.near_duplicates import near_duplicate_groups
from sitemod.llm.quality import THRESHOLD as GOOD
from sitemod.llm.quality import add_quality, train_quality
from sitemod.llm.repetition import judge_repetition, repetition_measures
from sitemod.llm.sharding import assign_shards
from sitemod.llm.token_counts import add_token_counts
from sitemod.llm.toxicity import THRESHOLD, add_toxicity, is_held_out, train_toxicity
from sitemod.llm.web_text import extract_main_text
from sitemod.sources.tables import table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def judge_document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether it is fit to keep by them."""
    return judge_repetition(repetition_measures(_documents(spark, tables_dir), keep=["doc_id"]))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each that stays."""
    return near_duplicate_groups(_documents(spark, tables_dir), min_percent=85)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = find_contamination(_documents(spark, tables_dir), items, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = add_token_counts(_documents(spark, tables_dir), model_file, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep probability of every document for a balanced mixture, and whether it is drawn."""
    mixed = mix_documents(_documents(spark, tables_dir), kept_share=KEPT_SHARE)
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "keep_probability", "drawn")


def assign_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with a slot for every document."""
    sharded = assign_shards(_documents(spark, tables_dir), ["lang"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a classifier that never saw the held-out quarter of the labels."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    model = train_toxicity(docs, labels.where(~is_held_out()))
    return add_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))


def find_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(_documents(spark, tables_dir), keep=["doc_id"])


def find_document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return find_collocations(_documents(spark, tables_dir))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier that never saw the held-out quarter of the labels."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    model = train_quality(docs, labels.where(~is_held_out()))
    return add_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
