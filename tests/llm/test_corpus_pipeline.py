"""The corpus pipeline over the small tables: every stage narrows the documents and keeps their columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_end_in_shards(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("score", corpus_pipeline.F.lit("clash"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001).checkpoint()
        assert after.schema.names == docs.schema.names, name
        assert 0 < after.count() <= docs.count()
        docs = after
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert last.count() == docs.count() and "shard" in last.columns


def test_own_columns_keep_their_values_and_empty_documents_go(spark, sf001):
    names = ["topic", "tokens", "drawn", "keep_probability", "n_words", "passages", "items", "shards", "marked"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(150)
    empty = docs.limit(6).withColumns({"doc_id": corpus_pipeline.F.col("doc_id") + 10**6, "text": corpus_pipeline.F.when(corpus_pipeline.F.col("doc_id") % 2 == 0, "")})
    docs = docs.union(empty).withColumns({name: corpus_pipeline.F.lit(f"own {name}") for name in names}).checkpoint()
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
    rows = docs.collect()
    assert rows and all(row[name] == f"own {name}" for row in rows for name in names)
    assert all(row["text"] for row in rows)


def test_an_empty_table_passes_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.count() == 0, name


def test_run_gives_each_document_once(spark, sf001):
    got = corpus_pipeline.run(spark, sf001)
    assert got.count() == got.select("doc_id").distinct().count() > 0


def test_mixture_keeps_its_share_beside_a_document_of_a_new_source(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    stray = docs.limit(1).withColumns({"doc_id": corpus_pipeline.F.lit(-1).cast(docs.schema["doc_id"].dataType), "source": corpus_pipeline.F.lit("stray")})
    assert corpus_pipeline.draw_mixture(spark, docs.union(stray), sf001).count() > 0.6 * docs.count()


def test_copies_that_share_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(204)]
    # Each changed word far from the others changes 5 of 200 runs: 4 leave 180 of 220 (0.82), 5 leave 175 of 225 (0.78).
    texts = [" ".join("new" if i in range(20, 20 + 30 * n, 30) else w for i, w in enumerate(words)) for n in (0, 4)]
    other = " ".join("other" if i in range(10, 160, 30) else w for i, w in enumerate(words))
    docs = spark.createDataFrame(list(enumerate([*texts, other])), "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_copies(spark, docs, "").collect()} == {0, 2}


def test_shards_grow_in_number_with_the_corpus(spark, monkeypatch):
    docs = spark.range(640).selectExpr("id as doc_id", "lpad(id, 99, 'x') as text", "'en' as lang")
    monkeypatch.setattr(corpus_pipeline, "SHARD_BYTES", 4000)
    sizes = [r["count"] for r in corpus_pipeline.assign_to_shards(spark, docs, "").groupBy("shard").count().collect()]
    assert sizes == [40] * 16
