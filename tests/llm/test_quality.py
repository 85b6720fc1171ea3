"""The quality classifier judged on texts it never saw, made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sitemod.llm.quality import add_quality, train_quality


def _text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 7))) for _ in range(rng.randrange(20, 90))]
    if good:
        return " ".join(words)
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w + rng.choice(["&&&", "###"]) for w in words)
    return " ".join(words).upper() + "!!" * 9 if kind == 1 else " ".join(words[:5] + words[5:6] * 40)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(13)
    rows = [(i, _text(rng, i % 4 > 0), int(i % 4 > 0), "clash") for i in range(1200)]
    rows += [(2000, None, 1, ""), (2001, "", 1, ""), (2002, " \n", None, ""), (2003, "word " * 50_000, 0, ""), (None, "text", 1, ""), rows[0]]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, key string").repartition(3)
    labels = table.select("doc_id", "quality").where("doc_id < 800 or doc_id >= 2000 or doc_id is null")
    docs = table.select("doc_id", "text", "key")
    scored = add_quality(docs, train_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "key", "score"] and scored.where("score between 0 and 1").count() == len(rows)
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert sum((scores[i] >= 0.7) == (label == 1) for i, _, label, _ in rows[800:1200]) >= 390
    assert scores[2000] == scores[2001] == scores[2002] and scores[2003] < 0.5


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = train_quality(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert add_quality(docs, model).first()["score"] == 0.5
    assert add_quality(docs.where("false"), model).count() == 0
