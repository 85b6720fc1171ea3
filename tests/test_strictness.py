"""Strict lines, constant columns, repeatable training and writers that replace and keep exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitemod.operators import model as mdl
from sitemod.operators.scaling import standardize
from sitemod.operators.statistics import site_statistics
from sitemod.schema import MEASURES, MODEL_INPUTS
from sitemod.sources import signals, sinks

GOOD = '{"T": {"1": {"AAGACCA": [[1,2,3,4,5,6,7,8,9]]}}}'


@pytest.mark.parametrize(
    "line, reason",
    [
        (GOOD, None),
        (GOOD + " \n", None),
        (GOOD + ",0]", "invalid_json"),
        (GOOD + "," + GOOD + "]", "invalid_json"),
        (GOOD + ", 5] garbage", "invalid_json"),
        (GOOD + GOOD, "invalid_json"),
        (GOOD.replace('"1"', '"1\\n"'), "bad_position"),
        (GOOD.replace("[1,2", "[NaN, NaN"), None),
        (GOOD.replace("[1,2", "[-NaN,2"), "invalid_json"),
    ],
)
def test_line_classes(spark, line, reason):
    # Lines made up for this test.
    lines = spark.createDataFrame([("s", "f", 1, line)], "sample string, file_path string, line_no long, line string")
    assert signals.classify_lines(lines).first()["reason"] == reason


def test_keys_that_hold_nan_stay_as_they_are(spark):
    line = '{"T,NaN,U": {"1": {"NaN": [[NaN,2,3,4,5,6,7,8,9]]}}}'
    lines = spark.createDataFrame([("s", "f", 1, line)], "sample string, file_path string, line_no long, line string")
    row = signals.flatten_reads(signals.classify_lines(lines)).first()
    assert (row["transcript_id"], row["kmer"], row["values"][:2]) == ("T,NaN,U", "NaN", [None, 2.0])


def test_constant_values_have_no_deviation(spark):
    sites = spark.range(0, 1248, numPartitions=4).select(F.lit("s").alias("sample"), F.lit(81.3).alias("x"))
    assert standardize(sites, ["x"]).where("x != 0 or x is null").count() == 0
    reads = spark.range(0, 1248, numPartitions=4).select(
        *[F.lit("a").alias(c) for c in ("sample", "transcript_id", "kmer")], F.lit(1).cast("long").alias("transcript_position"),
        F.col("id").alias("read_idx"), *[F.lit(81.3).alias(m) for m in MEASURES],
    )
    assert site_statistics(reads, stats=["std"]).first()[f"{MEASURES[0]}_std"] == 0


def test_both_ways_to_medians_agree_on_a_deep_site(spark):
    reads = spark.range(0, 5000, numPartitions=4).select(
        *[F.lit("a").alias(c) for c in ("sample", "transcript_id", "kmer")], F.lit(1).cast("long").alias("transcript_position"),
        F.col("id").alias("read_idx"), *[(F.col("id") * 7919 % 4999 / 4).alias(m) for m in MEASURES],
    )
    one, two = (site_statistics(reads, stats=["median"], medians_by_counts=way).first() for way in (False, True))
    assert one == two


def test_training_does_not_depend_on_shuffle_settings(spark):
    rows = spark.range(0, 600).select(
        *[(F.xxhash64("id", F.lit(i)) % 1000 / 7).alias(c) for i, c in enumerate(MODEL_INPUTS)], "id", F.lit(1.0).alias("weight")
    )
    rows = rows.withColumn("label", (F.col(MODEL_INPUTS[1]) + F.col(MODEL_INPUTS[2]) > 0).cast("int"))

    def scores(n: int):
        return mdl.score(mdl.train_classifier(rows.repartition(n), maxIter=3), rows, keep=["id"]).orderBy("id").toPandas()["score"]

    assert abs(scores(2) - scores(7)).max() < 1e-12


def test_score_files_keep_ids_exactly(spark, scratch):
    ids = [" TX1 ", "", None, "TX2", 'a"b,c']
    scores = spark.createDataFrame([("s", i, 5, "K", 0.5) for i in ids], "sample string, transcript_id string, transcript_position long, kmer string, score double")
    sinks.write_scores_csv(scores, f"{scratch}/scores")
    assert {r["transcript_id"] for r in sinks.read_scores_csv(spark, f"{scratch}/scores").collect()} == set(ids)


def test_a_sample_without_rows_loses_its_old_ones(spark, scratch):
    rows = spark.createDataFrame([("a b", 1), ("c", 2)], "sample string, x int")
    sinks.write_by_sample(rows, f"{scratch}/t")
    sinks.write_by_sample(rows.where("false"), f"{scratch}/t", samples=["a b"])
    assert [tuple(r) for r in sinks.read_by_sample(spark, f"{scratch}/t", "sample string, x int").collect()] == [("c", 2)]
