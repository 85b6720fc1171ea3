"""Distribution operators and comparison jobs against plain Python, over small rows made up here."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from sitemod.operators.distributions import compare_distributions, group_medians, ranking_quality
from sitemod.operators.statistics import exact_site_medians, site_statistics
from sitemod.plans import comparisons
from sitemod.schema import MODEL_INPUTS, SITE_KEYS
from sitemod.sources import tables

SITE = "transcript_id string, transcript_position bigint, kmer string"


def _distance(a: list[float], b: list[float]) -> float:
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def test_medians_and_distances_of_uneven_groups(spark):
    rng = random.Random(5)
    # One group holds most rows, another mostly one value; the last has a single value, negative or tiny ones too.
    groups = {
        "hot": [rng.gauss(0, 30) for _ in range(3000)], "equal": [7.5] * 500 + [rng.random() for _ in range(77)],
        "small": [0.25, -0.25, 1e-9, -4.0], "one": [-3.0],
    }
    rows = [(g, v, i % 3) for g, values in groups.items() for i, v in enumerate(values)]
    df = spark.createDataFrame([*rows, ("none", None, 0), ("none", float("nan"), 1)], "g string, value double, side int")
    for bands in (0.001, 10, 5000):
        got = {r["g"]: r["median"] for r in group_medians(df, ["g"], bands).collect()}
        assert got == pytest.approx({g: statistics.median(v) for g, v in groups.items()}, abs=1e-12)
    sides = df.select("g", "value", (F.col("side") == 0).cast("long").alias("n_a"), (F.col("side") > 0).cast("long").alias("n_b"))
    for r in compare_distributions(sides, ["g"], 10).collect():
        a, b = ([v for g, v, s in rows if g == r["g"] and (s == 0) == first] for first in (True, False))
        assert (r["n_a"], r["n_b"]) == (len(a), len(b)) and r["distance"] == pytest.approx(_distance(a, b), abs=1e-12)
        assert (r["mean_a"], r["mean_b"]) == pytest.approx((statistics.fmean(a), statistics.fmean(b)), abs=1e-9)


def test_ranking_quality_counts_pairs_and_ties(spark):
    rng = random.Random(2)
    rows = [("g", round(rng.random(), 2), int(rng.random() < 0.2)) for _ in range(400)] + [("zero", 0.5, 0), ("pos", 0.5, 1)]
    got = {r["g"]: r for r in ranking_quality(spark.createDataFrame(rows, "g string, score double, label int"), ["g"]).collect()}
    pos, neg = ([s for g, s, y in rows if g == "g" and y == label] for label in (1, 0))
    area = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    precision = statistics.fmean(sum(q >= p for q in pos) / sum(q >= p for q in pos + neg) for p in pos)
    assert (got["g"]["roc_auc"], got["g"]["average_precision"]) == pytest.approx((area, precision), abs=1e-12)
    assert (got["zero"]["roc_auc"], got["zero"]["average_precision"]) == (None, None)
    assert (got["pos"]["roc_auc"], got["pos"]["average_precision"]) == (None, 1.0)


def test_deep_medians_equal_the_aggregate(spark, sf001):
    reads = tables.site_reads(spark, sf001)
    wanted = {tuple(r) for r in site_statistics(reads, stats=["median"], with_count=False).collect()}
    assert {tuple(r) for r in exact_site_medians(reads).collect()} == wanted
    twice = exact_site_medians(reads.union(reads))
    assert {tuple(r) for r in twice.collect()} == wanted


def test_medians_of_shallow_and_deep_sites_together(spark, sf001):
    reads = tables.site_reads(spark, sf001)
    wanted = {tuple(r) for r in site_statistics(reads, stats=["median"], with_count=False).collect()}
    depths = [r["count"] for r in reads.groupBy(*SITE_KEYS).count().collect()]
    assert min(depths) <= 20 < max(depths)
    for deep_reads in (0, 20):
        assert {tuple(r) for r in exact_site_medians(reads, deep_reads=deep_reads).collect()} == wanted


def test_replicates_agree_and_lines_shift(spark):
    # Line A has three replicates, the third without common sites; replicate 1 has two runs.
    sheet = spark.createDataFrame([("a1", "A", 1), ("a1x", "A", 1), ("a2", "A", 2), ("a3", "A", 3), ("b1", "B", 1), ("no", "C", None)],
                                  "sample string, cell_line string, replicate int")
    scores = {"a1": [0.1, 0.4, 0.9], "a1x": [0.3, 0.4], "a2": [0.3, 0.2, 0.8], "b1": [0.6], "no": [0.5]}
    rows = [(s, "T", i, "K", v) for s, values in scores.items() for i, v in enumerate(values)] + [("a3", "T", 9, "K", 0.5)]
    merged = comparisons.replicate_scores(spark.createDataFrame(rows, f"sample string, {SITE}, score double"), sheet)
    got = {tuple(r)[:3]: (r["n_sites"], r["correlation"]) for r in comparisons.agreement_of_replicates(merged).collect()}
    assert got == {("A", 1, 2): (3, pytest.approx(statistics.correlation([0.2, 0.4, 0.9], [0.3, 0.2, 0.8]))), ("A", 1, 3): (0, None), ("A", 2, 3): (0, None)}
    (shift,) = comparisons.shift_between_lines(merged).collect()
    assert (shift["line_a"], shift["line_b"], shift["n_a"], shift["n_b"]) == ("A", "B", 2, 1)
    assert shift["shift"] == pytest.approx(0.35) and shift["t_statistic"] == pytest.approx(0.35 / (0.005 * 1.5) ** 0.5)


def test_constant_scores_have_neither_correlation_nor_statistic(spark):
    rows = [(line, rep, "T", i, "K", 0.1 * len(line)) for line in ("A", "BB") for rep in (1, 2) for i in range(3)]
    scores = spark.createDataFrame(rows, f"cell_line string, replicate int, {SITE}, score double")
    assert {(r["n_sites"], r["correlation"]) for r in comparisons.agreement_of_replicates(scores).collect()} == {(3, None)}
    assert {r["t_statistic"] for r in comparisons.shift_between_lines(scores).collect()} == {None}


def test_signal_shift_compares_whole_distributions(spark):
    values = {"A": [1.0, 2.0, 2.0, float("nan")], "B": [5.0, 6.0, None], "C": [1.0, 2.0, 2.0]}
    rows = [(line, "T", 1, "K", v) for line, vs in values.items() for v in vs] + [("A", "T", 2, "K", 1.0)]
    got = comparisons.signal_shift(spark.createDataFrame(rows, f"cell_line string, {SITE}, mean_c double"), ["A", "B", "C", "D"])
    assert {(r["line_a"], r["line_b"], r["n_a"], r["n_b"], r["distance"]) for r in got.collect()} == {
        ("A", "B", 3, 2, 1.0), ("A", "C", 3, 3, 0.0), ("B", "C", 2, 3, 1.0)}


def test_signal_shift_of_many_lines_equals_each_pair_alone(spark, capsys):
    rng = random.Random(7)
    values = {line: [round(rng.gauss(100 + i, 2), 1) for _ in range(20 + 9 * i)] for i, line in enumerate("ABCDE")}
    reads = spark.createDataFrame([(line, "T", 1, "K", v) for line, vs in values.items() for v in vs],
                                  f"cell_line string, {SITE}, mean_c double")
    shifts = comparisons.signal_shift(reads, list(values))
    # All lines are ranked in one row per value: no row is repeated per pair before they are ranked.
    shifts.explain()
    assert "explode" not in capsys.readouterr().out
    got = {(r["line_a"], r["line_b"]): r for r in shifts.collect()}
    assert len(got) == 10
    for (a, b), r in got.items():
        assert r["distance"] == pytest.approx(_distance(values[a], values[b]), abs=1e-12)
        assert (r["n_a"], r["n_b"]) == (len(values[a]), len(values[b]))
        assert (r["mean_a"], r["mean_b"]) == pytest.approx((statistics.fmean(values[a]), statistics.fmean(values[b])))
    assert comparisons.signal_shift(reads, ["A"]).count() == 0


def test_genes_count_transcripts_once(spark):
    sites = spark.createDataFrame([("A", "T1", 1, "K", 0.5), ("A", "T1", 1, "L", 0.25), ("A", "T2", 1, "K", 1.0), ("A", "T3", 1, "K", 1.0)],
                                  f"cell_line string, {SITE}, mean_score double")
    labels = spark.createDataFrame([("G", "T1", 5, 0), ("G", "T1", 5, 0), ("G", "T2", 1, 1), ("H", "T2", 2, 1), ("", "T3", 1, 1), (None, "T3", 1, 1)],
                                   "gene_id string, transcript_id string, transcript_position bigint, label int")
    got = {tuple(r) for r in comparisons.modification_of_genes(sites, labels).collect()}
    assert got == {("A", "G", 2, 3, 1.75, 1.0), ("A", "H", 1, 1, 1.0, 1.0)}


def test_drift_of_equal_and_moved_inputs(spark):
    base = spark.range(50).select(*[(F.col("id") % 7).cast("double").alias(c) for c in MODEL_INPUTS])
    sites = base.withColumn("sample", F.lit("same")).unionByName(
        base.withColumns({"sample": F.lit("moved"), "first_a": F.lit(100.0), "last_t": F.lit(None).cast("double")}))
    got = {(r["sample"], r["input"]): r for r in comparisons.input_drift(sites, base, ["same", "moved", "absent"]).collect()}
    assert len(got) == 80 and {r["n_sites"] for r in got.values()} == {50}
    assert {k[1]: r["distance"] for k, r in got.items() if r["distance"] > 0} == {"first_a": 1.0, "last_t": pytest.approx(42 / 50)}


def test_pooled_line_of_one_sample_scores_like_the_sample(spark, sf001):
    pooled = comparisons.score_pooled_cell_lines(spark, sf001)
    sheet = comparisons.sheet_of_lines(spark, sf001).groupBy("cell_line").agg(F.count("*").alias("n"), F.first("sample").alias("sample")).collect()
    scores = {tuple(r)[:4]: r["score"] for r in comparisons.scoring.score_study_end_to_end(spark, sf001).collect()}
    rows = pooled.collect()
    assert {tuple(r)[1:4] for r in rows} == {k[1:] for k in scores}
    for line in (r for r in sheet if r["n"] == 1):
        own = {tuple(r)[1:4]: r["score"] for r in rows if r["cell_line"] == line["cell_line"]}
        assert own == pytest.approx({k[1:]: v for k, v in scores.items() if k[0] == line["sample"]}, abs=1e-9)
