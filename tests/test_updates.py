"""Scores kept current from deliveries of lines, and shuffled model inputs, against plain computations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sitemod.operators import model as mdl
from sitemod.operators.ordering import number_rows
from sitemod.operators.statistics import site_statistics
from sitemod.operators.summaries import merge_summaries, summarize_sites, summary_statistics
from sitemod.plans import ranking, scoring, updates
from sitemod.plans.model import training_rows
from sitemod.schema import FORMAT_JSON, MEASURES, READS_SCHEMA, ROLE_STUDY, SITE_KEYS
from sitemod.sources import signals, tables
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    return mdl.train_classifier(training_rows(spark, sf01), minInstancesPerNode=5, maxIter=5)


def _sites(rows):
    return {tuple(r[k] for k in SITE_KEYS): r for r in rows.collect()}


def test_merged_summaries_equal_those_of_all_reads(spark):
    # Made-up reads: few sites, so that some lie on one side only; missing, equal and huge values.
    rng = random.Random(5)
    values = [None, float("nan"), 0.1, 0.1, 1e8 + 0.25, 3.0, -2.5]
    rows = [("s", f"T{rng.randrange(9)}", rng.randrange(3), "AAGACCA", i, *[rng.choice(values) for _ in MEASURES]) for i in range(120)]
    rows += [("s", "even", 1, "AAGACCA", i, *[0.1] * 9) for i in range(7)] + [("s", "none", 1, "AAGACCA", 3, *[None] * 9)]
    rng.shuffle(rows)
    reads, first, second = (spark.createDataFrame(part, READS_SCHEMA) for part in (rows, rows[:40], rows[40:]))
    whole = site_statistics(reads, stats=["mean", "min", "max", "last", "std"])
    for a, b in ((first, second), (second, first), (reads.limit(0), reads), (reads, reads.limit(0))):
        merged = summary_statistics(merge_summaries(summarize_sites(a), summarize_sites(b)))
        assert same_rows(merged.select(whole.columns).collect(), whole.collect(), tol=1e-9)


def test_deliveries_end_at_the_scores_of_all_lines(spark, sf001, scratch, fitted):
    lines = tables.lines_of_samples(spark, sf001, role=ROLE_STUDY, format=FORMAT_JSON)
    quiet = lines.agg(F.min("sample")).first()[0]
    # Every third line comes first, so later deliveries hold earlier lines; one sample gets nothing new.
    early = (F.col("line_no") % 3 == 0) | (F.col("sample") == quiet)
    one = updates.score_delivery(spark, lines.where(early), fitted, scratch, "one")
    first = _sites(one)
    assert all((r.read_count_before, r.score_before) == (0, None) for r in first.values())
    changes = _sites(updates.score_delivery(spark, lines.where(~early), fitted, scratch, "two"))
    reads = signals.parse_signal_lines(lines).reads
    expected = _sites(scoring.score_reads(fitted, reads))
    counts = _sites(reads.groupBy(*SITE_KEYS).count())
    assert changes.keys() == expected.keys() and len({r.score for r in expected.values()}) > 1
    for key, r in changes.items():
        assert r.score_after == pytest.approx(expected[key].score, abs=1e-9) and r.read_count_after == counts[key]["count"]
        was = first.get(key)
        assert (r.read_count_before, r.score_before) == ((was.read_count_after, was.score_after) if was else (0, None))
        assert key[0] != quiet or (r.score_before, r.read_count_before) == (r.score_after, r.read_count_after)
    # Neither an empty delivery nor a repeated one changes anything.
    for some, name in ((lines.limit(0), "three"), (lines, "two")):
        again = _sites(updates.score_delivery(spark, some, fitted, scratch, name))
        assert {k: (r.score_before, r.score_after, r.read_count_after) for k, r in again.items()} == {
            k: (r.score_after, r.score_after, r.read_count_after) for k, r in changes.items()}
    assert _sites(updates.stored_scores(spark, scratch)).keys() == expected.keys()
    rejects = spark.read.parquet(f"{scratch}/rejects").select("sample", "file_path", "line_no", "reason")
    assert same_rows(rejects.collect(), signals.parse_signal_lines(lines).rejects.select(rejects.columns).collect())


def test_shuffled_areas_equal_a_plain_shuffle(spark):
    # Made-up sites: one input decides the label, one never varies, one is noise.
    rng = random.Random(3)
    rows = [("s", f"T{i}", i, "AAGACCA", x := rng.random(), 1.0, rng.random(), int(x + rng.gauss(0, 0.2) > 0.7), 1.0) for i in range(300)]
    names = [*SITE_KEYS, "deciding", "constant", "noise", "label", "weight"]
    sites = spark.createDataFrame(rows, names)
    inputs = ["deciding", "constant", "noise"]
    model = mdl.train_classifier(sites, inputs=inputs, minInstancesPerNode=5, maxIter=3)
    got = ranking.shuffled_areas(model, sites, inputs, seed=7)

    drawn = sorted(sites.withColumn("draw", F.xxhash64(*SITE_KEYS, F.lit(7))).collect(), key=lambda r: r.draw)
    for name in [ranking.UNTOUCHED, *inputs]:
        moved = [{**r.asDict(), **({name: drawn[i - 1][name]} if name else {})} for i, r in enumerate(drawn)]
        scored = mdl.score(model, spark.createDataFrame(moved), keep=["label"]).collect()
        pos, neg = ([r.score for r in scored if r.label == y] for y in (1, 0))
        assert got[name] == pytest.approx(sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg), abs=1e-12)
    assert got["constant"] == got[ranking.UNTOUCHED] > got["deciding"] + 0.2


def test_rows_are_numbered_in_order(spark):
    rows = [(i * 7919 % 1000, "x") for i in range(1000)]
    numbered = number_rows(spark.createDataFrame(rows, "value int, other string").repartition(5), ["value"], "place").collect()
    assert sorted((r.value, r.place) for r in numbered) == [(i, i + 1) for i in range(1000)]
    assert number_rows(spark.createDataFrame([], "value int"), ["value"], "place").count() == 0
