"""Significance, signal levels, sample maps and thresholds against plain Python, over small rows made up here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitemod.operators.levels import signal_levels
from sitemod.operators.projection import sample_plane
from sitemod.operators.significance import add_significance, scaled_distance
from sitemod.plans.calls import best_threshold, call_sites


def _chance(z: float) -> float:
    if z == 0:
        return 1.0
    return min(1.0, max(0.0, math.fsum(2 * (-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 2000))))


def test_significance_equals_the_plain_procedure(spark):
    rng = random.Random(3)
    rows = [(pair, i, rng.choice([0.0, 0.01, 0.2, 0.5, 1.0, rng.random()]), rng.choice([1, 7, 300, 5000]), rng.randint(1, 900)) for pair in "xy" for i in range(150)]
    table = spark.createDataFrame(rows, "pair string, site int, distance double, n_a bigint, n_b bigint")
    z = scaled_distance(F.col("distance"), F.col("n_a"), F.col("n_b"))
    got = {(r["pair"], r["site"]): r for r in add_significance(table, ["pair"], z).collect()}
    assert len(got) == len(rows)
    for pair in "xy":
        chances = {i: _chance(d * math.sqrt(a * b / (a + b))) for p, i, d, a, b in rows if p == pair}
        rates = {p: p * len(chances) / sum(q <= p + 1e-13 for q in chances.values()) for p in chances.values()}
        for i, p in chances.items():
            row = got[pair, i]
            assert row["p_value"] == pytest.approx(p, abs=1e-11)
            assert row["q_value"] == pytest.approx(min(r for q, r in rates.items() if q >= p), abs=1e-9)
            assert 0 <= row["p_value"] <= row["q_value"] <= 1


def _levels(lines: dict[str, list[float]]) -> tuple:
    """Fifty rounds for one site, read by read."""
    x = [(line, v) for line, values in lines.items() for v in values]
    values = [v for _, v in x]
    low, high, mean = min(values), max(values), sum(values) / len(x)
    sd = max(0.1, math.sqrt(sum((v - mean) ** 2 for v in values) / len(x)))
    share = dict.fromkeys(lines, 0.5)
    for _ in range(50):
        w = []
        for line, v in x:
            a, b = share[line] * math.exp(-((v - high) ** 2) / 2 / sd**2), (1 - share[line]) * math.exp(-((v - low) ** 2) / 2 / sd**2)
            w.append(a / (a + b))
        new = {line: sum(p for (other, _), p in zip(x, w) if other == line) / len(lines[line]) for line in lines}
        high = sum(p * v for p, v in zip(w, values)) / sum(w)
        low = sum((1 - p) * v for p, v in zip(w, values)) / (len(x) - sum(w))
        sd = max(0.1, math.sqrt(sum(p * (v - high) ** 2 + (1 - p) * (v - low) ** 2 for p, v in zip(w, values)) / len(x)))
        change, share = max(abs(new[line] - share[line]) for line in lines), new
    return low, high, sd, share, change


def test_signal_levels_equal_a_fit_read_by_read(spark, monkeypatch):
    rng = random.Random(8)
    sites = {s: {line: [round(rng.gauss(100 if rng.random() < p else 92, 2), 1) for _ in range(n)] for line, p, n in (("A", 0.2, 60), ("B", 0.7, 40), ("C", 0.5, s + 1))}
             for s in range(6)}
    rows = [(s, line, v) for s, lines in sites.items() for line, values in lines.items() for v in values]
    rows += [(50, "A", 80.5), (50, "A", 80.5), (50, "B", 80.5), (51, "A", None), (0, "A", float("nan")), (0, "Z", float("inf"))]
    table = spark.createDataFrame(rows, "site int, line string, mean_c double")
    monkeypatch.setattr("sitemod.operators.levels.VALUES_AT_ONCE", 100)
    got = {(r["site"], r["line"]): r for r in signal_levels(table, ["site"], "line", "mean_c").collect()}
    assert len(got) == 6 * 3 + 2
    for s, lines in sites.items():
        low, high, sd, share, change = _levels(lines)
        for line, values in lines.items():
            row = got[s, line]
            assert row["n_reads"] == len(values)
            assert [row[c] for c in ("low", "high", "sd", "share_high", "last_change")] == pytest.approx([low, high, sd, share[line], change], abs=1e-8)
    row = got[50, "A"]
    assert (row["n_reads"], row["low"], row["high"], row["sd"], row["share_high"], row["last_change"]) == (2, 80.5, 80.5, 0.1, None, None)


def test_sample_plane_equals_a_decomposition_of_all_scores(spark):
    rng = np.random.default_rng(4)
    scores = rng.random((5, 40))
    rows = [(f"s{i}", site, float(v)) for i, own in enumerate(scores) for site, v in enumerate(own)] + [("s0", 99, 0.5)]
    table = spark.createDataFrame(rows, "sample string, site int, score double")
    got = sample_plane(table, ["site"]).orderBy("sample").collect()
    u, s, _ = np.linalg.svd(scores - scores.mean(axis=0), full_matrices=False)
    for i, axis in enumerate("xy"):
        place = u[:, i] * s[i]
        place *= np.sign(place[np.abs(place).argmax()])
        assert [r[axis] for r in got] == pytest.approx(place.tolist(), abs=1e-9)
        assert [r[f"{axis}_share"] for r in got] == pytest.approx([s[i] ** 2 / (s**2).sum()] * 5)
    assert {r["n_sites"] for r in got} == {40}
    two = sample_plane(table.where("sample < 's2'"), ["site"]).orderBy("sample").collect()
    assert two[0]["x"] == pytest.approx(-two[1]["x"]) and two[0]["x"] > 0 and (two[0]["y"], two[0]["y_share"]) == (0, 0)
    for alone in (table.where("sample = 's1'"), table.where("sample = 's1' and site < 3 or sample = 's2' and site > 5")):
        assert {(r["x"], r["y"], r["x_share"], r["y_share"]) for r in sample_plane(alone, ["site"]).collect()} == {(0, 0, None, None)}


def test_threshold_has_the_highest_f1_and_calls_mean_scores(spark):
    rng = random.Random(6)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(300)]
    best = best_threshold(spark.createDataFrame(rows, "score double, label int"))

    def f1(t: float) -> float:
        hits = sum(y for s, y in rows if s >= t)
        return 2 * hits / (sum(s >= t for s, _ in rows) + sum(y for _, y in rows))

    wanted = max({s for s, _ in rows}, key=lambda t: (f1(t), t))
    assert (best["threshold"], best["f1"]) == (wanted, pytest.approx(f1(wanted)))
    assert best_threshold(spark.createDataFrame([(0.5, 0)], "score double, label int")) is None
    scores = spark.createDataFrame([("a1", "T", 1, "K", 0.25), ("a2", "T", 1, "K", 0.75), ("a1", "T", 2, "K", 0.25), ("no", "T", 1, "K", 0.9)],
                                   "sample string, transcript_id string, transcript_position bigint, kmer string, score double")
    sheet = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("no", None)], "sample string, cell_line string")
    assert {tuple(r)[2:] for r in call_sites(scores, sheet, 0.5).collect()} == {(1, "K", 2, 0.5, 0.5, True), (2, "K", 1, 0.25, 0.5, False)}
