"""Hard negatives against a search over all pairs, on small tables made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitemod.llm import hard_negatives
from sitemod.llm.hard_negatives import curve_places, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _rows() -> list[tuple]:
    """Clustered vectors with ties, equal vectors, repeated rows and ids, and unusable rows."""
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.25, 1.0]) + rng.randrange(3) / 256 + (i % 4 == k) for k in range(6)], i % 3) for i in range(150)]
    rows += [(i, rows[7][1], 2) for i in range(150, 190)]
    rows += [rows[3], (5, rows[9][1], 1), (200, None, 1), (210, [0.1, None], 1), (220, [float("nan")] * 6, 1), (230, [float("inf")], 0)]
    return [(*r, "clash") for r in [*rows, (240, [1.0] * 6, None), (None, [1.0] * 6, 1), (250, [1.0, 2.0], 1), (260, [], 0), (270, [-9.0] * 6, 7)]]


def _expected(rows: list[tuple]) -> set[tuple]:
    known = {
        (i, label, tuple(int(np.floor(256 * np.float32(x))) for x in [*vector, *[0.0] * (6 - len(vector))]))
        for i, vector, label, _ in rows
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector)
    }
    found = set()
    for anchor, label, vector in known:
        if anchor % 10 or anchor in {i for i, other, values in known if (other, values) < (label, vector) and i == anchor}:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, values)), i, other) for i, other, values in known if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, small):
    if small:  # Several blocks of a label, several groups of anchors.
        for name, size in {"BLOCK_ROWS": 8, "GROUP_ANCHORS": 8, "SCORED_ANCHORS": 2}.items():
            monkeypatch.setattr(hard_negatives, name, size)
    rows = _rows()
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == sorted(_expected(rows))


def test_no_vectors_and_no_anchors(spark):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    assert mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(rows, F.col("vec_id") < 0).count() == 0


def test_steps_of_the_curve_lead_to_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    places = curve_places(grid, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
