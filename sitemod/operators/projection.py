"""Samples as points on the plane that shows most of their differences."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Smaller parts of the variance come from rounding.
ROUNDING = 1e-12


def plane_of_products(products: np.ndarray) -> tuple[np.ndarray, list[float | None]]:
    """Coordinates of points on their first two principal axes, and the axes' shares of the variance.

    ``products`` holds the inner products of all centred points. On each axis the coordinate of
    greatest magnitude is positive; of equal ones, the first.
    """
    places, shares = np.zeros((len(products), 2)), [None, None]
    total = float(np.trace(products))
    if total <= 1e-18:
        return places, shares
    sizes, axes = np.linalg.eigh(products)
    for i in range(2):
        size = sizes[-1 - i]
        shares[i] = min(1.0, float(size) / total) if size > ROUNDING * total else 0.0
        if shares[i]:
            place = axes[:, -1 - i] * np.sqrt(size)
            greatest = np.flatnonzero(np.abs(place) >= np.abs(place).max() * (1 - 1e-9))[0]
            places[:, i] = place * np.sign(place[greatest])
    return places, shares


def sample_plane(scores: DataFrame, by: Sequence[str], sample: str = "sample", score: str = "score") -> DataFrame:
    """Place every sample by its scores at the ``by`` sites that all samples have.

    Sites stay on the cluster: only the inner products of the samples, a table of their number
    squared, reach the driver.
    """
    samples = sorted(r[sample] for r in scores.select(sample).distinct().collect())
    points = F.array_sort(F.collect_list(F.struct(F.col(sample).alias("s"), F.col(score).alias("v"))))
    shared = scores.groupBy(*by).agg(points.alias("points"), F.avg(score).alias("centre")).where(F.size("points") == len(samples))
    centre = F.col("centre")
    pairs = F.flatten(F.transform("points", lambda a, i: F.transform(
        F.slice("points", i + 1, F.size("points")),
        lambda b: F.struct(a["s"].alias("a"), b["s"].alias("b"), ((a["v"] - centre) * (b["v"] - centre)).alias("product")),
    )))
    sums = shared.select(F.inline(pairs)).groupBy("a", "b").agg(F.sum("product").alias("product"), F.count(F.lit(1)).alias("n")).collect()
    order = {name: i for i, name in enumerate(samples)}
    products = np.zeros((len(samples), len(samples)))
    for row in sums:
        a, b = order[row["a"]], order[row["b"]]
        products[a, b] = products[b, a] = row["product"]
    places, shares = plane_of_products(products)
    n_sites = sums[0]["n"] if sums else 0
    rows = [(name, n_sites, float(x), float(y), *shares) for name, (x, y) in zip(samples, places)]
    return scores.sparkSession.createDataFrame(rows, f"`{sample}` string, n_sites bigint, x double, y double, x_share double, y_share double")
