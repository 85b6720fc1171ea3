"""Significance of distances between two samples' distributions, corrected for the number of tests."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemod.operators.distributions import running_counts

#: From this scaled distance on, the probability is 0 as a double.
CERTAIN = 28.0
BANDS_PER_UNIT = 1000


def scaled_distance(distance: Column, n_a: Column, n_b: Column) -> Column:
    """The distance in units that mean the same at every number of values."""
    return distance * F.sqrt(n_a * (n_b / (n_a + n_b)))


def distance_probability(z: Column) -> Column:
    """Large-sample chance of a scaled distance of at least ``z`` between samples of one distribution."""
    far = sum((2 * (-1) ** (k - 1) * F.exp(-2 * k * k * z * z) for k in range(1, 6)), F.lit(0.0))
    # Below 1 that series converges slowly, and an equal one in 1 / z fast.
    terms = sum((F.exp(F.try_divide(F.lit(-((2 * k - 1) * math.pi) ** 2 / 8), z * z)) for k in range(1, 5)), F.lit(0.0))
    near = 1 - F.try_divide(math.sqrt(2 * math.pi) * terms, z)
    chance = F.when(z < 0.05, 1.0).when(z < 1, near).otherwise(far)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), chance))


def add_significance(tests: DataFrame, by: Sequence[str], z: Column) -> DataFrame:
    """Add ``p_value`` and ``q_value``, the false discovery rate (Benjamini-Hochberg) within each ``by`` group.

    Ranks and least rates come from bands of distances, so no group of tests is sorted in one task.
    """
    by = list(by)
    # Greater distances are less probable, so they rank first.
    tests = tests.withColumn("value", -F.least(z, F.lit(CERTAIN)))
    ranked = running_counts(tests.select(*by, "value", F.lit(1).alias("n")), by, ["n"], BANDS_PER_UNIT)
    rates = ranked.withColumn("p_value", distance_probability(-F.col("value"))).select(
        *by, "value", "p_value",
        (F.col("p_value") * F.col("n_total") / F.col("n_upto")).alias("__rate"),
        F.floor(F.col("value") * BANDS_PER_UNIT).alias("__band"),
    )
    later = Window.partitionBy(*by).orderBy(F.desc("__band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = rates.groupBy(*by, "__band").agg(F.min("__rate").alias("__least")).select(
        *by, "__band", F.min("__least").over(later).alias("__later")
    )
    inside = Window.partitionBy(*by, "__band").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    found = rates.join(bands, [*by, "__band"]).select(
        *by, "value", "p_value", F.least(F.min("__rate").over(inside), F.col("__later")).alias("q_value")
    )
    return tests.join(found, [*by, "value"]).drop("value")
