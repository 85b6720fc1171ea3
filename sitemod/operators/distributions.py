"""Ranks and shares of values within groups of any size, without sorting a group in one task.

Equal values are counted first, so copies collapse before the shuffle. Distinct values are then
put into bands of equal width; running counts over a group's bands, plus those inside each band,
give every value's rank. No task holds more than one band of a group, or its list of bands.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_counts(values: DataFrame, by: Sequence[str], counts: Sequence[str], bands_per_unit: float | Column) -> DataFrame:
    """One row per group and distinct ``value``: for each count column ``n`` its sum at the value,
    ``n_upto`` (the sum over all values up to it, itself included) and ``n_total``.

    ``values`` has the ``by`` columns, ``value`` (double, rows with null or NaN are left out) and
    the count columns. Pick ``bands_per_unit`` so that a group has neither too many bands nor too
    many distinct values in one; it changes the work, never the result. It may depend on the group.
    """
    by = list(by)
    known = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    at_value = known.groupBy(*by, "value").agg(*[F.sum(n).alias(n) for n in counts])
    # Values without a band are dropped here, not only by the join below: both its sides then read one shuffle.
    at_value = at_value.withColumn("__band", F.floor(F.col("value") * bands_per_unit)).where("__band IS NOT NULL")
    group = Window.partitionBy(*by)
    earlier = group.orderBy("__band").rowsBetween(Window.unboundedPreceding, -1)
    bands = at_value.groupBy(*by, "__band").agg(*[F.sum(n).alias(n) for n in counts]).select(
        *by, "__band",
        *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"__{n}_before") for n in counts],
        *[F.sum(n).over(group).alias(f"{n}_total") for n in counts],
    )
    inside = Window.partitionBy(*by, "__band").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return at_value.join(bands, [*by, "__band"]).select(
        *by, "value", *counts,
        *[(F.col(f"__{n}_before") + F.sum(n).over(inside)).alias(f"{n}_upto") for n in counts],
        *[f"{n}_total" for n in counts],
    )


def compare_distributions(values: DataFrame, by: Sequence[str], bands_per_unit: float | Column) -> DataFrame:
    """Compare two sets of values, counted by ``n_a`` and ``n_b``, in every group that has both.

    Gives n_a, n_b, mean_a, mean_b and ``distance``, the greatest difference between the shares
    of both sides that lie at or below a value (the two-sample Kolmogorov-Smirnov statistic).
    """
    ranked = running_counts(values, by, ["n_a", "n_b"], bands_per_unit).where("n_a_total > 0 and n_b_total > 0")
    apart = F.abs(F.col("n_a_upto") / F.col("n_a_total") - F.col("n_b_upto") / F.col("n_b_total"))

    def mean(n: str) -> Column:
        return F.sum(F.col("value") * F.col(n)) / F.sum(n)

    return ranked.groupBy(*by).agg(
        F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"),
        mean("n_a").alias("mean_a"), mean("n_b").alias("mean_b"), F.max(apart).alias("distance"),
    )


def compare_each_pair(values: DataFrame, by: Sequence[str], counts: Sequence[str], bands_per_unit: float | Column) -> DataFrame:
    """:func:`compare_distributions` for every pair of several sets of values, each with its own count column.

    All sets are ranked together, so the rows ranked do not grow with the number of pairs. ``a``
    and ``b`` are the places of a pair's sets in ``counts``, of which there are at least two.
    """
    ranked = running_counts(values, by, counts, bands_per_unit)
    share = [F.try_divide(F.col(f"{n}_upto"), F.col(f"{n}_total")) for n in counts]
    pairs = list(combinations(range(len(counts)), 2))
    found = ranked.groupBy(*by).agg(
        *[F.sum(n).alias(n) for n in counts],
        *[F.sum(F.when(F.col(n) > 0, F.col("value") * F.col(n))).alias(f"__{n}_sum") for n in counts],
        *[F.max(F.abs(share[a] - share[b])).alias(f"__apart_{a}_{b}") for a, b in pairs],
    )

    def mean(n: str) -> Column:
        return F.try_divide(F.col(f"__{n}_sum"), F.col(n))

    rows = F.array(*[
        F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(counts[a]).alias("n_a"), F.col(counts[b]).alias("n_b"),
            mean(counts[a]).alias("mean_a"), mean(counts[b]).alias("mean_b"), F.col(f"__apart_{a}_{b}").alias("distance"),
        )
        for a, b in pairs
    ])
    return found.select(*by, F.inline(rows)).where("n_a > 0 and n_b > 0")


def group_medians(values: DataFrame, by: Sequence[str], bands_per_unit: float | Column) -> DataFrame:
    """Exact ``median`` of ``value`` in every group that has any; an even count averages the middle two.

    Meant for few and deep groups: bands are counted first, and only the values of the one or two
    bands that hold a group's middle ranks (broadcast, as they are few) are then shuffled.
    """
    by = list(by)
    known = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    known = known.withColumn("__band", F.floor(F.col("value") * bands_per_unit))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("__band").rowsBetween(Window.unboundedPreceding, -1)
    bands = known.groupBy(*by, "__band").agg(F.count(F.lit(1)).alias("n")).select(
        *by, "__band", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"), F.sum("n").over(group).alias("__total")
    )
    # The middle ranks, counted from 1, are the same one for an odd count.
    low, high = F.expr("(__total + 1) div 2"), F.expr("__total div 2 + 1")
    middle = bands.where((F.col("__before") < high) & (F.col("__before") + F.col("n") >= low)).drop("n")
    at_value = known.join(F.broadcast(middle), [*by, "__band"]).groupBy(*by, "__band", "__before", "__total", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    inside = Window.partitionBy(*by, "__band").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = at_value.withColumn("__upto", F.col("__before") + F.sum("n").over(inside))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank <= F.col("__upto")) & (rank > F.col("__upto") - F.col("n")), F.col("value")))

    return ranked.groupBy(*by).agg(((at(low) + at(high)) / 2).alias("median"))


def ranking_quality(scored: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """``roc_auc`` and ``average_precision`` of scores from 0 to 1 against a 0/1 label, per group.

    Both are exact. Equal scores count half in the area, and stand together in the precision.
    The area is null unless both classes occur, the precision unless a positive does.
    """
    positive = F.col(label).cast("long")
    values = scored.select(*by, F.col(score).alias("value"), positive.alias("pos"), (1 - positive).alias("neg"))
    ranked = running_counts(values, by, ["pos", "neg"], bands_per_unit=10_000)
    pos, neg = F.col("pos"), F.col("neg")
    pos_from, neg_from = (F.col(f"{n}_total") - F.col(f"{n}_upto") + F.col(n) for n in ("pos", "neg"))
    return ranked.groupBy(*by).agg(
        F.try_divide(F.sum(pos * (F.col("neg_upto") - neg / 2)), F.sum(pos) * F.sum(neg)).alias("roc_auc"),
        F.try_divide(F.sum(pos * pos_from / (pos_from + neg_from)), F.sum(pos)).alias("average_precision"),
    )
