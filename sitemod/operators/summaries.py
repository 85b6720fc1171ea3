"""Site summaries that can be stored and merged, so that new reads never need the old ones.

A summary row holds, for each measure of a site, the number of known values, their mean, sum of
squared deviations, minimum and maximum, and the last value in file order with its place. Two
summaries merge into that of all reads. Medians cannot be merged and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemod.functions.measures import missing_as_null
from sitemod.schema import MEASURES, READ_COUNT, SITE_KEYS


def summarize_sites(reads: DataFrame) -> DataFrame:
    """One row per site: its key, ``read_count`` and a struct of sums for each measure."""

    def summary(measure: str) -> Column:
        x = missing_as_null(measure)
        place = F.when(x.isNotNull(), F.col("read_idx"))
        return F.struct(
            F.count(x).alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("squares"),
            F.min(x).alias("min"), F.max(x).alias("max"), F.max(place).alias("last_at"), F.max_by(x, place).alias("last"),
        )

    return reads.groupBy(*SITE_KEYS).agg(F.count(F.lit(1)).alias(READ_COUNT), *[summary(m).alias(m) for m in MEASURES])


def _merged(measure: str) -> Column:
    def part(side: str, field: str) -> Column:
        return F.col(f"{side}.{measure}.{field}")

    n_a, n_b = (F.coalesce(part(side, "n"), F.lit(0)) for side in "ab")
    apart = part("b", "mean") - part("a", "mean")
    known = [F.coalesce(part(side, "squares"), F.lit(0.0)) for side in "ab"]
    newer = part("a", "last_at").isNull() | (part("b", "last_at") > part("a", "last_at"))
    return F.struct(
        (n_a + n_b).alias("n"),
        F.coalesce(part("a", "mean") + apart * n_b / (n_a + n_b), part("a", "mean"), part("b", "mean")).alias("mean"),
        (known[0] + known[1] + F.coalesce(apart * apart * n_a * n_b / (n_a + n_b), F.lit(0.0))).alias("squares"),
        F.least(part("a", "min"), part("b", "min")).alias("min"),
        F.greatest(part("a", "max"), part("b", "max")).alias("max"),
        F.greatest(part("a", "last_at"), part("b", "last_at")).alias("last_at"),
        F.when(newer, part("b", "last")).otherwise(part("a", "last")).alias("last"),
    )


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Summaries of the reads of both sides; sites may be on one side only."""
    count = F.coalesce(F.col(f"a.{READ_COUNT}"), F.lit(0)) + F.coalesce(F.col(f"b.{READ_COUNT}"), F.lit(0))
    return a.alias("a").join(b.alias("b"), SITE_KEYS, "full").select(
        *SITE_KEYS, count.alias(READ_COUNT), *[_merged(m).alias(m) for m in MEASURES]
    )


def summary_statistics(summaries: DataFrame) -> DataFrame:
    """The sites' mean, min, max, std and last of each measure, named as in the site statistics."""

    def deviation(m: str) -> Column:
        # Rounding must not give equal values a deviation.
        spread = F.sqrt(F.try_divide(f"{m}.squares", f"{m}.n"))
        return F.when(F.col(f"{m}.min") == F.col(f"{m}.max"), F.lit(0.0)).otherwise(spread)

    plain = [F.col(f"{m}.{s}").alias(f"{m}_{s}") for s in ("mean", "min", "max", "last") for m in MEASURES]
    return summaries.select(*SITE_KEYS, READ_COUNT, *plain, *[deviation(m).alias(f"{m}_std") for m in MEASURES])
