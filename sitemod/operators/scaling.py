"""Standardisation of site values within each sample.

A site's z-score is ``(x - m) / s`` with ``m`` and ``s`` the mean and
population deviation of the column over the non-null values among the
sample's sites; a constant column (or a single site) gives 0 and a null value
stays null.  The statistics come from one grouped aggregate with one row per
sample, broadcast back to the sites: the broadcast side is bounded by the
number of samples, and no window ever puts a whole sample in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemod.functions.measures import population_deviation, zscore


def _mean(c: str) -> str:
    return f"__mean__{c}"


def _std(c: str) -> str:
    return f"__std__{c}"


def _count(c: str) -> str:
    return f"__n__{c}"


def group_statistics(sites: DataFrame, columns: Sequence[str], by: Sequence[str] = ("sample",)) -> DataFrame:
    """One row per group: count, mean and population deviation of each column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(_count(c)), F.avg(x).alias(_mean(c)), population_deviation(x).alias(_std(c))]
    return sites.groupBy(*by).agg(*aggs)


def scaling_statistics(sites: DataFrame, columns: Sequence[str], by: str = "sample") -> DataFrame:
    """Long form of the scaling statistics: (sample, feature, n_sites, mean, std).

    The grouped aggregate runs first, so the reshaping touches one row per
    sample, not one per site.
    """
    wide = group_statistics(sites, columns, [by])
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(_count(c)).alias("n_sites"),
                 F.col(_mean(c)).alias("mean"), F.col(_std(c)).alias("std"))
        for c in columns
    ])
    return wide.select(by, F.inline(entries))


def standardize(
    sites: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = ("sample",),
    cast_double: Sequence[str] = (),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Z-score ``columns`` within each group of ``by``; other columns pass through.

    The statistics come from ``fit_on`` when given (for example the training
    part of a split), else from ``sites`` themselves.  Columns in
    ``cast_double`` that are not standardised are cast to double so that
    callers can give model inputs one numeric type.
    """
    by = list(by)
    stats = group_statistics(sites if fit_on is None else fit_on, columns, by)
    joined = sites.join(F.broadcast(stats), by, "left")
    out = []
    for c in sites.columns:
        if c in columns:
            out.append(zscore(F.col(c), F.col(_mean(c)), F.col(_std(c))).alias(c))
        elif c in cast_double:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def standardize_with(sites: DataFrame, columns: Sequence[str], reference: dict[str, tuple[float, float]]) -> DataFrame:
    """Z-score ``columns`` with given (mean, std) pairs instead of the sites' own.

    ``reference`` holds one pair per column, for example the training
    dataset's statistics; a site's row then depends on no other site.
    """
    out = []
    for c in sites.columns:
        if c in columns:
            m, s = reference[c]
            mean = F.lit(m).cast("double")
            std = F.lit(s).cast("double")
            out.append(zscore(F.col(c), mean, std).alias(c))
        else:
            out.append(F.col(c))
    return sites.select(*out)


def reference_statistics(sites: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(mean, population std) of each column over all given sites, as one driver-side row."""
    row = group_statistics(sites, columns, []).first()
    return {c: (row[_mean(c)], row[_std(c)]) for c in columns}
