"""Expressions over the nine read measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemod.schema import MEASURES


def missing_as_null(col: Column | str) -> Column:
    """A measure with NaN turned into null, so both count as missing.

    Spark's ``avg``, ``max`` and ``stddev_pop`` let NaN win and ``median``
    shifts with it; statistics here skip missing values instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def normalize_measures(reads: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Replace NaN by null in every measure column, keeping all other columns."""
    return reads.withColumns({m: missing_as_null(m) for m in measures})


def population_deviation(x: Column) -> Column:
    """Population standard deviation, exactly 0 when all values are equal.

    Merged partial deviations of equal values need not come out as 0.
    """
    return F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.stddev_pop(x))


def zscore(x: Column, mean: Column, std: Column) -> Column:
    """(x - mean) / std with population std; 0 when std is 0, null when x is null."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        std == 0, F.lit(0.0)
    ).otherwise((x.cast("double") - mean) / std)
