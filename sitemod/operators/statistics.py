"""Per-site summaries of the reads: the six statistics of each measure and the read count.

Every statistic comes out of one ``groupBy(site key).agg(...)``, so the reads
are shuffled once, by site key, after map-side partial aggregation.  Missing
measures (null or NaN) are skipped; a measure with no value at a site gives
null.  ``last`` follows ``read_idx`` (file order), never arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemod.functions.measures import missing_as_null, population_deviation
from sitemod.operators.distributions import group_medians
from sitemod.schema import MEASURES, READ_COUNT, SITE_KEYS, STATS


def stat_expression(measure: str, stat: str) -> Column:
    """Aggregate expression for one statistic of one measure."""
    x = missing_as_null(measure)
    if stat == "mean":
        return F.avg(x)
    if stat == "median":
        # Exact median over one group's buffer of value counts.
        return F.median(x)
    if stat == "min":
        return F.min(x)
    if stat == "max":
        return F.max(x)
    if stat == "std":
        # Population deviation: one value gives 0, not null.
        return population_deviation(x)
    if stat == "last":
        # Value of the greatest read_idx among reads where this measure exists.
        return F.max_by(x, F.when(x.isNotNull(), F.col("read_idx")))
    raise ValueError(f"unknown statistic {stat!r}")


def site_statistics(
    reads: DataFrame,
    stats: Iterable[str] = STATS,
    measures: Iterable[str] = MEASURES,
    keys: list[str] = SITE_KEYS,
    with_count: bool = True,
    medians_by_counts: bool = False,
) -> DataFrame:
    """One row per site key with ``<measure>_<stat>`` columns (stat outer, measure inner).

    ``read_count`` counts every read, including reads with missing measures
    and repeated rows.  Everything comes from one grouped aggregate; an exact
    median's buffer there holds the site's distinct values.  For sites with
    more distinct values than a task can hold, ``medians_by_counts`` takes the
    medians from :func:`exact_site_medians` and joins them on the site key.
    """
    stats, measures = list(stats), list(measures)
    others = [s for s in stats if s != "median" or not medians_by_counts]
    aggs = [stat_expression(m, s).alias(f"{m}_{s}") for s in others for m in measures]
    aggs.append(F.count(F.lit(1)).alias(READ_COUNT))
    out = reads.groupBy(*keys).agg(*aggs)
    if "median" in stats and medians_by_counts:
        out = out.join(exact_site_medians(reads, measures, keys), keys, "left")
    cols = [f"{m}_{s}" for s in stats for m in measures] + ([READ_COUNT] if with_count else [])
    return out.select(*keys, *cols)


#: Bands of values to one unit, for medians of deep sites: dwell times are small fractions of a second.
DWELL_BANDS, SIGNAL_BANDS = 10_000, 10

#: Sites with more reads than this are deep: their medians are found by bands of values.
DEEP_SITE_READS = 100_000


def exact_site_medians(reads: DataFrame, measures: Iterable[str] = MEASURES,
                       keys: list[str] = SITE_KEYS, deep_reads: int = DEEP_SITE_READS) -> DataFrame:
    """Exact median of each measure at every site, however deep the site.

    Sites of up to ``deep_reads`` reads take their medians from one grouped
    aggregate, whose buffers that number bounds.  The values of deeper sites,
    of which a table can hold only few, are ranked band by band, so neither
    their reads nor their distinct values meet in one task.  An even count
    averages the two middle values; a measure with no value gives null.
    """
    measures = list(measures)
    deep = F.broadcast(site_read_count(reads, keys).where(F.col(READ_COUNT) > deep_reads).select(*keys))
    shallow = reads.join(deep, keys, "left_anti").groupBy(*keys).agg(
        *[stat_expression(m, "median").alias(f"{m}_median") for m in measures]
    )
    return shallow.unionByName(_deep_site_medians(reads.join(deep, keys, "left_semi"), measures, keys))


def _deep_site_medians(reads: DataFrame, measures: list[str], keys: list[str]) -> DataFrame:
    # Measures are numbered so the value-level shuffle hashes a small integer, not a name.
    entries = F.array(*[
        F.struct(F.lit(i).alias("measure"), missing_as_null(m).alias("value")) for i, m in enumerate(measures)
    ])
    dwell = [i for i, m in enumerate(measures) if m.startswith("dwell")]
    bands = F.when(F.col("measure").isin(dwell), DWELL_BANDS).otherwise(SIGNAL_BANDS)
    medians = group_medians(reads.select(*keys, F.inline(entries)), [*keys, "measure"], bands)
    packed = medians.groupBy(*keys).agg(
        *[F.max(F.when(F.col("measure") == i, F.col("median"))).alias(f"{m}_median") for i, m in enumerate(measures)]
    )
    return site_keys(reads, keys).join(packed, keys, "left")


def site_read_count(reads: DataFrame, keys: list[str] = SITE_KEYS) -> DataFrame:
    return reads.groupBy(*keys).agg(F.count(F.lit(1)).alias(READ_COUNT))


def site_keys(reads: DataFrame, keys: list[str] = SITE_KEYS) -> DataFrame:
    """Distinct site keys; repeated reads do not repeat a site (a partial, map-side aggregate)."""
    return reads.select(*keys).distinct()


def approx_site_medians(
    reads: DataFrame,
    measures: Iterable[str] = MEASURES,
    keys: list[str] = SITE_KEYS,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate median of every measure at every site, with a bounded buffer.

    ``percentile_approx`` keeps a quantile summary of bounded size per group,
    merged map-side, so a site with millions of reads costs no more memory
    than a small one.  The returned value is one of the site's values whose
    rank is within ``n / accuracy`` of the exact median rank.
    """
    aggs = [
        F.percentile_approx(missing_as_null(m), 0.5, accuracy).alias(f"{m}_median_approx")
        for m in measures
    ]
    return reads.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias(READ_COUNT))
