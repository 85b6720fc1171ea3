"""Building blocks for the reference SQL that states what the site jobs return.

The statements run on DuckDB (and Spark SQL) over the input tables registered
as views under their own names.  Standardisation is written with windows
over the sample here, which is the plain statement of the definition; the
jobs themselves use a grouped aggregate and a broadcast join instead.
"""

from __future__ import annotations

from sitemod.schema import MEASURES, MOTIFS, READ_COUNT, SITE_KEYS

KEYS = ", ".join(SITE_KEYS)

_STAT_SQL = {
    "mean": "avg({x})",
    "median": "median({x})",
    "min": "min({x})",
    "max": "max({x})",
    "std": "stddev_pop({x})",
    "last": "arg_max({x}, read_idx) FILTER (WHERE {x} IS NOT NULL)",
}


def is_nan(m: str) -> str:
    """True for NaN.  Written as a text test because DuckDB folds ``isnan`` away using
    Parquet column statistics, which leave NaN out."""
    return f"lower(CAST({m} AS VARCHAR)) = 'nan'"


def clean(m: str) -> str:
    """A measure with NaN as NULL."""
    return f"CASE WHEN {is_nan(m)} THEN NULL ELSE {m} END"


def site_stats_select(stats: list[str], count: bool) -> str:
    """SELECT over site_reads grouped by site key with the given statistics."""
    cols = [f"CAST({_STAT_SQL[s].format(x=clean(m))} AS DOUBLE) AS {m}_{s}" for s in stats for m in MEASURES]
    if count:
        cols.append(f"CAST(count(*) AS BIGINT) AS {READ_COUNT}")
    return f"SELECT {KEYS}, {', '.join(cols)} FROM site_reads GROUP BY {KEYS}"


def flag_columns(kmer: str = "kmer") -> list[str]:
    """The 26 sequence flags as SQL expressions over a kmer column."""
    mid = f"CASE WHEN length({kmer}) >= 2 THEN substr({kmer}, 2, length({kmer}) - 2) ELSE '' END"
    last = f"CASE WHEN length({kmer}) >= 2 THEN substr({kmer}, length({kmer}), 1) ELSE '' END"
    out = [f"CAST(coalesce(contains({mid}, '{m}'), false) AS INTEGER) AS motif_{m.lower()}" for m in MOTIFS]
    out += [f"CAST(coalesce(substr({kmer}, 1, 1) = '{b}', false) AS INTEGER) AS first_{b.lower()}" for b in "ACGT"]
    out += [f"CAST(coalesce({last} = '{b}', false) AS INTEGER) AS last_{b.lower()}" for b in "ACGT"]
    return out


def zscore_sql(col: str, by: str = "sample", cast: str = "DOUBLE") -> str:
    """(x - mean) / population std over the sample's non-null values; 0 when std is 0."""
    x = f"CAST({col} AS {cast})"
    std = f"stddev_pop({x}) OVER (PARTITION BY {by})"
    mean = f"avg({x}) OVER (PARTITION BY {by})"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {std} = 0 THEN 0.0 ELSE ({x} - {mean}) / {std} END"
