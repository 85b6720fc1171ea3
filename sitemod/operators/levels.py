"""Two signal levels of a site and each group's share of the higher one, fitted for many sites at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 50
LEAST_SD = 0.1
#: Sites are fitted together until they hold about so many distinct values.
VALUES_AT_ONCE = 1 << 19


def _fit(sites: pa.RecordBatch, rounds: int) -> pa.RecordBatch:
    """Expectation-maximisation of all sites of a batch; its last column lists their counted values."""
    points = sites.column(sites.num_columns - 1)
    names, x, n = points.flatten().flatten()
    names, x, n = names.dictionary_encode(), x.to_numpy(zero_copy_only=False), n.to_numpy(zero_copy_only=False).astype(float)
    lengths = pc.list_value_length(points).to_numpy(zero_copy_only=False)
    site = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    groups, member = np.unique(site * len(names.dictionary) + names.indices.to_numpy(), return_inverse=True)
    owner = groups // len(names.dictionary)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(site, values, minlength=len(lengths))

    def deviation(squares: np.ndarray) -> np.ndarray:
        return np.maximum(np.sqrt(total(squares) / reads), LEAST_SD)

    reads, size = total(n), np.bincount(member, n)
    least, greatest = np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
    low, high = least, greatest
    sd = deviation(n * (x - (total(n * x) / reads)[site]) ** 2)
    share, change = np.full(len(groups), 0.5), np.zeros(len(groups))
    # A share of 0 or 1 has infinite odds, which give the right weights.
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        for _ in range(rounds):
            odds = np.log(share / (1 - share))[member] + ((high - low) / sd**2)[site] * (x - ((high + low) / 2)[site])
            upper = n / (1 + np.exp(-odds))
            lower = n - upper
            after = np.clip(np.bincount(member, upper) / size, 0, 1)
            high = np.where(total(upper) > 0, total(upper * x) / total(upper), high)
            low = np.where(total(lower) > 0, total(lower * x) / total(lower), low)
            sd = deviation(upper * (x - high[site]) ** 2 + lower * (x - low[site]) ** 2)
            share, change = after, np.abs(after - share)
    equal = least == greatest
    low, high = np.where(equal, least, low), np.where(equal, least, high)
    last_change = np.maximum.reduceat(change, np.searchsorted(owner, np.arange(len(lengths))))
    keys = sites.select(list(range(sites.num_columns - 1))).take(pa.array(owner))
    columns = {
        "n_reads": pa.array(size.round().astype(np.int64)),
        "low": pa.array(low[owner]), "high": pa.array(high[owner]), "sd": pa.array(sd[owner]),
        "share_high": pa.array(share, mask=equal[owner]), "last_change": pa.array(last_change[owner], mask=equal[owner]),
    }
    group = names.dictionary.take(pa.array(groups % len(names.dictionary)))
    return pa.RecordBatch.from_arrays([group, *keys.columns, *columns.values()], names=["group", *keys.schema.names, *columns])


def signal_levels(reads: DataFrame, by: Sequence[str], group: str, measure: str, rounds: int = ROUNDS) -> DataFrame:
    """Split each ``by`` site's values between two normal distributions of one deviation.

    Per site and ``group``: reads, both means (``low``, ``high``), ``sd``, the group's share of the
    higher level and the site's greatest change of a share in the last round. Both are null where all
    values are equal. Values that are null, NaN or infinite are left out. Equal values are counted
    first: measures have fixed precision, so a site's list of values stays short at any depth.
    """
    value = F.col(measure).cast("double")
    finite = reads.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    counted = finite.groupBy(*by, group, value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    sites = counted.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(F.col(group).alias("group"), "value", "n"))).alias("points"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(ends, before + VALUES_AT_ONCE, side="right")))
                yield _fit(batch.slice(at, stop - at), rounds)
                at = stop

    keys = ", ".join(f"`{c}` {sites.schema[c].dataType.simpleString()}" for c in by)
    numbers = "n_reads bigint, low double, high double, sd double, share_high double, last_change double"
    return sites.mapInArrow(fit, f"`group` string, {keys}, {numbers}").withColumnRenamed("group", group)
