"""Words of many texts as flat numpy arrays, straight from Arrow's string buffers.

A batch of texts is one byte array with row bounds. Words are byte ranges of it, and
their 64-bit hashes come from one running sum over all bytes, so the work for a word does
not pass through Python. Texts are taken in slices of bounded size; a text longer than a
slice stands alone and whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
#: Rows of a slice fit in this many bits, which leaves the others of a row-tagged key to the hash.
ROW_BITS = 12

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: ASCII letters in lower case; every other byte, those of longer characters included, as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that are parted by ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, at least ``length`` of them."""
    if base not in _powers or len(_powers[base]) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring bounds; 0 where there are none."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each range, the same wherever a range with these values lies."""
    n = len(values)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, n + 1)[:n], out=running[1:], dtype=np.uint64)
    return mix((running[ends] - running[starts]) * _power(pow(_BASE, -1, 1 << 64), n + 1)[starts])


class Texts:
    """Some rows of a string column: ``data`` holds their bytes, row i those from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range."""
        return range_hashes(_letters()[self.data], starts, ends)

    def words(self, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``letters``, and for each row the bounds of its words."""
        if not len(self.data):
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(len(self.bounds), dtype=np.int64)
        inside = letters[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        heads, tails = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def slices(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, int, Texts]]:
    """First row, end row and texts of each slice of a string column, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), start + (1 << ROW_BITS), len(column))
        part = data[bounds[start] : bounds[end]]
        yield start, end, Texts(LOWER[part] if lower else part, bounds[start : end + 1] - bounds[start])
        start = end


def windows(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, row and hash of every run of n words that lies within one row."""
    places = np.arange(max(0, len(hashes) - n + 1))
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[: len(places)]
    fits = places + n <= rows[1:][row]
    places, row = places[fits], row[fits]
    total = np.zeros(len(places), dtype=np.uint64)
    for k in range(n):
        total += hashes[places + k] * np.uint64((_BASE * (2 * k + 1) * (k + 3) | 1) & _MASK)
    return places, row, mix(total)


def tagged(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes with the row in the upper bits, so that equal keys are equal within a row."""
    return (row.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (hashes >> np.uint64(ROW_BITS))


def over_slices(column: pa.Array, compute: Callable[[Texts], tuple[np.ndarray, ...]], lower: bool = False) -> list[pa.Array]:
    """The arrays that ``compute`` gives for each slice, each joined over the whole column."""
    parts = [compute(texts) for _, _, texts in slices(column, lower)]
    return [pa.concat_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in same]) for same in zip(*parts)]


def annotate(
    docs: DataFrame, column: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None
) -> DataFrame:
    """Columns ``keep`` (default: all) and new ones computed from one string column, batch by batch.

    ``fields`` names and types the new columns as in a table definition. An existing column
    of the same name gives way to the new one.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    keep = [name for name in (docs.columns if keep is None else keep) if name.lower() not in taken]
    types = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = [x.cast(t) for x, t in zip(compute(batch.column(len(keep))), types.types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=[*keep, *new.names])

    source = docs.select(*[F.col(f"`{name}`") for name in keep], F.col(column).cast("string").alias("__source"))
    return source.mapInArrow(run, StructType([*source.schema.fields[: len(keep)], *new.fields]))


def text_result(column: str | Column, fields: str, compute: Callable[[pa.Array], list[pa.Array]]) -> Column:
    """A structure of ``fields`` computed from one string column.

    Only the texts go to Python, once; all other columns of a table stay where they are.
    """
    result = StructType.fromDDL(fields)
    types = to_arrow_schema(result)

    def run(texts: pa.Array) -> pa.Array:
        made = [x.cast(t) for x, t in zip(compute(texts), types.types, strict=True)] if len(texts) else [pa.array([], t) for t in types.types]
        return pa.StructArray.from_arrays(made, names=result.names)

    # Calls that may not be moved or repeated: a filter on a result must not compute it again.
    return F.arrow_udf(run, result).asNondeterministic()(F.col(column) if isinstance(column, str) else column)
