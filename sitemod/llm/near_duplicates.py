"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

Documents of one and the same shingle set become one node first, so exact copies cost one
row each. Every node then has many minima of universal hash functions over its shingles;
each band of them is a bucket key. Links are found in two steps:

1. In every bucket, each node is compared with the smallest node alone, by the digests of
   their minima; only its best match is confirmed. That joins most copies of one text, in
   time linear in the size of a bucket.
2. Nodes that share a bucket but not yet a component are compared by their digests, each
   pair in the first bucket that it shares; pairs that may reach the threshold are confirmed
   on their full sets. No bucket is capped, so no link is lost to a large one.
"""

from __future__ import annotations

import math
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemod.llm.components import connected_components
from sitemod.llm.ragged import ROW_BITS, Texts, annotate, mix, over_slices, tagged, windows
from sitemod.session import checkpoint_root

SHINGLE_WORDS = 5
#: A pair links if its sets share at least this many hundredths of their union.
MIN_PERCENT = 85
#: All bands miss a pair at the threshold with at most this probability.
MAX_MISS = 3e-6
#: Bands have as many rows as this number of them allows: more rows bring fewer needless candidates.
MAX_BANDS = 48
#: Four bits of each of so many minima, 16 to a 64-bit number.
DIGEST_HASHES = 320
DIGEST_LONGS = DIGEST_HASHES // 16
#: A bitmap of ids has two to this power bits, in a million rows at most.
BITMAP_BITS = 26


def band_shape(min_percent: int) -> tuple[int, int]:
    """Number of bands and rows of each for a threshold: 40 x 8 at 85, 42 x 6 at 80."""

    def bands(rows: int) -> int:
        return math.ceil(math.log(MAX_MISS) / math.log1p(-((min_percent / 100) ** rows)))

    if not 0 < min_percent < 100:
        raise ValueError(f"the threshold must lie between 0 and 100, not at {min_percent}")
    rows = 1
    while bands(rows + 1) <= MAX_BANDS:
        rows += 1
    return bands(rows), rows


def max_differing(min_percent: int) -> int:
    """Pieces in which the digests of a pair at the threshold may differ: four deviations above the average."""
    apart = (1 - min_percent / 100) * 15 / 16
    return math.ceil(DIGEST_HASHES * apart + 4 * math.sqrt(DIGEST_HASHES * apart * (1 - apart)))


@cache
def _hash_functions(n: int) -> np.ndarray:
    """Factor (odd) and summand of each hash function x -> a x + b modulo 2^64."""
    drawn = np.random.default_rng(8).integers(0, 1 << 63, (n, 2), dtype=np.uint64)
    return drawn * np.uint64(2) + np.uint64(1)


def _lists(matrix: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Row i of the matrix as the list of the i-th filled row; the others get an empty list."""
    bounds = np.concatenate([[0], np.cumsum(filled * matrix.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.ascontiguousarray(matrix).view(np.int64).ravel()))


def _distinct_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order, row after row, and the bounds of each row's."""
    starts, ends, rows = texts.words()
    hashes = texts.hashes(starts, ends)
    _, row, grams = windows(hashes, rows, SHINGLE_WORDS)
    keys = [tagged(row, grams)]
    sizes = np.diff(rows)
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == n)
        if len(short):
            whole = windows(hashes[(rows[short][:, None] + np.arange(n)).ravel()], np.arange(len(short) + 1) * n, n)
            keys.append(tagged(short, whole[2]))
    keys = np.unique(np.concatenate(keys))
    bounds = np.searchsorted(keys >> np.uint64(64 - ROW_BITS), np.arange(len(texts) + 1).astype(np.uint64))
    return keys & np.uint64((1 << (64 - ROW_BITS)) - 1), bounds


def _signature(texts: Texts, n_bands: int, band_rows: int) -> tuple[np.ndarray | pa.Array, ...]:
    keys, bounds = _distinct_shingles(texts)
    sizes = np.diff(bounds)
    filled = sizes > 0
    spread = mix(keys)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(spread + np.uint64(1)), dtype=np.uint64)])
    banded = n_bands * band_rows
    functions = _hash_functions(max(banded, DIGEST_HASHES))
    minima = np.zeros((len(functions), filled.sum()), dtype=np.uint64)
    if filled.any():
        work = np.empty_like(spread)
        for i, (a, b) in enumerate(functions):
            np.multiply(spread, a, out=work)
            work += b
            np.minimum.reduceat(work, bounds[:-1][filled], out=minima[i])
    bands = np.zeros((n_bands, minima.shape[1]), dtype=np.uint64)
    for i in range(band_rows):
        bands = mix(bands ^ minima[i:banded:band_rows]) + np.arange(n_bands, dtype=np.uint64)[:, None]
    digest = np.zeros((DIGEST_LONGS, minima.shape[1]), dtype=np.uint64)
    for i in range(16):
        digest = (digest << np.uint64(4)) | (mix(minima[i:DIGEST_HASHES:16]) & np.uint64(15))
    return (
        sizes,
        (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64),
        (squares[bounds[1:]] - squares[bounds[:-1]]).view(np.int64),
        _lists(bands.T, filled),
        _lists(digest.T, filled),
    )


def _signatures(column: pa.Array, n_bands: int, band_rows: int) -> list[pa.Array]:
    return over_slices(column, partial(_signature, n_bands=n_bands, band_rows=band_rows), lower=True)


def _sets(column: pa.Array) -> list[pa.Array]:
    def one(texts: Texts) -> tuple[pa.Array]:
        keys, bounds = _distinct_shingles(texts)
        return (pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(keys.view(np.int64))),)

    return over_slices(column, one, lower=True)


def _differing(a: str, b: str) -> Column:
    """In how many four-bit pieces two digests differ."""

    def pieces(i: int) -> Column:
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    total = pieces(0)
    for i in range(1, DIGEST_LONGS):
        total += pieces(i)
    return total


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``marked``: true for all documents whose id is among ``ids``, and for few others.

    The ids are held as a bitmap of fixed size, so it can go to the documents however many there
    are. What isn't marked need not be shuffled, with its text, to a join with the ids.
    """
    bit = F.xxhash64("id").bitwiseAND((1 << BITMAP_BITS) - 1)
    word, mask = F.shiftright(bit, 6), F.expr("shiftleft(1L, cast(xxhash64(id) & 63 as int))")
    bitmap = ids.where("id is not null").groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    joined = docs.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    return joined.withColumn("marked", F.coalesce(F.col("bits").bitwiseAND(mask) != 0, F.lit(False))).drop("word", "bits")


def _confirmed(pairs: DataFrame, docs: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = pairs.checkpoint()
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().checkpoint()
    texts = _marked(docs, ends).where("marked").join(ends, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    sets = annotate(texts, "text", "shingles array<long>", _sets, keep=["id"]).checkpoint()
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * shared >= min_percent * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct runs of five words, in lower case and parted by ASCII
    white space; a text of one to four words is one run. Documents link if their sets share
    ``min_percent`` hundredths of their union or more. ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the document that has it.

    Null and empty texts have no set and link with nothing. A document without an id stands
    alone: it has no component and is kept. Rows that repeat an id and its text are one
    document, and each gets the same result. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    n_bands, band_rows = band_shape(min_percent)
    most_apart = max_differing(min_percent)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    sign = partial(_signatures, n_bands=n_bands, band_rows=band_rows)
    signed = annotate(
        docs, "text", "n_shingles long, s1 long, s2 long, bands array<long>, digest array<long>", sign, keep=["id"]
    ).checkpoint()
    same = ["n_shingles", "s1", "s2"]
    linkable = signed.where("id is not null and n_shingles > 0")
    names = linkable.groupBy(*same).agg(F.min("id").alias("node")).checkpoint()
    nodes = linkable.join(names.select("node"), linkable["id"] == F.col("node"), "left_semi").dropDuplicates(["id"])

    buckets = nodes.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = buckets.join(shared, "bucket").select("bucket", "first", "id").checkpoint()

    marks = nodes.join(members.select("id").distinct(), "id", "left_semi").select("id", "bands", "digest").checkpoint()
    stars = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    near = (
        stars.join(marks.select(F.col("id").alias("a"), F.col("digest").alias("x")), "a")
        .join(marks.select(F.col("id").alias("b"), F.col("digest").alias("y")), "b")
        .select("a", "b", _differing("x", "y").alias("apart"))
        .where(F.col("apart") <= most_apart)
        .groupBy("b")
        .agg(F.min(F.struct("apart", "a")).alias("best"))
        .select(F.col("best.a").alias("a"), "b")
    )
    links = _confirmed(near, docs, min_percent)
    joined = connected_components(links).checkpoint()

    placed = members.join(joined, members["id"] == joined["node"], "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = placed.join(mixed.select("bucket"), "bucket", "left_semi").join(marks, "id")
    a, b = (rest.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "bands", "digest")]) for side in "ab")
    first_shared = F.element_at(F.array_intersect("bands_a", "bands_b"), 1)
    pairs = a.join(
        b,
        (a["bucket"] == b["bucket"])
        & (F.col("component_a") < F.col("component_b"))
        & (_differing("digest_a", "digest_b") <= most_apart)
        & (first_shared == a["bucket"]),
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    more = _confirmed(pairs, docs, min_percent)
    groups = connected_components(joined.select("node", "component").union(more)).checkpoint()

    named = names.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    alone = signed.where("id is null or n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    found = linkable.select("id", *same).join(named, same).select("id", "n_shingles", "component_id").union(alone)
    return found.select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """The documents without those that repeat another one: of each group, the smallest id stays."""
    dropped = near_duplicate_groups(docs, id_column, text, min_percent).where("not kept").select(F.col(id_column).alias("id")).distinct().checkpoint()
    whole = _marked(docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row")), dropped)
    kept = whole.where("not marked").union(whole.where("marked").join(dropped, "id", "left_anti").select(whole.columns))
    return kept.select("row.*")
