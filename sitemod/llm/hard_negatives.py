"""Hard negatives for contrastive training: near an anchor, but of another label.

Vectors are laid along a Hilbert curve, label by label, and cut into blocks, each one row of a
Parquet table with the smallest and largest value of every dimension. From these, interval
arithmetic bounds the scores that a block can hold for an anchor. Anchors ask for windows of
scores; only folders with a block that may reach into a window are read, and only such blocks
are compared with the anchor.

Anchors are taken in groups of bounded size. A group is broadcast to the blocks, and every task
keeps the best rows of each window alone, so vectors never have to meet by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemod.session import work_dir

#: The curve runs through the dimensions that vary most, with so many bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
BLOCK_ROWS = 1024
#: Anchors that are broadcast and compared together: 17 MB of vectors with 64 dimensions.
GROUP_ANCHORS = 32 * BLOCK_ROWS
#: Anchors scored against a block at once, which bounds the table of scores in memory.
SCORED_ANCHORS = 512
#: Beyond every score.
FAR = 1 << 62

BLOCK = "label long, ids array<long>, low array<long>, high array<long>, vectors array<long>"
FOUND = "anchor_id long, place int, id long, score long"


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers, each of ``bits`` bits."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit) & 1 == 1
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], dtype=np.int64)
    for bit in range(1, bits):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    place = np.zeros(axes.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


def whole_vectors(rows: DataFrame, id_column: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers, floor(scale * x), of the rows that can be compared."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    known = rows.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & value.isNotNull() & finite)
    return known.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.transform(value, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"),
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    filled = np.zeros((len(column), width), dtype=np.int64)
    filled[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return filled


def _packed(rows: DataFrame, spread: list[tuple[int, float, float]], width: int) -> DataFrame:
    """The vectors in blocks of one label, in the order of the curve; exact repeats of a row count once."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(2), width)
            cells = np.zeros((len(vectors), max(1, len(spread))), dtype=np.int64)
            for i, (dimension, mean, deviation) in enumerate(spread):
                # Cells cover two deviations on either side.
                at = (vectors[:, dimension] - mean) / (deviation or 1.0) / 4 + 0.5
                cells[:, i] = np.clip(at * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_places(cells, CURVE_BITS))], names=["id", "label", "vector", "curve"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            ids, labels, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), width)
            rows = np.column_stack([ids, labels, vectors])
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
            new[:1] = last is None or (rows[:1] != last).any()
            last = rows[-1:] if len(rows) else last
            ids, labels, vectors = ids[new], labels[new], vectors[new]
            for label in np.unique(labels):
                inside = np.flatnonzero(labels == label)
                for at in (inside[i : i + BLOCK_ROWS] for i in range(0, len(inside), BLOCK_ROWS)):
                    held = vectors[at]
                    values = [label], [ids[at]], [held.min(axis=0)], [held.max(axis=0)], [held.ravel()]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["label", "ids", "low", "high", "vectors"])

    placed = rows.mapInArrow(place, "id long, label long, vector array<long>, curve long")
    order = ["label", "curve", "id", "vector"]
    return placed.repartitionByRange("label", "curve", "id").sortWithinPartitions(*order).select("id", "label", "vector").mapInArrow(pack, BLOCK)


class ScoreWindows:
    """For each anchor, windows of scores, and which rows they may take: those of its own label or the others."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int, own_label: bool):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.keep, self.own_label = keep, own_label

    def reached(self, label: int, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The anchors with a window, from ``least`` up, that scores of a block between these corners may reach."""
        at = np.flatnonzero((self.labels == label) == self.own_label)
        above, below = np.maximum(self.vectors[at], 0), np.minimum(self.vectors[at], 0)
        most, fewest = above @ high + below @ low, above @ low + below @ high
        return at[((most[:, None] >= least[at]) & (fewest[:, None] <= self.high[at]) & (least[at] <= self.high[at])).any(axis=1)]


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products, by floating point where that is exact."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if bound < 1 << 53 else a @ b.T


class BestInWindows:
    """The first ``keep`` rows of every window, over all blocks of a task: highest score first, then smallest id."""

    def __init__(self, windows: ScoreWindows):
        self.windows = windows
        shape = (*windows.low.shape, windows.keep)
        self.scores, self.ids = np.full(shape, -FAR), np.full(shape, FAR)
        #: What a row must score to be among the first: more for every row found.
        self.least = windows.low.copy()

    def add(self, label: int, ids: np.ndarray, low: np.ndarray, high: np.ndarray, vectors: np.ndarray) -> None:
        asked = self.windows
        reached = asked.reached(label, low, high, self.least)
        for at in (reached[i : i + SCORED_ANCHORS] for i in range(0, len(reached), SCORED_ANCHORS)):
            scores = _scores(asked.vectors[at], vectors)
            other = asked.ids[at][:, None] != ids
            for window in range(asked.low.shape[1]):
                row, column = np.nonzero((scores >= self.least[at, window, None]) & (scores <= asked.high[at, window, None]) & other)
                if len(row):
                    self._merge(at, window, row, scores[row, column], ids[column])

    def _merge(self, at: np.ndarray, window: int, row: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        keep, changed = self.windows.keep, np.unique(row)
        row = np.concatenate([row, np.repeat(changed, keep)])
        scores = np.concatenate([scores, self.scores[at[changed], window].ravel()])
        ids = np.concatenate([ids, self.ids[at[changed], window].ravel()])
        order = np.lexsort((ids, -scores, row))
        row, scores, ids = row[order], scores[order], ids[order]
        first = np.searchsorted(row, changed)[:, None] + np.arange(keep)
        self.scores[at[changed], window], self.ids[at[changed], window] = scores[first], ids[first]
        self.least[at[changed], window] = np.maximum(self.least[at[changed], window], scores[first[:, -1]])

    def rows(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.ids != FAR)
        columns = self.windows.ids[anchor], window.astype(np.int32), self.ids[anchor, window, place], self.scores[anchor, window, place]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "place", "id", "score"])


def _search(blocks: DataFrame, windows: ScoreWindows) -> DataFrame:
    """The first rows of every window, ranked by ``rank`` from 1."""
    asked: Broadcast = blocks.sparkSession.sparkContext.broadcast(windows)
    width = windows.vectors.shape[1]

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = set()
        for batch in batches:
            for folder, label, low, high in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _matrix(batch.column(2), width), _matrix(batch.column(3), width)):
                if folder not in folders and len(asked.value.reached(label, low, high, asked.value.low)):
                    folders.add(folder)
        yield pa.RecordBatch.from_arrays([pa.array(sorted(folders), pa.int32())], names=["folder"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestInWindows(asked.value)
        for batch in batches:
            for i, label in enumerate(batch.column(0).to_pylist()):
                ids, low, high, vectors = (batch.column(k)[i].values.to_numpy() for k in range(1, 5))
                best.add(label, ids, low, high, vectors.reshape(len(ids), width))
        yield best.rows()

    # There are no more folders than shuffle partitions.
    folders = [r["folder"] for r in blocks.select("folder", "label", "low", "high").mapInArrow(needed, "folder int").distinct().collect()]
    found = blocks.where(F.col("folder").isin(folders)).select("label", "ids", "low", "high", "vectors").mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= windows.keep)


def _groups(anchors: DataFrame, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the anchors, in groups of bounded size."""
    held, size = [], 0
    for block in anchors.select("label", "ids", "vectors").toLocalIterator():
        ids = np.array(block["ids"], dtype=np.int64)
        held.append((ids, np.full(len(ids), block["label"]), np.array(block["vectors"], dtype=np.int64).reshape(len(ids), width)))
        size += len(ids)
        if size >= GROUP_ANCHORS:
            yield tuple(np.concatenate(part) for part in zip(*held))
            held, size = [], 0
    if held:
        yield tuple(np.concatenate(part) for part in zip(*held))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Negatives of every anchor and positive: rows of other labels that score a share of the positive's score.

    ``is_anchor`` is a condition on ``rows``. Scores are inner products of the vectors in whole
    numbers, floor(scale * x). An anchor's positives are the ``positives`` best other rows of its
    label. For each, the first ``negatives`` rows of other labels with at least ``window[0]`` and
    at most ``window[1]`` hundredths of the positive's score follow, best first; ties go by the
    smaller id. Gives anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no part.
    Exact repeats of a row count once. Rows that repeat an id with another label or vector count
    each, but never as a match of their own id, and the least of them is the anchor. Shorter vectors are filled up with zeros. Scores
    are exact as long as they fit 64 bits. Positives with negative scores have no negatives, and
    an empty table gives an empty result.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "hard-negatives")
    vectors = whole_vectors(rows, id_column, vector, label, scale)
    spread = vectors.select(F.posexplode("vector").alias("at", "value")).groupBy("at").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
    spread = spread.orderBy(F.desc("deviation"), "at").collect()  # a row for each dimension
    width = len(spread)
    along = [tuple(r) for r in spread[:CURVE_DIMENSIONS]]

    def written(some: DataFrame, name: str) -> DataFrame:
        _packed(some, along, width).withColumn("folder", F.spark_partition_id()).write.partitionBy("folder").parquet(f"{folder}/{name}")
        return spark.read.schema(f"{BLOCK}, folder int").parquet(f"{folder}/{name}")

    blocks = written(vectors, "blocks")
    asking = whole_vectors(rows.where(is_anchor), id_column, vector, label, scale).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = written(asking.select("id", "row.*"), "anchors")
    results = f"{folder}/found"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{results}/group=-1")
    for number, (ids, labels, values) in enumerate(_groups(anchors, width)):
        any_score = np.full((len(ids), 1), -FAR), np.full((len(ids), 1), FAR)
        near = _search(blocks, ScoreWindows(ids, labels, values, *any_score, positives, True)).checkpoint()
        # As many rows as a group has anchors, times the positives of each.
        best = near.select("anchor_id", "rank", "id", "score").toPandas()
        order = np.argsort(ids, kind="stable")
        at = order[np.searchsorted(ids[order], best["anchor_id"].to_numpy())]
        low, high = np.full((len(ids), positives), FAR), np.full((len(ids), positives), -FAR)
        score, place = best["score"].to_numpy(), best["rank"].to_numpy() - 1
        low[at, place], high[at, place] = -(-window[0] * score // 100), window[1] * score // 100
        far = _search(blocks, ScoreWindows(ids, labels, values, low, high, negatives, False))
        matched = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        pairs = far.select("anchor_id", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(matched, ["anchor_id", "place"])
        pairs.select(*[name.split()[0] for name in schema.split(", ")]).write.parquet(f"{results}/group={number}")
    return spark.read.schema(schema).parquet(results).select(*[name.split()[0] for name in schema.split(", ")])
