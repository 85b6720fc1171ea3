"""Toxicity scores: logistic regression on hashed word n-grams and skip-grams.

The classifier is fitted by FTRL-proximal: every weight has its own learning rate, and an L1
penalty keeps most of them at exactly zero. What remains is a small table that is broadcast
to score any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemod.llm.ragged import Texts, annotate, mix, over_slices, text_result

FEATURE_BITS = 20
#: The classifier learns from so many labelled documents at most, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 20_000
#: Documents with at least this score count as toxic.
THRESHOLD = 0.3
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 6.0, 0.1
STEM_BYTES = 5

#: Words are runs of letters, digits and characters beyond ASCII.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of every word, word beginning, pair of neighbours and pair with a word between."""
    starts, ends, rows = texts.words(LETTERS)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    words = texts.hashes(starts, ends)
    stems = texts.hashes(starts, np.minimum(ends, starts + STEM_BYTES))
    found = [(row, words), (row, mix(stems + np.uint64(1)))]
    for gap in (1, 2):
        near = row[gap:] == row[:-gap]
        found.append((row[gap:][near], mix(words[:-gap][near] * np.uint64(2 * gap + 1) + words[gap:][near])))
    return np.concatenate([r for r, _ in found]), np.concatenate([h for _, h in found]) >> np.uint64(64 - FEATURE_BITS)


def _distinct(row: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((row.astype(np.int64) << FEATURE_BITS) | feature.astype(np.int64))
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def feature_lists(column: pa.Array) -> list[pa.Array]:
    """The distinct features of each text."""

    def one(texts: Texts) -> tuple[pa.Array]:
        row, feature = _distinct(*_features(texts))
        bounds = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return (pa.ListArray.from_arrays(pa.array(bounds), pa.array(feature.astype(np.int32))),)

    return over_slices(column, one, lower=True)


class FtrlProximal:
    """Weights of a logistic regression, learned one example after another. The last weight is the intercept."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, len(self.z) - 1)
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / ALPHA * weights
        self.n[at] = n + slope * slope


def fit(examples: list[tuple[int, np.ndarray, int]]) -> np.ndarray:
    """Weights learned from (key, features, label); the keys set the order, so any order of the list gives the same."""
    model = FtrlProximal(1 << FEATURE_BITS)
    examples = sorted(examples, key=lambda example: example[0])
    for epoch in range(EPOCHS):
        for place in np.random.default_rng(epoch).permutation(len(examples)):
            model.learn(*examples[place][1:])
    return model.weights()


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id", text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the weights that aren't zero, learned from the labelled documents.

    At most ``MAX_TRAINING_ROWS`` labels count; those documents' features are learned from in
    one task. Rows without an id or a label are left out. Without any, all documents score 0.5.
    """
    key = F.xxhash64(id_column)
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(id_column, F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(key, "label").limit(MAX_TRAINING_ROWS)
    # The chosen labels are few by the limit above, so they can go to the documents.
    rows = docs.select(id_column, text).join(F.broadcast(chosen), id_column).withColumn("key", key)
    featured = annotate(rows, text, "features array<int>", feature_lists, keep=["key", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            lists = batch.column(2)
            values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            examples += [
                (key, values[a:b].copy(), label)
                for key, label, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), bounds[:-1], bounds[1:])
            ]
        weights = fit(examples)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["at", "weight"])

    table = featured.repartition(1).mapInArrow(learn, "at long, weight double").toPandas()
    return table["at"].to_numpy(), table["weight"].to_numpy()


class ToxicityScorer:
    """Scores a string column with broadcast weights; built once in each task."""

    def __init__(self, model: Broadcast):
        self.model, self.weights = model, None

    def _score(self, texts: Texts) -> tuple[np.ndarray]:
        row, feature = _features(texts)
        # Most weights are zero, so only few features have to be made distinct.
        counts = np.flatnonzero(self.weights[feature])
        row, feature = _distinct(row[counts], feature[counts])
        total = np.bincount(row, self.weights[feature], len(texts)) + self.weights[-1]
        return (1 / (1 + np.exp(-np.clip(total, -35, 35))),)

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        if self.weights is None:
            self.weights = np.zeros((1 << FEATURE_BITS) + 1)
            at, values = self.model.value
            self.weights[at] = values
        return over_slices(column, self._score, lower=True)


def add_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """Columns ``keep`` (default: all) with the score of every whole text, from 0 to 1.

    Null and empty texts have no features; they get the score that the intercept alone gives.
    """
    scorer = ToxicityScorer(docs.sparkSession.sparkContext.broadcast(model))
    keep = [column for column in (docs.columns if keep is None else keep) if column.lower() != name.lower()]
    scored = docs.select(*[F.col(f"`{column}`") for column in keep], text_result(text, "score double", scorer).alias("__scored"))
    return scored.select(*[F.col(f"`{column}`") for column in keep], F.col("__scored.score").alias(name))


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all ids, whose labels serve to judge a classifier and are never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2
