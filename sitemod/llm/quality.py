"""Quality scores: logistic regression on hashed word n-grams, learned by follow-the-regularised-leader.

A text is the bag of its runs of one to three words, each run hashed to a place in a weight table.
Shares of places, not counts, describe a text, so its length does not matter. Words keep their
case, and runs of other characters are words too, so shouting and stray symbols are seen. A run
in which a word comes twice is hashed by where it repeats, whatever its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemod.llm.ragged import NOT_SPACE, Texts, annotate, mix, over_slices
from sitemod.llm.toxicity import LETTERS

PLACE_BITS = 20
MAX_WORDS = 3
#: The classifier learns from so many labelled documents at most, chosen by a hash of their ids.
MAX_EXAMPLES = 20_000
#: Documents with at least this score count as good.
THRESHOLD = 0.7
PASSES = 3
#: Shares are small, so they are scaled to the size that the learning rate suits.
SCALE = 300.0
RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 1.0, 0.01


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of letters and digits and of every run of other characters."""
    starts, ends, rows = texts.words(LETTERS)
    others = texts.words(NOT_SPACE & ~LETTERS)
    begins = np.concatenate([starts, others[0]])
    order = np.argsort(begins, kind="stable")
    hashes = texts.hashes(begins, np.concatenate([ends, others[1]]))[order]
    return np.repeat(np.arange(len(texts)), np.diff(rows + others[2])), hashes


def _places(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in the weight table of every run of one to ``MAX_WORDS`` words."""
    row, words = _words(texts)
    rows, places = [], []
    for size in range(1, MAX_WORDS + 1):
        n = max(0, len(words) - size + 1)
        run = [words[i : i + n] for i in range(size)]
        repeats = np.zeros(n, dtype=np.uint64)
        for i in range(size):
            for earlier in range(i):
                repeats += np.uint64(1 << (3 * i + earlier)) * (run[i] == run[earlier])
        code = np.full(n, size, dtype=np.uint64)
        for word in run:
            code = mix(code + np.where(repeats, repeats, word))
        inside = row[size - 1 :][:n] == row[:n]
        rows.append(row[:n][inside])
        places.append(code[inside] >> np.uint64(64 - PLACE_BITS))
    return np.concatenate(rows), np.concatenate(places).astype(np.int64)


def text_shares(column: pa.Array) -> list[pa.Array]:
    """For each text its places in the weight table, in ascending order, and the share of its runs at each."""

    def one(texts: Texts) -> tuple[pa.Array, pa.Array]:
        row, place = _places(texts)
        keys, counts = np.unique((row << PLACE_BITS) | place, return_counts=True)
        total = np.bincount(row, minlength=len(texts))
        bounds = pa.array(np.searchsorted(keys >> PLACE_BITS, np.arange(len(texts) + 1)).astype(np.int32))
        places = (keys & ((1 << PLACE_BITS) - 1)).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, pa.array(places)), pa.ListArray.from_arrays(bounds, pa.array((counts / total[keys >> PLACE_BITS]).astype(np.float32)))

    return over_slices(column, one)


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


class RegularisedLeader:
    """Weights that follow the regularised leader: the best ones for all gradients so far, with L1 and L2 penalties."""

    def __init__(self):
        # The last place is the intercept.
        self.pull, self.energy = np.zeros((1 << PLACE_BITS) + 1), np.zeros((1 << PLACE_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(self.energy[at])) / RATE + L2)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        at, values = np.append(places, len(self.pull) - 1), np.append(values, 1.0)
        weights = self.weights(at)
        gradient = (_chance(weights @ values) - label) * values
        energy = self.energy[at] + gradient**2
        self.pull[at] += gradient - (np.sqrt(energy) - np.sqrt(self.energy[at])) / RATE * weights
        self.energy[at] = energy


def learn_weights(examples: list[tuple[int, int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weights from (key, label, places, shares), the same for any order of the list."""
    leader = RegularisedLeader()
    examples = sorted(examples, key=lambda example: (*example[:2], crc32(example[2]), crc32(example[3])))
    for number in range(PASSES):
        for i in np.random.default_rng(number).permutation(len(examples)):
            _, label, places, shares = examples[i]
            leader.learn(places, shares * SCALE, label)
    return leader.weights()


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the weights that aren't zero, learned from the labelled documents.

    At most ``MAX_EXAMPLES`` labels count, by the hash of their ids; the shares of their documents
    are learned from in one task. Rows without an id or a label are left out, and rows that repeat
    an id count each. Without any, all documents score 0.5.
    """
    key = F.xxhash64(id_column)
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(id_column, F.col(label).cast("int").alias("label"))
    # Few by the limit, so they can go to the documents.
    chosen = known.orderBy(key, id_column, "label").limit(MAX_EXAMPLES)
    rows = docs.select(id_column, text).join(F.broadcast(chosen), id_column).select(key.alias("key"), "label", F.col(text).alias("text"))
    shares = annotate(rows, "text", "places array<int>, shares array<float>", text_shares, keep=["key", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            places, values = batch.column(2), batch.column(3)
            bounds = places.offsets.to_numpy()
            cut = [(places.values.to_numpy()[a:b].copy(), values.values.to_numpy()[a:b].copy()) for a, b in zip(bounds[:-1], bounds[1:])]
            examples += [(*named, *shared) for named, shared in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), cut)]
        weights = learn_weights(examples)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["at", "weight"])

    table = shares.repartition(1).mapInArrow(learn, "at long, weight double").toPandas()
    return table["at"].to_numpy(), table["weight"].to_numpy()


class QualityScorer:
    """Scores texts by the product of their shares and the broadcast weights."""

    def __init__(self, model: Broadcast):
        self.model, self.weights = model, None

    def _score(self, texts: Texts) -> tuple[np.ndarray]:
        row, place = _places(texts)
        total = np.maximum(np.bincount(row, minlength=len(texts)), 1)
        return (_chance(np.bincount(row, self.weights[place], len(texts)) / total * SCALE + self.weights[-1]),)

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        if self.weights is None:
            self.weights = np.zeros((1 << PLACE_BITS) + 1)
            at, values = self.model.value
            self.weights[at] = values
        return over_slices(column, self._score)


def add_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """Columns ``keep`` (default: all) with the quality of every whole text, from 0 to 1.

    Null and empty texts have no words; they get the score that the intercept alone gives.
    """
    scorer = QualityScorer(docs.sparkSession.sparkContext.broadcast(model))
    return annotate(docs, text, f"{name} double", scorer, keep)
