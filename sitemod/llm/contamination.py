"""Benchmark decontamination: find passages of test questions and answers in documents.

The items' words, normalised, are cut into windows of ten. One Aho-Corasick automaton of all
windows reads each normalised text once; what it finds is mapped back to the original text.
The automaton reads words, each as a number, which takes about a quarter of the memory that
one of characters would need.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemod.llm.ragged import text_result
from sitemod.session import checkpoint_root

WINDOW_WORDS = 10
#: Items are taken in blocks of so many characters, each with an automaton of its own. That takes
#: about 100 bytes of memory a character in every task.
BLOCK_CHARS = 4 << 20

PASSAGES = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
FIELDS = f"n_words long, passages {PASSAGES}, items array<string>"

#: Letters in lower case, other ASCII characters than letters and digits as spaces; the rest stays.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def item_windows(items: list[tuple[str | None, str | None]]) -> tuple[dict[bytes, int], dict[tuple[int, ...], list[str]]]:
    """A number for each word of the items, and for every window of numbers the ids of the items that have it."""
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item, text in items:
        words = [numbers.setdefault(word, len(numbers) + 1) for word in _normal_words((text or "").encode())]
        for i in range(max(min(len(words), 1), len(words) - WINDOW_WORDS + 1)):
            found[tuple(words[i : i + WINDOW_WORDS])].update([] if item is None else [item])
    return numbers, {window: sorted(ids) for window, ids in found.items()}


class PassageFinder:
    """Finds the windows in texts. The automaton is built once in each task, from the broadcast windows."""

    def __init__(self, windows: Broadcast):
        self.windows, self.numbers, self.automaton = windows, {}, None

    def _find(self, text: bytes) -> tuple[int, list[dict[str, int]] | None, list[str] | None]:
        words = _normal_words(text)
        # Words that no item has are all 0, which is in no window.
        found = list(self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0))))) if self.numbers else []
        if not found:
            return len(words), [], []
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, [last + 1 - size for last, (size, _) in found], 1)
        np.subtract.at(change, [last + 1 for last, _ in found], 1)
        hit = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
        firsts, lasts = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
        places = [m.span() for m in WORD.finditer(text.decode())]
        passages = [
            {"first_word": a, "end_word": b, "start": places[a][0], "end": places[b - 1][1]}
            for a, b in zip(firsts.tolist(), lasts.tolist())
        ]
        return len(words), passages, list({item for _, (_, ids) in found for item in ids})

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        if self.automaton is None:
            self.numbers, windows = self.windows.value
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for window, ids in windows.items():
                self.automaton.add_word(window, (len(window), ids))
            self.automaton.make_automaton()
        # One text at a time: a batch of them as Python objects would take several times its size.
        rows = [self._find((text.as_py() or "").encode()) for text in column]
        passage = pa.struct([(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")])
        kinds = (pa.int64(), pa.list_(passage), pa.list_(pa.string()))
        return [pa.array(values, type=kind) for values, kind in zip(zip(*rows), kinds)]


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in lists of bounded size, read partition by partition; one empty list if there are none."""
    block, size, n = [], 0, 0
    for item, words in items.select(F.col(item_id).cast("string"), text).where(F.col(text) != "").toLocalIterator():
        block.append((item, words))
        size += len(words)
        if size >= BLOCK_CHARS:
            yield block
            block, size, n = [], 0, n + 1
    if block or not n:
        yield block


def _merged(passages: Column) -> Column:
    """Passages in the order of the text, those that touch as one."""

    def join(done: Column, passage: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["end_word"], passage["end_word"]).alias("end_word"),
            last["start"].alias("start"),
            F.greatest(last["end"], passage["end"]).alias("end"),
        )
        touches = F.coalesce(passage["first_word"] <= last["end_word"], F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(passage)))

    return F.aggregate(F.array_sort(passages), F.expr(f"cast(array() as {PASSAGES})"), join)


def add_contamination(
    docs: DataFrame, items: DataFrame, name: str, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents with a structure ``name`` of ``n_words``, ``passages`` and ``items``, as in ``find_contamination``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    found = docs
    parts = []
    for block in _blocks(items, item_id, item_text):
        finder = PassageFinder(spark.sparkContext.broadcast(item_windows(block)))
        parts.append(f"{name}_{len(parts)}")
        found = (found.checkpoint() if len(parts) > 1 else found).withColumn(parts[-1], text_result(text, FIELDS, finder))
    if len(parts) == 1:
        return found.withColumnRenamed(parts[0], name)
    passages, listed = (F.flatten(F.array(*[F.col(f"{part}.{field}") for part in parts])) for field in ("passages", "items"))
    whole = F.struct(F.col(f"{parts[0]}.n_words").alias("n_words"), _merged(passages).alias("passages"), F.array_distinct(listed).alias("items"))
    return found.withColumn(name, whole).drop(*parts)


def find_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Columns ``keep`` (default: all) of every document and what it shares with the items.

    ``n_words`` counts its words; ``passages`` lists its runs of words inside windows of items,
    by word and by character of the original text; ``items`` lists the ids of those items.
    Words are runs of letters and digits and of characters beyond ASCII, in lower case. An item
    of fewer than ten words is one window; one without words, or null, is none. Null and empty
    texts have no words. Items that repeat an id count once; passages of an item without an id
    are found, but not listed under ``items``. Without items, nothing is found.

    Items over ``BLOCK_CHARS`` are searched in several passes, with a checkpoint between them;
    the result is the same.
    """
    new = ("n_words", "passages", "items")
    keep = [name for name in (docs.columns if keep is None else keep) if name.lower() not in new]
    found = add_contamination(docs.select(*[F.col(f"`{name}`") for name in keep], F.col(text).alias("__text")), items, "__found", "__text", item_id, item_text)
    return found.select(*[F.col(f"`{name}`") for name in keep], *[F.col(f"__found.{name}") for name in new])


def n_hit_words(passages: str = "passages"):
    """How many words lie in the passages, each once."""
    words = F.transform(passages, lambda p: F.sequence(p["first_word"], p["end_word"] - 1))
    return F.size(F.array_distinct(F.flatten(words))).cast("long")
