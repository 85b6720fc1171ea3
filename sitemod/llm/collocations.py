"""Collocations: phrases whose words stand together more often than their parts alone suggest.

Phrases are counted by a multikey three-way quicksort of suffix pointers. A slice of texts is
one array of words; pointers to its phrases are parted into smaller, equal and larger ones by
one word after the other, and the sizes of the parts that end up equal are counts. Equal parts
of all slices are then routed by their words and summed, and infrequent ones abandoned.

That happens for one word, then two, and so on. A phrase can only be frequent if both its
beginning and its end, each a word shorter, are; a bitmap of fixed size tells which are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemod.llm.ragged import Texts, mix, slices
from sitemod.session import checkpoint_root

#: The bitmap of frequent phrases has two to this power bits: 16 MB.
BITMAP_BITS = 27
#: Ends of pieces: no phrase reaches over one of these characters.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SPACES = np.isin(np.arange(256), list(b" \t"))
#: Before the final ranking, each language is ranked in so many parts.
RANKED_PARTS = 256


def sorted_runs(codes: np.ndarray, pointers: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of pointers to equal runs of ``depth`` codes: one pointer of each group, and its size.

    Every part of the pointers has a pivot, the code in its middle, and falls into three: smaller
    and larger codes are parted again at the same place, equal ones go on to the next place. All
    parts move at once, so a step is a few operations on whole arrays. Parts of one pointer and
    those that are equal to the end are done.
    """
    first, sizes = [], []
    order, starts, counts, places = pointers, np.zeros(1, np.int64), np.array([len(pointers)]), np.zeros(1, np.int64)
    while len(order):
        part = np.repeat(np.arange(len(starts)), counts)
        at = codes[order + places[part]]
        pivot = at[starts + counts // 2][part]
        side = (at > pivot).astype(np.int8) - (at < pivot) + 1
        # Each pointer's new place: after all of its part that lie on a smaller side or before it on its own.
        moved, sizes_by_side = np.empty(len(order), np.int64), np.empty((len(starts), 3), np.int64)
        begin = starts.copy()
        for k in range(3):
            on = side == k
            before = np.cumsum(on)
            earlier = before[starts] - on[starts]
            sizes_by_side[:, k] = before[starts + counts - 1] - earlier
            where = np.flatnonzero(on)
            moved[where] = begin[part[where]] + before[where] - 1 - earlier[part[where]]
            begin += sizes_by_side[:, k]
        sorted_order = np.empty_like(order)
        sorted_order[moved] = order
        counts = sizes_by_side.ravel()
        places = (places[:, None] + np.array([0, 1, 0])).ravel()
        starts = np.cumsum(counts) - counts
        done = (counts == 1) | (places == depth)
        ended = done & (counts > 0)
        first.append(sorted_order[starts[ended]])
        sizes.append(counts[ended])
        order = sorted_order[np.repeat(~done, counts)]
        counts, places = counts[~done & (counts > 0)], places[~done & (counts > 0)]
        starts = np.cumsum(counts) - counts
    return np.concatenate([np.zeros(0, np.int64), *first]), np.concatenate([np.zeros(0, np.int64), *sizes])


def _single_spaced(texts: Texts) -> Texts:
    """The texts with one space for each run of spaces and tabs."""
    space = SPACES[texts.data]
    stays = ~space
    stays[1:] |= ~space[:-1]
    stays[:1] = True
    kept = np.concatenate([[0], np.cumsum(stays)])
    return Texts(np.where(space, 32, texts.data).astype(np.uint8)[stays], kept[texts.bounds])


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as strings."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(taken)).cast(pa.string())


class PhraseCounter:
    """Counts the phrases of ``size`` words in batches of (lang, code of lang, text), slice by slice."""

    def __init__(self, size: int, frequent: Broadcast | None):
        self.size, self.frequent = size, frequent

    def _is_frequent(self, codes: np.ndarray) -> np.ndarray:
        bit = codes & np.uint64((1 << BITMAP_BITS) - 1)
        return (self.frequent.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

    def _count(self, texts: Texts, langs: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        texts = _single_spaced(texts)
        starts, ends, rows = texts.words(~(BREAKS | SPACES))
        row = np.repeat(np.arange(len(texts)), np.diff(rows))
        codes = phrase_codes(texts, starts, ends, langs[row])
        pointers = np.arange(max(0, len(starts) - self.size + 1))
        # Words of one piece have a single space between them.
        joined = np.concatenate([[0], np.cumsum((starts[1:] != ends[:-1] + 1) | (texts.data[ends[:-1]] != 32) | (row[1:] != row[:-1]))]) if len(starts) else pointers
        pointers = pointers[joined[pointers] == joined[pointers + self.size - 1]]
        if self.size > 1:
            for k in (0, 1):
                part = phrase_codes(texts, starts[pointers + k], ends[pointers + k + self.size - 2], langs[row[pointers]])
                pointers = pointers[self._is_frequent(part)]
        first, counts = sorted_runs(codes, pointers, self.size)
        return row[first], _strings(texts.data, starts[first], ends[first + self.size - 1]), counts

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(1).to_numpy().view(np.uint64)
            for begin, end, texts in slices(batch.column(2), lower=True):
                row, phrases, counts = self._count(texts, codes[begin:end])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + begin)), phrases, pa.array(counts)], names=["lang", "phrase", "n"])


def phrase_codes(texts: Texts, starts: np.ndarray, ends: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """A hash of each byte range and its language."""
    return mix(texts.hashes(starts, ends) + langs)


def _bitmap(phrases: DataFrame) -> Broadcast:
    """Which hashes of phrases occur. Its rows are as many as the bitmap's numbers at most."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy().view(np.uint64)
            for begin, end, texts in slices(batch.column(1)):
                codes = phrase_codes(texts, texts.bounds[:-1], texts.bounds[1:], langs[begin:end]) & np.uint64((1 << BITMAP_BITS) - 1)
                bits = np.uint64(1) << (codes & np.uint64(63))
                yield pa.RecordBatch.from_arrays([pa.array((codes >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], names=["at", "bits"])

    found = phrases.select(F.xxhash64("lang"), "phrase").mapInArrow(code, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``max_words`` words with ``min_count`` occurrences or more in a language, and the words of each language.

    The first table has ``lang``, ``phrase``, ``words`` and ``f``, the second ``lang`` and ``n``.
    """
    checkpoint_root(docs.sparkSession)
    named = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    named = named.select("lang", F.xxhash64("lang").alias("code"), F.coalesce("text", F.lit("")).alias("text"))
    found, bitmap, words = [], None, None
    for size in range(1, max_words + 1):
        counted = named.mapInArrow(PhraseCounter(size, bitmap), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
        if size == 1:
            counted = counted.checkpoint()
            words = counted.groupBy("lang").agg(F.sum("f").alias("n"))
        frequent = counted.where(F.col("f") >= min_count).select("lang", "phrase", F.lit(size).alias("words"), "f").checkpoint()
        found.append(frequent)
        if size < max_words:
            bitmap = _bitmap(frequent)
    whole = found[0]
    for frequent in found[1:]:
        whole = whole.union(frequent)
    return whole, words


def _part(first: Column | int, size: Column | int) -> Column:
    """Some words of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def find_collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, most: int = 2000, absorbed_percent: int = 50, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``most`` strongest collocations of every language: lang, rank (from 1), phrase, a, l, r, n, score.

    A text is lower-cased (A to Z), cut into pieces at ``. , ; : ! ?`` and line ends, and these
    into words at spaces and tabs. A phrase is a run of 2 to ``max_words`` words within a piece,
    and ``a`` its occurrences in all texts of its language. Cut in two, its parts have ``l`` and
    ``r`` occurrences, and its score is a million times a * a / (l * r), rounded down. The cut with
    the lowest score counts, the first of equal ones. Phrases need ``min_count`` occurrences. One
    that lies in a longer such phrase with at least ``absorbed_percent`` hundredths of its own
    occurrences is left out. Equal scores are ordered by ``a``, then by the phrase's bytes.

    ``n`` is the number of words in the language. A missing language is ``und``; missing and empty
    texts have no words; repeated rows count each. Counts are exact up to 10^15.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count, text, lang)
    parts = phrases.where(F.col("words") < max_words).select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    candidates = phrases.where("words > 1")

    cuts = candidates.select("lang", "phrase", "words", "f", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    for side, part in (("l", _part(1, F.col("cut"))), ("r", _part(F.col("cut") + 1, F.col("words") - F.col("cut")))):
        cuts = cuts.withColumn("part", part).join(parts, ["lang", "part"]).withColumnRenamed("part_f", side).drop("part")
    wide = [F.col(name).cast("decimal(19,0)") for name in ("f", "l", "r")]
    score = F.expr("(1000000BD * wide_f * wide_f) div (wide_l * wide_r)")
    cuts = cuts.withColumns({f"wide_{name}": column for name, column in zip("flr", wide)}).withColumn("score", score)
    scored = cuts.groupBy("lang", "phrase", "f").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = F.explode(
        F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), first -> named_struct('first', first, 'size', size))))")
    )
    inside = candidates.where("words > 2").select("lang", "phrase", "f", inner.alias("at"))
    inside = inside.select("lang", _part(F.col("at.first"), F.col("at.size")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("f"), F.lit(True)))

    best = [F.desc("weakest.score"), F.desc("f"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
    ranked = first.where(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.where(F.col("rank") <= most).join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", F.col("f").alias("a"), "weakest.l", "weakest.r", "n", "weakest.score"
    )
