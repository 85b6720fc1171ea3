"""Quality rules by repetition: how much of a text lies in passages and lines that it repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemod.llm.ragged import Texts, annotate, over_slices, sums, tagged, windows

#: Largest share of a text's word characters that may lie in repeated runs of so many words.
#: Limits published for web corpora count 0.15 to 0.10 without first occurrences; with them, a
#: passage that comes twice counts twice, so these are the doubles. Runs of up to nine words also
#: come from lines that fair texts say twice. Ten words or more are a copied passage, and for them
#: the published limit holds as it is.
REPEAT_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.10}
#: Largest share of a text's word characters that may lie in lines equal to an earlier one.
DUPLICATE_LINE_LIMIT = 0.20
MIN_WORDS = 10

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that begin a character in UTF-8.
HEADS = (np.arange(256) & 0xC0) != 0x80

MEASURES = ", ".join(
    f"{name} long"
    for name in ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
    + [f"repeat_chars_{n}" for n in REPEAT_LIMITS]
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    return np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]])


def _measure(texts: Texts) -> tuple[np.ndarray, ...]:
    data = texts.data
    starts, ends, rows = texts.words()
    chars = np.concatenate([[0], np.cumsum(HEADS[data])])
    sizes = chars[ends] - chars[starts]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)])
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = last > first
    line_row = np.searchsorted(texts.bounds, line_starts[full], side="right") - 1
    keys = tagged(line_row, texts.hashes(line_starts[full], line_ends[full]))
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    total = np.concatenate([[0], np.cumsum(sizes)])
    line_chars = (total[last] - total[first])[full]
    per_row = np.searchsorted(line_row, np.arange(len(texts) + 1))

    hashes = texts.hashes(starts, ends)
    places, row, grams = windows(hashes, rows, min(REPEAT_LIMITS))
    found = places[_repeated(tagged(row, grams))]
    covered = []
    for n in REPEAT_LIMITS:
        if n > min(REPEAT_LIMITS) and len(found):
            # A repeated run of n words consists of two repeated runs of n - 1.
            found = found[:-1][np.diff(found) == 1]
            row = np.searchsorted(rows, found, side="right") - 1
            inside = found + n <= rows[1:][row]
            found, row = found[inside], row[inside]
            grams = np.zeros(len(found), dtype=np.uint64)
            for k in range(n):
                grams = grams * np.uint64(0xD6E8FEB86659FD93) + hashes[found + k]
            found = found[_repeated(tagged(row, grams ^ (grams >> np.uint64(32))))]
        edges = np.zeros(len(starts) + 1, dtype=np.int64)
        edges[found] += 1
        np.subtract.at(edges, found + n, 1)
        covered.append(np.cumsum(edges)[:-1] > 0)
    return (
        np.diff(rows),
        sums(sizes, rows),
        sums(SYMBOLS[data], texts.bounds),
        sums(again, per_row),
        sums(again * line_chars, per_row),
        sums(covered[0], rows),
        *[sums(inside * sizes, rows) for inside in covered],
    )


def _measures(column: pa.Array) -> list[pa.Array]:
    return over_slices(column, _measure)


def repetition_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Repetition measures of every whole text, beside the columns ``keep`` (default: all).

    Words are parted by ASCII white space. ``word_chars`` counts the characters of words,
    ``repeat_chars_N`` those in runs of N words that occur twice or more in the text, each
    character once and the first occurrence included; ``n_repeat_words`` counts the words in
    such runs of five. ``n_dup_lines`` and ``dup_line_chars`` measure lines with a word that
    equal an earlier line. Null and empty texts, and texts of white space, give 0 throughout.
    """
    return annotate(docs, text, MEASURES, _measures, keep)


def judge_repetition(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or over a fifth of its words repeated) and ``kept``."""
    too_repetitive = F.col("dup_line_chars") > DUPLICATE_LINE_LIMIT * F.col("word_chars")
    for n, limit in REPEAT_LIMITS.items():
        too_repetitive |= F.col(f"repeat_chars_{n}") > limit * F.col("word_chars")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measures.withColumns({"base_failed": base_failed, "kept": ~base_failed & ~too_repetitive})
