"""Token counts of a byte-pair vocabulary with byte fallback, for many texts at once.

Texts are cut wherever no piece of the vocabulary spans two neighbouring characters; no
merge can cross such a place. The distinct pre-tokens of a slice are held as one ragged array
of symbols. In each round, every pre-token merges its pair of lowest rank, all at the same
time; what no pair can shorten any more is counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sitemod.llm.ragged import Texts, annotate, mix, over_slices, range_hashes, sums

SPACE = 0x2581
NEVER = np.iinfo(np.int32).max


@dataclass
class MergeTable:
    """What a vocabulary says about neighbouring symbols; a character without a piece has symbol 0."""

    symbol_of: np.ndarray  # by code point
    spanned: np.ndarray  # whether some piece has two characters side by side, by their symbols
    pairs: np.ndarray  # left * n + right, ascending
    merged: np.ndarray  # what each pair becomes
    rank: np.ndarray  # by symbol: the lower, the sooner a pair becomes it
    at_once: np.ndarray  # by symbol: no merge with it comes before it, so all its places merge together

    def merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and rank of each pair; rank NEVER where it stays as it is."""
        key = left.astype(np.int64) * len(self.rank) + right
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        symbol = np.where(self.pairs[place] == key, self.merged[place], 0)
        return symbol, np.where(symbol > 0, self.rank[symbol], NEVER)


def read_merge_table(model_file: str) -> MergeTable:
    """The merge table of a sentencepiece model of type BPE that keeps texts as they are."""
    model = SentencePieceProcessor(model_file=model_file)
    if model.normalize("ｆ  é ") != "▁ｆ▁▁é▁":
        raise ValueError(f"{model_file} rewrites texts before it splits them")
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in normal}
    # Single characters come first, so that their symbols fit a small table of neighbours.
    names = sorted(pieces, key=lambda piece: (len(piece) > 1, -pieces[piece]))
    symbols = {piece: i + 1 for i, piece in enumerate(names)}
    n_chars = sum(len(piece) == 1 for piece in names)
    order = {score: i for i, score in enumerate(sorted({-score for score in pieces.values()}))}
    rank = np.array([NEVER, *[order[-pieces[piece]] for piece in names]], dtype=np.int64)

    symbol_of = np.zeros(0x110000, dtype=np.int32)
    spanned = np.zeros((n_chars + 1, n_chars + 1), dtype=bool)
    rows = []
    for piece, symbol in symbols.items():
        if len(piece) == 1:
            symbol_of[ord(piece)] = symbol
        for i in range(1, len(piece)):
            spanned[symbols.get(piece[i - 1], 0), symbols.get(piece[i], 0)] = True
            left, right = symbols.get(piece[:i]), symbols.get(piece[i:])
            if left and right:
                rows.append((left * len(rank) + right, symbol, left, right))
    pairs, merged, left, right = np.array(sorted(rows), dtype=np.int64).T
    at_once = np.ones(len(rank), dtype=bool)
    for part in (left, right):
        at_once[part[rank[merged] <= rank[part]]] = False
    return MergeTable(symbol_of, spanned, pairs, merged, rank, at_once)


def merged_lengths(table: MergeTable, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many symbols are left of each sequence, which begin at ``starts``, after all merges."""
    left = np.diff(np.append(starts, len(symbols)))
    owner = np.repeat(np.arange(len(starts)), left)
    active = symbols.astype(np.int64)
    into, rank = _pair_ranks(table, active, owner)
    while len(active):
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(np.append(heads, len(owner)))
        lowest = np.repeat(np.minimum.reduceat(rank, heads), sizes)
        hit = (rank == lowest) & (rank < NEVER)
        places = np.flatnonzero(hit)
        first = np.diff(owner[places], prepend=-1) != 0
        places = places[first | table.at_once[into[places]]]
        # Of places side by side, which share a symbol, every second one merges.
        run = np.cumsum(np.diff(places, prepend=-2) != 1)
        since = np.arange(len(places)) - np.searchsorted(run, run)
        places = places[since % 2 == 0]
        np.subtract.at(left, owner[places], 1)

        active[places] = into[places]
        stays = lowest < NEVER
        stays[places + 1] = False
        moved = np.zeros(len(active), dtype=bool)
        moved[places] = True
        moved[np.maximum(places - 1, 0)] = True
        before = places[places > 1] - 2
        moved[before] = True  # the symbol before may itself have gone into the one before it
        active, owner, into, rank, moved = active[stays], owner[stays], into[stays], rank[stays], np.flatnonzero(moved[stays])
        if len(active):
            into[moved], rank[moved] = _pair_ranks(table, active, owner, moved)
    return left


def _pair_ranks(table: MergeTable, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Merged symbol and rank of the pairs that begin at ``places`` (default: everywhere)."""
    places = np.arange(len(symbols)) if places is None else places
    after = np.minimum(places + 1, len(symbols) - 1)
    into, rank = table.merge(symbols[places], symbols[after])
    alone = (owner[after] != owner[places]) | (after == places)
    return into, np.where(alone, NEVER, rank)


def count_tokens(table: MergeTable, texts: Texts) -> np.ndarray:
    """Number of tokens of each text."""
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    heads = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.bounds]
    full = heads[:-1] < heads[1:]
    # A text that isn't empty gets a space in front.
    codes = np.insert(np.where(codes == 32, SPACE, codes), heads[:-1][full], SPACE)
    bounds = heads + np.concatenate([[0], np.cumsum(full)])
    if not len(codes):
        return np.zeros(len(texts), dtype=np.int64)
    symbols = table.symbol_of[codes]
    cut = np.ones(len(codes), dtype=bool)
    cut[1:] = ~table.spanned[symbols[:-1], symbols[1:]]
    cut[bounds[:-1][full]] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(np.append(starts, len(codes)))
    # Characters without a piece become their bytes; no piece spans them, so they stand alone.
    utf8 = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    tokens = np.where(symbols[starts] == 0, utf8[starts], 1)

    long = np.flatnonzero(sizes > 1)
    if len(long):
        keys = range_hashes(mix(codes.astype(np.uint64)), starts[long], starts[long] + sizes[long])
        _, chosen, which = np.unique(keys, return_index=True, return_inverse=True)
        chosen = long[chosen]
        ends = np.cumsum(sizes[chosen])
        places = np.arange(ends[-1]) + np.repeat(starts[chosen] - (ends - sizes[chosen]), sizes[chosen])
        tokens[long] = merged_lengths(table, symbols[places], ends - sizes[chosen])[which]
    return sums(tokens, np.searchsorted(starts, bounds))


class TokenCounter:
    """Counts the tokens of a string column with a broadcast merge table."""

    def __init__(self, table: Broadcast):
        self.table = table

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        return over_slices(column, lambda texts: (np.diff(texts.bounds), count_tokens(self.table.value, texts)))


def add_token_counts(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``model_file`` is a sentencepiece model of type BPE; only the driver reads it. Counts are
    those of its library without begin and end tokens. Null and empty texts have 0 of both.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_merge_table(model_file))
    return annotate(docs, text, "n_bytes long, n_tokens long", TokenCounter(table), keep)
