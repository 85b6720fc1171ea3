"""Mixing sources to target weights: iterative proportional fitting, then sampling.

Documents are summed up to cells, one for each combination of the columns to balance. The
cells' token weights are scaled to the target of each column in turn, until all hold. A
document is then kept with the probability of its cell.

Shares say nothing of the amount. With a stated share of tokens to keep, no cell can weigh more
than it has: scarce ones stay whole, and the others make up for what they lack.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemod.session import checkpoint_root, work_dir

#: Cell tables of more rows than this are joined, not broadcast; smaller ones fit one partition.
BROADCAST_CELLS = 100_000
TOLERANCE = 1e-3
MAX_SWEEPS = 50
#: Share of all tokens that a corpus mixture keeps.
KEPT_SHARE = 0.7


def _compact(cells: DataFrame) -> DataFrame:
    """The cells from a file in the checkpoint folder, in as many partitions as their number needs.

    A table of one partition is summed and joined without any shuffle. A file has its true size,
    while ``checkpoint`` hands on the estimated one, which every join multiplies: after some ten
    sweeps, that number alone fills the memory.
    """
    path = work_dir(cells.sparkSession, "cells")
    cells.write.parquet(path)
    cells = cells.sparkSession.read.schema(cells.schema).parquet(path)
    return cells.coalesce(1 + cells.count() // BROADCAST_CELLS)


def estimated_tokens(text: str = "text") -> Column:
    """About four bytes to a token; none for null and empty texts."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def text_form(text: str = "text") -> Column:
    """A coarse topic from the form of a text: ``table``, ``markup``, ``short`` or ``prose``."""
    marks = F.length(text) - F.length(F.translate(text, "#*$%&<>", ""))
    return (
        F.when(F.contains(F.col(text), F.lit(" | ")), "table")
        .when(marks * 20 > F.length(text), "markup")
        .when(F.coalesce(F.length(text), F.lit(0)) < 200, "short")
        .otherwise("prose")
    )


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares of a column's values: their shares of tokens to a power, so that 0 makes all equal."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share"))


def token_cells(docs: DataFrame, columns: dict[str, Column], tokens: Column) -> DataFrame:
    """Tokens of every combination of the columns' values; null counts as the empty value."""
    checkpoint_root(docs.sparkSession)
    cells = docs.select(*[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in columns.items()], tokens.alias("tokens"))
    return _compact(cells.groupBy(*columns).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))


def _filling_scale(values: DataFrame, wanted: str, total: float) -> float:
    """The factor at which the wanted amounts add up to the total, each held to its ``room``.

    If there is less room than the total, all of it is filled. Every step takes the values that
    are full at the factor before it as such, so the factor only grows until it is right.
    """
    scale = 0.0
    while True:
        full = F.col(wanted) * F.lit(scale) >= F.col("room")
        held, free = values.agg(F.sum(F.when(full, F.col("room"))), F.sum(F.when(~full, F.col(wanted)))).first()
        larger = (total - (held or 0.0)) / free if free else scale
        if larger <= scale * (1 + 1e-9):
            return scale
        scale = larger


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame], kept_share: float | None = None) -> DataFrame:
    """Add ``weight`` to the cells: tokens as near to the given ones as the targets allow.

    Each target has the column's values and a ``share``, which need not add up to 1. Values
    without a target get weight 0, and targets without documents are left out. If the targets
    contradict each other, the last of ``MAX_SWEEPS`` sweeps counts.

    With a ``kept_share`` of all tokens, weights are shares of that amount, and no cell gets more
    than its tokens. A value with too few tokens for its target then aims at all it has, and the
    other values of the column share the rest in proportion.
    """
    kept = reduce(lambda a, c: a.join(targets[c].where("share > 0").select(c), c, "left_semi"), targets, cells)
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    room = F.lit(float("inf")) if kept_share is None else F.col("tokens") / F.lit(kept_share * total)
    fitted = _compact(kept.withColumns({"room": room, "weight": F.col("tokens") / F.lit(total)}))
    goals = {}
    for column, target in targets.items():
        there = _compact(target.where("share > 0").join(fitted.groupBy(column).agg(F.sum("room").alias("room")), column))
        scale = _filling_scale(there, "share", 1.0)
        goals[column] = _compact(there.select(column, F.least(F.col("share") * F.lit(scale), "room").alias("share")))
    for column, goal in goals.items():
        fitted = fitted.join(goal.withColumnRenamed("share", f"goal_{column}"), column)
    fitted = _compact(fitted)
    for _ in range(MAX_SWEEPS):
        for column in goals:
            same = Window.partitionBy(column)
            now = F.sum(F.least("weight", "room")).over(same)
            free = F.sum(F.when(F.col("weight") < F.col("room"), F.col("weight"))).over(same)
            # Full cells can't grow, so the others of the value take on all that it lacks.
            lacks = F.col(f"goal_{column}") - now
            factor = F.when(lacks <= 0, F.col(f"goal_{column}") / now).otherwise(F.coalesce(1 + lacks / free, F.lit(1.0)))
            fitted = fitted.withColumns({f"off_{column}": F.abs(lacks), "weight": F.col("weight") * factor})
        fitted = _compact(fitted)
        worst = fitted.agg(F.max(F.greatest(*[f"off_{column}" for column in goals], F.lit(0.0)))).first()[0]
        if worst is None or worst < TOLERANCE:
            break
    fitted = fitted.select(*targets, F.least("weight", "room").alias("weight"))
    return cells.join(fitted, list(targets), "left").fillna(0.0, ["weight"])


def add_keep_probability(docs: DataFrame, columns: dict[str, Column], weighted: DataFrame, kept_share: float | None = None, name: str = "keep_probability") -> DataFrame:
    """Add the probability to keep them, as ``name``, to documents, from the weights of their cells.

    With a ``kept_share``, the expected tokens of the kept documents are that share of all, and
    cells that would need more than they have get 1. Without one, the probability is 1 for the
    cell that has to grow most, and lower for others in proportion: that meets the target shares
    exactly, but a single scarce cell can leave few documents. Documents without tokens have no
    part in the shares, and get 1.
    """
    cells = _compact(weighted.select(*columns, "weight", F.col("tokens").cast("double").alias("room")))
    most, total, n = cells.agg(F.max(F.col("weight") / F.col("room")), F.sum("room"), F.count("*")).first()
    if kept_share is not None and total:
        most = 1 / _filling_scale(cells, "weight", kept_share * total)
    probability = F.least(F.col("weight") / F.col("room") / F.lit(most or 1.0), F.lit(1.0))
    ratio = cells.select(*[F.col(c).alias(f"__{c}") for c in columns], probability.alias("__ratio"))
    same = [F.coalesce(c.cast("string"), F.lit("")) == F.col(f"__{n}") for n, c in columns.items()]
    joined = docs.join(F.broadcast(ratio) if n <= BROADCAST_CELLS else ratio, reduce(lambda a, b: a & b, same), "left")
    return joined.withColumn(name, F.coalesce("__ratio", F.lit(1.0))).drop("__ratio", *[f"__{c}" for c in columns])


def is_drawn(probability: str, *key: str, seed: int = 6) -> Column:
    """Whether a row is kept: the same answer in every run, as it depends on its key alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53)) < F.col(probability)


def mix_documents(docs: DataFrame, id_column: str = "doc_id", power: float = 0.7, kept_share: float | None = None, prefix: str = "") -> DataFrame:
    """Documents with ``topic``, ``tokens``, ``keep_probability`` and ``drawn``, mixed by source, language and topic.

    Sources and languages aim at their token shares to ``power``, which lifts small ones;
    topics keep their shares. ``kept_share`` states how much of all tokens to keep; without it,
    the scarcest combination decides that (see ``add_keep_probability``). Repeated rows get the same answer. Columns of these names that
    the documents have already give way, unless a ``prefix`` for the new names tells them apart;
    null sources and languages count as empty ones. An empty table gives an empty result.
    """
    topic, tokens, probability, drawn = (prefix + name for name in ("topic", "tokens", "keep_probability", "drawn"))
    docs = docs.drop(topic, tokens, probability, drawn).withColumns({topic: text_form(), tokens: estimated_tokens()})
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col(topic)}
    cells = token_cells(docs, columns, F.col(tokens))
    targets = {name: tempered_shares(cells, name, 1.0 if name == "topic" else power) for name in columns}
    mixed = add_keep_probability(docs, columns, fit_weights(cells, targets, kept_share), kept_share, probability)
    return mixed.withColumn(drawn, is_drawn(probability, id_column))
