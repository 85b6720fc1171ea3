"""Preference pairs for chat training: the shared prompt once, then both answers with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of a conversation that may meet in one task.
BLOCK_TURNS = 256


def render_turn(role: str = "role", text: str = "text") -> Column:
    """One turn as a chat model reads it; a missing role or text counts as empty."""
    return F.format_string("<|%s|>\n%s<|end|>\n", F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))


def _block() -> Column:
    return F.floor(F.col("turn") / BLOCK_TURNS).alias("block")


def format_preferences(turns: DataFrame) -> DataFrame:
    """Rendered turns of preference pairs, one row each, in three parts.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``; other columns are left out. The longest run of first turns that both sides share
    is the part ``prompt``, given once. What follows are the parts ``chosen`` and ``rejected``.
    ``train`` marks the turns that carry loss: those of the assistant after the prompt. In the
    order of ``turn``, the rendered texts of prompt and a side make up that side's training text.

    Turns are compared where they lie, and a pair's split point goes to its blocks of turns: no
    conversation is gathered in one task, however long it is. Rows that repeat a turn belong to
    that turn, and differ from a single one. If one side is the beginning of the other, it has no
    rows after the prompt; if both are
    equal, only the prompt is left. A row without ``turn`` comes after all others. Rows without
    a pair or with another side belong to no pair and are left out.
    """
    turns = turns.where("pair_id is not null and side in ('chosen', 'rejected')").select(
        "pair_id", "side", F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"), "role", render_turn().alias("rendered")
    )
    # Sums of both halves of a hash are equal if both sides have the same rows at this turn.
    code = F.xxhash64("rendered")
    halves = [code.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(code, 32), F.lit(1)]
    sign = F.when(F.col("side") == "chosen", 1).otherwise(-1)
    apart = turns.groupBy("pair_id", "turn").agg(*[F.sum(sign * half).alias(f"apart_{i}") for i, half in enumerate(halves)])
    differs = F.expr("apart_0 != 0 or apart_1 != 0 or apart_2 != 0")
    blocks = apart.groupBy("pair_id", _block()).agg(F.min(F.when(differs, F.col("turn"))).alias("split"))
    split = blocks.select("pair_id", "block", F.min("split").over(Window.partitionBy("pair_id")).alias("split"))

    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    return (
        turns.withColumn("block", _block()).join(split, ["pair_id", "block"])
        .where(~shared | (F.col("side") == "chosen"))
        .select(
            "pair_id",
            F.when(shared, "prompt").otherwise(F.col("side")).alias("part"),
            "turn",
            "role",
            F.col("rendered").alias("text"),
            (~shared & F.coalesce(F.col("role") == "assistant", F.lit(False))).alias("train"),
        )
    )
