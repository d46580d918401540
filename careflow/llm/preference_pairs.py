"""Preference pairs for training on chosen and rejected conversations.

The two conversations of a pair share their first turns.  That longest common prefix is rendered once,
as the prompt; the turns after it are rendered as two completions.  Masks tell which characters of a
completion count towards the loss: the assistant's words, not other roles' and not the markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _plain(text: Column) -> Column:
    """Text whose markup strings, if any, are broken up, so that it can't pass for a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), _plain(turn["role"]), F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _plain(t["text"]), F.lit(f"{END}\n"))), "")


def _mask(turns: Column) -> Column:
    """Spans (start, length) of the learned role's texts and end marks, in characters of the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(seen: Column, turn: Column) -> Column:
        head, text = F.length(_head(turn)), F.length(_plain(turn["text"]))
        span = F.struct((seen["at"] + head).alias("start"), (text + len(END)).alias("length"))
        learned = F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False))
        return F.struct((seen["at"] + head + text + len(END) + 1).alias("at"),
                        F.when(learned, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda seen: seen["spans"])


def preference_pairs(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """One row per pair: ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected`` and their masks.

    ``turns`` has (pair, side, turn, role, text), side being ``chosen`` or ``rejected``.  Turns are
    ordered by number, then role and text; turns without a number come last, and repeated rows
    count once.  Null roles and texts are rendered as empty.  A side without turns has an empty
    completion, as have both if the conversations are equal.  Rows without a pair or of other sides are left out.
    """
    rows = turns.filter(F.col(pair_col).isNotNull() & F.col("side").isin("chosen", "rejected")).select(
        F.col(pair_col).alias("pair"), "side", F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text").alias("turn"))

    def side(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("turn")))).alias(name)

    both = rows.groupBy("pair").agg(side("chosen"), side("rejected"))

    def same(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])

    shorter = F.least(F.size("chosen"), F.size("rejected"))
    equal = F.slice(F.zip_with("chosen", "rejected", same), F.lit(1), shorter)
    first_other = F.array_position(equal, F.lit(False)).cast("int")
    split = both.withColumn("n_prompt_turns", F.when(first_other > 0, first_other - 1).otherwise(shorter))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))

    return split.select(
        F.col("pair").alias(pair_col), "n_prompt_turns",
        _render(F.slice("chosen", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"), _mask(rest("chosen")).alias("chosen_mask"),
        _render(rest("rejected")).alias("rejected"), _mask(rest("rejected")).alias("rejected_mask"))
