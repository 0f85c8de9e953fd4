"""Preference examples from pairs of conversations.

A chosen and a rejected conversation usually share their first turns. The
longest common run of turns is rendered once, as the prompt; what follows it on
either side is that side's completion, in segments that say whether training
should learn them: an assistant's words yes, markers and other turns no.

Defined results for odd input: a null text is empty and a null role is
``unknown``; turns without a number come first; a turn stored twice counts once;
a pair with only one side has an empty prompt and one empty completion; two
equal conversations are all prompt; an empty table gives an empty result.
Columns other than the five named ones are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def format_preferences(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """One row per pair: ``prompt``, ``prompt_turns``, and the completions ``chosen`` and ``rejected``.

    ``turns`` has the pair's id, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``. A completion is an array of (text, trained) segments.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    said = turns.select(F.col(pair_col), "side", F.struct("turn", role.alias("role"), text.alias("text")).alias("said"))
    # One example is one row, so a conversation is collected whole.
    pairs = said.groupBy(pair_col).agg(*[conversation(side).alias(f"_{side}") for side in ("chosen", "rejected")])
    differs = F.array_position(F.zip_with("_chosen", "_rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    common = F.when(differs > 0, differs - 1).otherwise(F.size("_chosen")).cast("int")
    split = pairs.withColumn("prompt_turns", common)
    return split.select(
        pair_col,
        F.array_join(F.transform(head("_chosen"), rendered), "").alias("prompt"),
        "prompt_turns",
        *[F.flatten(F.transform(tail(f"_{side}"), segments)).alias(side) for side in ("chosen", "rejected")],
    )


def conversation(side: str) -> Column:
    """The distinct turns of one side in order, as (role, text)."""
    turns = F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("said"))))
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def head(turns: str) -> Column:
    return F.slice(turns, F.lit(1), F.col("prompt_turns"))


def tail(turns: str) -> Column:
    return F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))


def marker(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def rendered(turn: Column) -> Column:
    return F.concat(marker(turn), turn["text"], F.lit(CLOSE))


def segments(turn: Column) -> Column:
    """The marker, then the turn with its end marker, which an assistant must learn to write too."""
    return F.array(
        F.struct(marker(turn).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(turn["text"], F.lit(CLOSE)).alias("text"), (turn["role"] == "assistant").alias("trained")),
    )
