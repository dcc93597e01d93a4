"""Preference pairs as training text.

A chosen and a rejected conversation usually begin alike. The longest common
prefix of their turns is written once, as the prompt; what follows is written for
both sides, with a mask that leaves only the assistant's turns to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How a turn is written.
TURN_FORMAT = "<|%s|>\n%s<|end|>\n"


def _quoted(text: Column) -> Column:
    """A role or text in which no marker of :data:`TURN_FORMAT` can stand: ``<|`` and
    ``|>`` get a backslash between their signs, and one more if they have some, so
    taking one out gives the text back."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def _turns(side: DataFrame, name: str) -> DataFrame:
    """One row per turn. Repeated rows count once; different texts under one turn
    number follow each other, ordered by role and text."""
    turns = side.select("pair_id", "turn", "role", "text").where("pair_id IS NOT NULL AND turn IS NOT NULL").distinct()
    same_turn = Window.partitionBy("pair_id", "turn").orderBy("role", "text")
    return turns.select(
        "pair_id", F.struct("turn", F.row_number().over(same_turn).alias("part")).alias("place"),
        F.struct("role", "text").alias(name))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format pairs of conversations, each given as ``(pair_id, turn, role, text)``.

    Returns one row per written turn: ``(pair_id, segment, turn, part, text,
    learned)``. ``segment`` is ``prompt``, ``chosen`` or ``rejected``; ordered by
    turn and part, a pair's prompt followed by either completion gives that
    conversation. ``learned`` is true for the assistant's turns of a completion. A
    long conversation stays a set of rows, so none has to fit into one task.

    Pairs that lack a side or whose sides are equal hold no preference and are left
    out. Markers inside roles and texts are written with a backslash, so a text can't
    end its turn or begin another. Null roles and texts are written as empty. Rows without a pair or a turn
    number are left out.
    """
    both = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), ["pair_id", "place"], "full")
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    pairs = (
        both.groupBy("pair_id")
        .agg(
            F.min(F.when(differs, F.col("place"))).alias("split"),
            F.count("chosen").alias("n_chosen"), F.count("rejected").alias("n_rejected"),
        )
        .where("split IS NOT NULL AND n_chosen > 0 AND n_rejected > 0").select("pair_id", "split")
    )
    shared = F.col("place") < F.col("split")
    written = F.when(shared, F.array(F.struct(F.lit("prompt").alias("segment"), F.col("chosen").alias("said")))).otherwise(
        F.array(*(F.struct(F.lit(side).alias("segment"), F.col(side).alias("said")) for side in ("chosen", "rejected"))))
    role, text = (F.coalesce(f"said.{c}", F.lit("")) for c in ("role", "text"))
    return (
        both.join(pairs, "pair_id").select("pair_id", "place", F.inline(written))
        .where("said IS NOT NULL")
        .select(
            "pair_id", "segment", "place.turn", "place.part", F.format_string(TURN_FORMAT, _quoted(role), _quoted(text)).alias("text"),
            ((F.col("segment") != "prompt") & (role == "assistant")).alias("learned"),
        )
    )
