"""Conversations rendered once from every participant's side.

For each participant, the dialogue is written with that speaker as the assistant and everyone else
as a named user. A mask marks the characters to learn from: the speaker's own words and the end
mark after them. System turns keep their role in every rendering and are never learned from.

A dialogue is written in parts of bounded length, so that a conversation of any size is spread over
tasks; parts put together in order give the whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.operators.running import running_totals

#: Turns in one part of a rendered dialogue.
PART_TURNS = 256
BEGIN, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``(conv_id, speaker, part, text, mask, n_turns)``, a row for each speaker and part.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn reads
    ``BEGIN role [name]\\n text END\\n``. ``mask`` holds the learned stretches of ``text`` as pairs of
    character places ``[from, until)``. Turns follow ``turn``, nulls first; ties follow role and text.
    Identical rows count as one turn delivered twice. A null text is an empty turn, and a null role
    is the speaker ``unknown``. Marks inside a text lose their bars, so that no text can end its own
    turn. Conversations without anyone but the system give no rows; a null ``conv_id`` is a
    conversation of its own. Other columns are ignored.
    """
    inner = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    unique = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), inner.alias("text")
    ).distinct()
    keyed = unique.select(
        "*", F.col("conv_id").isNull().alias("missing"), F.coalesce("conv_id", F.lit(0)).alias("conv"), F.lit(1).alias("one")
    )
    placed = running_totals(keyed, ["missing", "conv"], ["turn", "role", "text"], ["one"]).select(
        "conv_id", "role", "text", F.col("one_before").alias("place"), F.floor(F.col("one_before") / part_turns).alias("part")
    )
    speakers = unique.where("role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    seen = placed.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    own = F.col("role") == F.col("speaker")
    head = F.when(F.col("role") == "system", F.lit("system")).when(own, F.lit("assistant")).otherwise(F.concat(F.lit("user "), "role"))
    rendered = seen.select(
        "conv_id", "speaker", "part", "place",
        F.concat(F.lit(BEGIN), head, F.lit("\n")).alias("head"), F.concat("text", F.lit(END)).alias("body"), own.alias("own"),
    )
    parts = rendered.groupBy("conv_id", "speaker", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", "head", "body", "own"))).alias("turns")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,until:int>>").alias("mask"))

    def add(done, turn):
        begin = done["at"] + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        stretch = F.array(F.struct(begin.alias("from"), end.alias("until")))
        return F.struct((end + 1).alias("at"), F.when(turn["own"], F.concat(done["mask"], stretch)).otherwise(done["mask"]).alias("mask"))

    return parts.select(
        "conv_id", "speaker", "part",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("turns", start, add, lambda done: done["mask"]).alias("mask"),
        F.size("turns").alias("n_turns"),
    )
