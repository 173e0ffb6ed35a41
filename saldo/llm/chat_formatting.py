"""Renders multi-party dialogues once for every participant.

Each participant in turn is the assistant; the others become users with a name. A mask
marks what the assistant says, the only text to learn from. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 64
SYSTEM, UNNAMED = "system", "unknown"


def header(role: Column, speaker: Column) -> Column:
    user = F.concat(F.lit("<|user name="), role, F.lit("|>\n"))
    return F.when(role == SYSTEM, "<|system|>\n").when(role == speaker, "<|assistant|>\n").otherwise(user)


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, speaker, n_turns, text, mask)`` for every participant of a dialogue.

    ``mask`` lists the stretches ``(start, end)`` of ``text``, in characters, that the
    speaker says, closing marks included. Long dialogues come in parts of TURNS_PER_PART
    turn numbers, so none is gathered whole. Every participant gets every part, in the order
    of ``part``, also where they are silent. System turns keep their role and are no
    participant; each part begins with those of the parts before, which ``n_turns`` leaves
    out. A dialogue of system turns alone has no row. Repeated rows count once. Null roles are UNNAMED, null texts empty, and turns with
    no number come first. Without ``conv_id`` a turn is a dialogue of its own. Marks inside a
    text are broken up. Other columns are ignored.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit(UNNAMED)), r"[|<>\n]", "_")
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).distinct()
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("alone")
    part = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(0)).alias("part")
    parts = turns.groupBy("conv_id", alone, part).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    said_by = F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers")
    system = F.collect_list(F.when(F.col("role") == SYSTEM, F.struct("turn", "role", "text", part))).alias("system")
    dialogues = turns.groupBy(F.col("conv_id").alias("id"), alone.alias("lone")).agg(said_by, system)
    views = parts.join(dialogues, F.col("conv_id").eqNullSafe(F.col("id")) & F.col("alone").eqNullSafe(F.col("lone")))
    before = F.transform(F.filter("system", lambda t: t["part"] < F.col("part")), lambda t: F.struct(t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text")))
    views = views.select("conv_id", "part", F.size("turns").alias("n_turns"), F.concat(F.array_sort(before), "turns").alias("turns"), F.explode("speakers").alias("speaker"))

    def add(state: Column, turn: Column) -> Column:
        said = F.concat(turn["text"], F.lit("<|end|>\n"))
        start = F.length(state["text"]) + F.length(header(turn["role"], F.col("speaker")))
        own = F.struct(start.alias("start"), (start + F.length(said)).alias("end"))
        mask = F.when(turn["role"] == F.col("speaker"), F.array_append(state["mask"], own)).otherwise(state["mask"])
        return F.struct(F.concat(state["text"], header(turn["role"], F.col("speaker")), said).alias("text"), mask.alias("mask"))

    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    views = views.withColumn("view", F.aggregate("turns", start, add))
    return views.select("conv_id", "part", "speaker", "n_turns", "view.text", "view.mask")
