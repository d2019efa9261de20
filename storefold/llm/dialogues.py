"""Chat training texts from every speaker's point of view.

A dialogue between several people teaches a model to speak as any of them. For
each participant the dialogue is rendered once with that speaker as the
assistant and all others as named users. Only the assistant's turns carry a
training mask. System turns set the scene in every rendering and belong to nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.session import checkpoint_dir

# Turns a rendered row spans; longer dialogues continue in further parts.
PART_TURNS = 1_000
UNKNOWN = "unknown"
_START, _END = "<|im_start|>", "<|im_end|>\n"


def _long_parts(turns: DataFrame, part_turns: int) -> DataFrame | None:
    """``(c2, n2, h2, part)`` for the turns of conversations of more than ``part_turns`` rows; None without such.

    Rows are numbered over a global sort, so a conversation of any size is spread over tasks.
    """
    checkpoint_dir(turns.sparkSession)
    light = turns.select("c", "n", "h").distinct()
    # At most one conversation in part_turns rows.
    long = light.groupBy("c").count().filter(F.col("count") > part_turns).select(F.col("c").alias("c2")).checkpoint()
    if long.isEmpty():
        return None
    order = ["c", "n", "h"]
    placed = light.join(F.broadcast(long), F.col("c").eqNullSafe(F.col("c2")), "left_semi").repartitionByRange(
        *order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("task", F.shiftright("id", 33))
    before = Window.partitionBy("c").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("c", "task").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("least")).select(
        F.col("c").alias("c3"), F.col("task").alias("task3"), (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("least")).alias("shift"))
    return placed.join(starts, F.col("c").eqNullSafe(F.col("c3")) & (F.col("task") == F.col("task3"))).select(
        F.col("c").alias("c2"), F.col("n").alias("n2"), F.col("h").alias("h2"),
        F.floor((F.col("id") + F.col("shift")) / part_turns).alias("part"))


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """``(conversation, part, speaker, n_turns, segments, train)`` for every conversation and participant.

    ``segments`` are the rendered turns in order, and joined they are the chat
    text; ``train`` says for each segment whether its tokens count in the loss.
    Turns are ordered by number, equal numbers by speaker and text; repeated rows
    count once. Every ``part_turns`` turns a further part begins (``part`` 1, 2,
    ...), whatever their numbers, so an endless conversation is no single row; turns
    of equal number may be dealt to either side of a cut. Null roles are users
    named ``unknown`` and get no rendering of their own; null texts are empty;
    null turn numbers come first. Conversations of only system turns have no
    participant and give no row. Other columns are left out.
    """
    given = turns.select(
        F.col(conversation).alias("c"), F.coalesce(F.col(turn).cast("long"), F.lit(-1)).alias("n"),
        F.coalesce(role, F.lit(UNKNOWN)).alias("who"), F.coalesce(text, F.lit("")).alias("said"),
    ).withColumn("h", F.xxhash64("who", "said"))
    cuts = _long_parts(given, part_turns)
    t = given.distinct()
    if cuts is None:
        dealt = t.withColumn("part", F.lit(0).cast("long"))
    else:
        same = F.col("c").eqNullSafe(F.col("c2")) & (F.col("n") == F.col("n2")) & (F.col("h") == F.col("h2"))
        dealt = t.join(cuts, same, "left").select("c", "n", "who", "said", F.coalesce("part", F.lit(0)).alias("part"))
    parts = dealt.groupBy("c", "part").agg(F.sort_array(F.collect_list(F.struct("n", "who", "said"))).alias("turns"))
    speakers = t.filter(~F.col("who").isin("system", UNKNOWN)).select(F.col("c").alias("c2"), F.col("who").alias("speaker")).distinct()
    def own(x: Column) -> Column:
        return x["who"] == F.col("speaker")

    def head(x: Column) -> Column:
        named = F.concat(F.lit("user name="), x["who"])
        return F.when(own(x), F.lit("assistant")).when(x["who"] == "system", F.lit("system")).otherwise(named)

    return parts.join(speakers, F.col("c").eqNullSafe(F.col("c2"))).select(
        F.col("c").alias(conversation), "part", "speaker", F.size("turns").alias("n_turns"),
        F.transform("turns", lambda x: F.concat(F.lit(_START), head(x), F.lit("\n"), x["said"], F.lit(_END))).alias("segments"),
        F.transform("turns", own).alias("train"),
    )
