"""Dialogues of several parties as chat training texts, one for each point of view.

For every participant the dialogue is rendered with that speaker as the assistant and
all others as named users. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
# A task holds a rendered part in memory, so longer dialogues are cut after so many turns;
# a long turn counts once more for every so many characters.
TURNS_IN_PART = 16_384
CHARACTERS_IN_TURN = 1_024
# Range of turn numbers that is ordered at a time.
BLOCK = 256


def _plain(text: Column) -> Column:
    """Text that cannot be read as one of the markers."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def perspectives(turns: DataFrame, key: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row for each dialogue (or part of one) and participant.

    Returns ``key, assistant, first_turn, last_turn, n_turns, rendered`` and ``mask``: runs
    of characters of ``rendered``, with their length and whether the loss counts there,
    which it does for what the assistant says and for the marker that ends it. System turns
    belong to no participant and keep their role; a dialogue of system turns only gives no
    row, nor does one whose key is null. A turn that is repeated as a whole counts once; different rows of the same turn
    stand in the order of speaker and text. A null turn comes first, a null text is empty
    and a null speaker is called ``unknown``. Other columns are dropped.

    Only a dialogue too large for memory comes in parts. Each begins with the system turns
    of those before it, which ``first_turn``, ``last_turn`` and ``n_turns`` leave out.
    """
    said = turns.select(F.col(key).alias("dialogue"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
                        F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    parties = said.filter(F.col("speaker") != SYSTEM).select("dialogue", F.col("speaker").alias("assistant")).distinct()

    # Turn numbers deal out a long dialogue for ordering; only sizes are summed over all of it.
    said = (said.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-2 ** 63)))
            .withColumn("size", 1 + F.floor(F.length("text") / CHARACTERS_IN_TURN)))
    whole = Window.partitionBy("dialogue")
    blocks = said.groupBy("dialogue", "block").agg(F.sum("size").alias("total")).select(
        "dialogue", "block", (F.sum("total").over(whole.orderBy("block")) - F.col("total")).alias("before"),
        F.floor((F.sum("total").over(whole) - 1) / TURNS_IN_PART).alias("last"))
    order = Window.partitionBy("dialogue", "block").orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = (said.withColumn("until", F.sum("size").over(order)).join(blocks, ["dialogue", "block"])
              .withColumn("at", F.floor((F.col("before") + F.col("until") - F.col("size")) / TURNS_IN_PART)))
    # System turns stand at the head of all later parts, too.
    stands_in = F.when(F.col("speaker") == SYSTEM, F.sequence("at", "last")).otherwise(F.array("at"))
    parts = (placed.withColumn("part", F.explode(stands_in)).withColumn("new", F.col("part") == F.col("at"))
             .groupBy("dialogue", "part")
             .agg(F.array_sort(F.collect_list(F.struct("new", "turn", "speaker", "text"))).alias("turns"),
                  F.min(F.when(F.col("new"), F.col("turn"))).alias("first_turn"),
                  F.max(F.when(F.col("new"), F.col("turn"))).alias("last_turn"),
                  F.count_if("new").cast("int").alias("n_turns"))
             .filter("n_turns > 0"))

    own = F.col("assistant")

    def head(said: Column) -> Column:
        role = (F.when(said["speaker"] == SYSTEM, F.lit(SYSTEM)).when(said["speaker"] == own, F.lit("assistant"))
                .otherwise(F.concat(F.lit("user name="), _plain(said["speaker"]))))
        return F.concat(F.lit(START), role, F.lit("\n"))

    def body(said: Column) -> Column:
        return F.concat(_plain(said["text"]), F.lit(END))

    def runs(said: Column) -> Column:
        return F.array(F.struct(F.length(head(said)).alias("length"), F.lit(False).alias("trained")),
                       F.struct(F.length(body(said)).alias("length"), (said["speaker"] == own).alias("trained")),
                       F.struct(F.lit(1).alias("length"), F.lit(False).alias("trained")))

    return parts.join(parties, "dialogue").select(
        F.col("dialogue").alias(key), "assistant",
        "first_turn", "last_turn", "n_turns",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(head(t), body(t), F.lit("\n")))).alias("rendered"),
        F.flatten(F.transform("turns", runs)).alias("mask"))
