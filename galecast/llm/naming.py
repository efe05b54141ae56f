"""Exact duplicates by naming: one integer identity for each distinct text.

Texts are cut into blocks of a fixed size. Distinct blocks are sorted and numbered;
then each pair of neighbouring names gets a name of its own, again and again, until
one is left for each text. Two texts have the same last name only if they are equal:
no name depends on a hash. A task first numbers the blocks it reads by itself and
sends each distinct one on once, so text that very many rows share is never gathered.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.llm.texts import keep_table, slices, texts_of
from galecast.session import cut_lineage, ship_package

BLOCK_BYTES = 4096
# A task forgets the blocks it has numbered when they exceed this size.
NUMBERED_BYTES = 64 << 20
# Rows of one text are joined with their group in so many parts.
PARTS = 16
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

CUT = pa.schema([
    ("row", pa.int64()), ("text_sha256", pa.string()), ("blocks", pa.list_(pa.int64())),
    ("new", pa.list_(pa.struct([("number", pa.int64()), ("block", pa.binary())])))])


def _cut(key_field):
    def run(batches):
        first = TaskContext.get().partitionId() << 40
        row = number = first
        numbers, held = {}, 0
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                rows = []
                for text in texts_of(batch.column(1), start, stop):
                    text = text.translate(LOWER)
                    blocks, new = [], []
                    for at in range(0, max(1, len(text)), BLOCK_BYTES):
                        block = text[at:at + BLOCK_BYTES]
                        if block not in numbers:
                            numbers[block] = number
                            new.append({"number": number, "block": block})
                            number, held = number + 1, held + len(block)
                        blocks.append(numbers[block])
                    rows.append({"row": row, "text_sha256": hashlib.sha256(text).hexdigest(), "blocks": blocks, "new": new})
                    row += 1
                    if held > NUMBERED_BYTES:
                        numbers, held = {}, 0
                cut = pa.RecordBatch.from_pylist(rows, CUT)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *cut.columns],
                                                 [key_field, *CUT.names])

    return run


def _named(distinct: DataFrame, *columns: str) -> DataFrame:
    """Number the rows of ``distinct``, which are unique in ``columns``, in sorted order."""
    return distinct.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def exact_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: ``key, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest key stays, and of rows that share
    this key exactly one. ``text_sha256`` is that of the lower-cased text. Other columns
    are dropped.
    """
    ship_package(texts.sparkSession)
    kind = texts.schema[key].dataType.simpleString()
    cut = keep_table(texts.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        _cut("id"), f"id {kind}, row long, text_sha256 string, blocks array<long>,"
                    " new array<struct<number: long, block: binary>>"), "cut-texts")

    equal = cut.select(F.inline("new")).groupBy("block").agg(F.collect_list("number").alias("numbers"))
    names = keep_table(_named(equal, "block").select(F.explode("numbers").alias("number"), "name"), "block-names")
    places = (cut.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("place", "number"))
              .join(names, "number").select("row", "left", "place", "name"))
    places = keep_table(places, "named-blocks")
    longest = places.agg(F.max("left")).first()[0] or 0

    identities = places.filter("left = 1").select("row", F.lit(0).alias("level"), "name")
    places = places.filter("left > 1")
    level = 0
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        side = F.col("place") % 2
        pairs = cut_lineage(
            places.groupBy("row", "left", F.floor(F.col("place") / 2).alias("place"))
            .agg(F.max(F.when(side == 0, F.col("name"))).alias("a"),
                 F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("b")))
        names = cut_lineage(_named(pairs.select("a", "b").distinct(), "a", "b"))
        places = cut_lineage(pairs.join(names, ["a", "b"])
                             .select("row", F.ceil(F.col("left") / 2).alias("left"), "place", "name"))
        identities = identities.union(places.filter("left = 1").select("row", F.lit(level), "name"))
        places = places.filter("left > 1")

    rows = cut_lineage(cut.select("id", "row", "text_sha256", (F.col("row") % PARTS).cast("int").alias("part")).join(identities, "row"))
    # Only texts that stand twice or more need their group, and its rows look for it in several parts.
    groups = (rows.groupBy("level", "name").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("group_size"))
              .filter("group_size > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    last = F.coalesce("last", F.struct("id", "row"))
    return rows.join(groups, ["level", "name", "part"], "left").select(
        F.col("id").alias(key), last["id"].alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("row") == last["row"]).alias("kept"), "text_sha256")
