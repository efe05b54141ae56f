"""Removal of passages that stand earlier in the corpus.

First, short phrases are picked from each text by content: of the phrases in a window, the
one with the smallest hash. Two equal windows hold the same pick, so a window can only
recur if its pick does. Texts are dealt out in shards of bounded size; each shard compiles
the recurring picks of its own texts into an Aho-Corasick automaton and runs these texts
through it. Only windows around a phrase found there are compared over the whole corpus.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from galecast.llm.texts import joined, keep_table, offsets_of, slices, texts_of
from galecast.session import ship_package

WINDOW_WORDS = 20
PHRASE_WORDS = 5
SHARD_BYTES = 4 << 20

BASE = 0x9E3779B97F4A7C15


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, from those of the words."""
    if len(hashes) < size:
        return hashes[:0]
    # Doubles the number of words covered, and adds those that a power of two lacks.
    out, covered, power, factor = None, 0, hashes, BASE
    count = len(hashes) - size + 1
    for bit in range(size.bit_length()):
        width = 1 << bit
        if size & width:
            part = power[covered:covered + count]
            out = part if out is None else out * np.uint64(factor) + part
            covered += width
        power = power[:-width] * np.uint64(factor) + power[width:] if len(power) > width else power[:0]
        factor = factor * factor % 2**64
    return out ^ (out >> np.uint64(31))


def _picks(phrases: np.ndarray, window: int) -> np.ndarray:
    """Where the smallest hash of each window of phrases stands; each place once."""
    if len(phrases) < window:
        return np.empty(0, np.int64)
    mixed = phrases * np.uint64(BASE)
    least = np.lib.stride_tricks.sliding_window_view(mixed, window).argmin(1)
    return np.unique(least + np.arange(len(least)))


def _phrase_picker(spark: SparkSession, window: int, phrase: int):
    @arrow_udf("array<long>")
    def pick(texts: pa.Array) -> pa.Array:
        parts = []
        for start, stop in slices(texts):
            found = []
            for text in texts_of(texts, start, stop):
                hashes = _rolled(_hashes(text.split()), phrase)
                found.append(hashes[_picks(hashes, window - phrase + 1)])
            counts = np.array([len(f) for f in found])
            parts.append(pa.ListArray.from_arrays(offsets_of(counts), pa.array(np.concatenate(found).view(np.int64))))
        return joined(parts, pa.list_(pa.int64()))

    return pick


def _locate(window: int, phrase: int):
    """Windows of a shard's texts that hold a recurring phrase."""

    def run(texts: pa.Table, recurring: pa.Table) -> pa.Table:
        known = np.sort(recurring.column("pick").to_numpy())
        split = [text.split() for text in texts.column("text").cast(pa.binary()).to_pylist()]
        hashed = [_hashes(words) for words in split]
        phrases, added = ahocorasick.Automaton(), set()
        for words, own in zip(split, hashed):
            rolled = _rolled(own, phrase)
            picks = _picks(rolled, window - phrase + 1)
            values = rolled[picks].view(np.int64)
            place = np.searchsorted(known, values)
            recurs = np.flatnonzero(place < len(known))
            recurs = recurs[known[place[recurs]] == values[recurs]]
            for at, value in zip(picks[recurs].tolist(), values[recurs].tolist()):
                if value not in added:
                    added.add(value)
                    phrases.add_word(" " + b" ".join(words[at:at + phrase]).decode("latin-1") + " ", 0)
        phrases.make_automaton()
        starts, hashes = [], []
        for words, own in zip(split, hashed):
            line = b" " + b" ".join(words) + b" "
            ends = [end for end, _ in phrases.iter(line.decode("latin-1"))] if len(phrases) and len(words) >= window else []
            # The phrase that ends before word e stands in the windows that start at e - window to e - phrase.
            last = np.searchsorted(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), ends).astype(np.int64)
            change = np.zeros(len(words) + 2, np.int64)
            np.add.at(change, np.maximum(last - window, 0), 1)
            np.add.at(change, last - phrase + 1, -1)
            held = np.flatnonzero(np.cumsum(change)[:max(0, len(words) - window + 1)])
            starts.append(held.astype(np.int32))
            hashes.append(_rolled(own, window)[held] if len(held) else np.empty(0, np.uint64))
        offsets = offsets_of(np.array([len(s) for s in starts], np.int64))
        some = np.diff(offsets) > 0
        found = pa.table({
            "id": texts.column("id"), "digest": texts.column("digest"),
            "starts": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(starts))),
            "hashes": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(hashes).view(np.int64)))})
        return found.filter(pa.array(some))

    return run


def _remover(spark: SparkSession, window: int):
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    @arrow_udf("n_words long, n_removed long, kept string")
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        parts = []
        for start, stop in slices(texts):
            rows = []
            for text, repeated in zip(texts_of(texts, start, stop), starts.slice(start, stop - start)):
                words = text.split()
                kept = words
                if repeated.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = repeated.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
            parts.append(pa.array(rows, kind))
        return joined(parts, kind)

    return remove


def remove_repeated_passages(texts: DataFrame, key: str = "doc_id", text: str = "text",
                             window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """``key, n_words, n_removed, kept`` of each text.

    Words are runs without ASCII white space. A window of ``window`` consecutive words is
    repeated if the same words also start earlier: under a smaller key, or earlier in the
    same text. Every word inside a repeated window goes; ``kept`` has the rest, joined by
    spaces. Windows are compared by 64-bit hashes. A null text has no words. Rows that
    repeat key and text as a whole count as one text. Other columns are dropped.
    """
    spark = texts.sparkSession
    ship_package(spark)
    given = texts.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    given = given.select("id", "text", F.xxhash64("text").alias("digest"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))

    picks = (given.select("shard", F.explode(_phrase_picker(spark, window, phrase)("text")).alias("pick"))
             .groupBy("pick", "shard").agg(F.count("*").alias("times")))
    recurring = (picks.withColumn("times", F.sum("times").over(Window.partitionBy("pick")))
                 .filter("times > 1").select("shard", "pick"))
    kind = texts.schema[key].dataType.simpleString()
    windows = keep_table(given.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        _locate(window, phrase), f"id {kind}, digest long, starts array<int>, hashes array<long>"), "windows")

    first = (windows.select("id", F.inline(F.arrays_zip("starts", "hashes"))).groupBy("hashes")
             .agg(F.min(F.struct("id", "starts")).alias("first"))
             .groupBy("first.id").agg(F.collect_list("first.starts").alias("first")))
    repeated = (windows.select("id", "digest", "starts").dropDuplicates(["id", "digest"]).join(first, "id", "left")
                .withColumn("starts", F.when(F.col("first").isNull(), F.col("starts")).otherwise(F.array_except("starts", "first")))
                .filter(F.size("starts") > 0).select("id", "digest", "starts"))
    left = _remover(spark, window)("text", "starts")
    return (given.select("id", "digest", "text").join(repeated, ["id", "digest"], "left")
            .select(F.col("id").alias(key), left.alias("left")).select(key, "left.*"))
