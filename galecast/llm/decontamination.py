"""Benchmark phrases in a corpus, found with a positional inverted index.

The index is stored as segments. A segment covers some rows of one task and holds,
for each term, the sorted positions where it stands. The phrases go to every segment:
their rarest term gives the possible starts, and the lists of the other terms, moved by
their place in the phrase, are intersected with them from the rarest on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.llm.texts import PLAIN_WORDS, keep_table, slices, texts_of
from galecast.session import ship_package

SEGMENT_BYTES = 8 << 20
# Phrases that are searched for at a time; each task holds their term numbers in memory.
PHRASES_AT_ONCE = 200_000
# Positions left free between two texts of a segment, so that no phrase spans both.
GAP = 1000
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SEGMENT = ("keys array<{key}>, words array<long>, starts array<long>,"
           " terms array<int>, ends array<long>, positions array<int>")


def words_of(text: Column) -> Column:
    """Words in lower case (A-Z only): runs of ASCII letters, digits and other characters."""
    return F.regexp_extract_all(F.translate(text, LETTERS, LETTERS.lower()),
                                F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def phrases_of(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Distinct ``phrase`` (words) with the sorted ``items`` it comes from.

    A phrase is ``size`` consecutive words; a text of fewer words is one phrase, and one
    without words has none.
    """
    words = items.select(F.col(key).alias("item"), words_of(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    return (words.filter(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item").alias("items")))


def _index(vocabulary):
    def run(batches):
        for batch in batches:
            for start, stop in slices(batch.column(1), SEGMENT_BYTES):
                term_of = vocabulary.value.get
                found = []
                for text in texts_of(batch.column(1), start, stop):
                    words = text.translate(PLAIN_WORDS).split()
                    found.append(np.fromiter((term_of(w, -1) for w in words), np.int32, len(words)))
                counts = np.array([len(f) for f in found], np.int64)
                starts = np.cumsum(counts + GAP) - counts
                terms = np.concatenate(found)
                held = np.flatnonzero(terms >= 0)
                positions = (held + np.repeat(starts - (np.cumsum(counts) - counts), counts)[held]).astype(np.int32)
                order = np.argsort(terms[held], kind="stable")
                distinct, sizes = np.unique(terms[held], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in (
                        pa.concat_arrays([batch.column(0).slice(start, stop - start)]), pa.array(counts), pa.array(starts),
                        pa.array(distinct, pa.int32()), pa.array(np.cumsum(sizes), pa.int64()), pa.array(positions[order]))],
                    ["keys", "words", "starts", "terms", "ends", "positions"])

    return run


def build_index(texts: DataFrame, key: str, text: str, vocabulary: list[bytes]) -> DataFrame:
    """Store the positions of the given words in all texts, and the size of each text."""
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast({word: i for i, word in enumerate(vocabulary)})
    schema = SEGMENT.format(key=texts.schema[key].dataType.simpleString())
    return keep_table(texts.select(key, text).mapInArrow(_index(shared), schema), "postings")


def _near(listed: np.ndarray, wanted: np.ndarray, slack: int) -> np.ndarray:
    """Whether some position of a sorted list lies within ``slack`` of each wanted one."""
    at = np.searchsorted(listed, wanted - slack)
    return (at < len(listed)) & (listed[np.minimum(at, len(listed) - 1)] <= wanted + slack)


def _search(phrases, words: int, slack: int):
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                keys, *numbers = (batch.column(k).slice(i, 1).flatten() for k in range(6))
                _, starts, terms, ends, positions = (x.to_numpy() for x in numbers)
                counts, last = np.zeros(words + 1, np.int64), np.zeros(words + 1, np.int64)
                counts[terms], last[terms] = np.diff(ends, prepend=0), ends
                counts[words] = np.iinfo(np.int64).max  # pads phrases of fewer words
                common = counts[phrases.value]
                texts, places, which = [], [], []
                for number in np.flatnonzero(common.min(1, initial=1) > 0):
                    order = np.argsort(common[number], kind="stable")
                    possible = None
                    for offset in order[common[number][order] < counts[words]]:
                        term = phrases.value[number, offset]
                        listed = positions[last[term] - counts[term]:last[term]].astype(np.int64)
                        possible = listed - offset if possible is None else possible[_near(listed, possible + offset, slack)]
                        if not len(possible):
                            break
                    text = np.searchsorted(starts, possible, "right") - 1
                    inside = text >= 0
                    inside[inside] = possible[inside] >= starts[text[inside]]
                    texts.append(text[inside])
                    places.append((possible - starts[text])[inside])
                    which.append(np.full(inside.sum(), number))
                if texts:
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(np.concatenate(texts))), pa.array(np.concatenate(which), pa.int64()),
                         pa.array(np.concatenate(places), pa.int64())],
                        ["key", "number", "place"])

    return run


def find_phrases(index: DataFrame, phrases: list[list[int]], words: int, slack: int = 0) -> DataFrame:
    """``key, number, place``: where each phrase, given by term numbers, begins.

    With ``slack`` 0 the words stand exactly as in the phrase. Otherwise every word may
    stand up to that many places before or after the place that the rarest word implies.
    """
    spark = index.sparkSession
    widest = max(map(len, phrases), default=1)
    if max(widest, slack) * 2 >= GAP:
        raise ValueError(f"phrases and slack must be shorter than {GAP // 2} words")
    table = np.array([p + [words] * (widest - len(p)) for p in phrases], np.int64).reshape(-1, widest)
    kind = index.schema["keys"].dataType.elementType.simpleString()
    return index.mapInArrow(_search(spark.sparkContext.broadcast(table), words, slack),
                            f"key {kind}, number long, place long")


def contamination(texts: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", size: int = 10, slack: int = 0) -> DataFrame:
    """For each text, how much of it stands in the benchmark items.

    Returns ``key, n_words, n_hit`` (words inside any phrase of an item), ``items`` (those
    with a phrase in the text; an array) and ``contaminated``. Null has no words. Keys of
    texts must be unique; items may share a key. Other columns are dropped.
    """
    spark = texts.sparkSession
    ship_package(spark)
    phrases = keep_table(phrases_of(items, item_key, "text", size).withColumn("number", F.monotonically_increasing_id()), "phrases")
    terms = {r[0]: i for i, r in enumerate(phrases.select(F.explode("phrase")).distinct().collect())}
    index = build_index(texts, key, text, [word.encode() for word in terms])
    total = index.select(F.inline(F.arrays_zip("keys", "words"))).toDF(key, "n_words")

    # The driver gets the words of some phrases at a time, never the items that share them.
    blocks = -(-phrases.count() // PHRASES_AT_ONCE) or 1
    hits = None
    for block in range(blocks):
        part = phrases.filter(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block)
        rows = part.select("number", "phrase").collect()
        found = find_phrases(index, [[terms[w] for w in r["phrase"]] for r in rows], len(terms), slack)
        sizes = spark.createDataFrame([(i, r["number"], len(r["phrase"])) for i, r in enumerate(rows)],
                                      "number long, phrase long, length int")
        found = found.join(sizes, "number").select("key", "place", "length", "phrase")
        hits = found if hits is None else hits.union(found)
    hits = keep_table(hits, "phrase-hits")
    covered = (hits.select("key", F.explode(F.sequence("place", F.col("place") + F.col("length") - 1)).alias("word"))
               .distinct().groupBy("key").agg(F.count("*").alias("n_hit")))
    owners = phrases.select(F.col("number").alias("phrase"), F.explode("items").alias("item"))
    named = (hits.select("key", "phrase").distinct().join(owners, "phrase").select("key", "item").distinct()
             .groupBy("key").agg(F.collect_set("item").alias("items")))
    every = covered.join(named, "key", "left").withColumnRenamed("key", key)
    return total.join(every, key, "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(named.schema["items"].dataType)).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))
