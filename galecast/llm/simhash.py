"""SimHash fingerprints and the groups of texts whose fingerprints nearly agree.

The search for close fingerprints is exact. Every bit position is given a non-zero
vector of r + 1 bits, and for each non-zero vector v a mask keeps the positions whose
vector has an odd product with v. Any r positions leave some v that is orthogonal to
all their vectors, so two fingerprints that differ in at most r bits agree under that
mask and meet in its table. Where too many meet, further masks are laid over the first,
until few positions are free and so few distinct fingerprints can meet.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from galecast.llm.components import components
from galecast.llm.texts import sizes, slices, texts_of
from galecast.session import cut_lineage, ship_package

BITS = 64
HASH_SEED = 42
# Fingerprints that one task compares with each other; more are split further.
LARGEST_BUCKET = 2048
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _fingerprint(text: bytes, size: int) -> int:
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    at = np.cumsum([0] + [len(w) + 1 for w in words])
    count = max(1, len(words) - size + 1)
    ends = at[min(size, len(words)):] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], HASH_SEED) for s, e in zip(at[:count].tolist(), ends.tolist())),
                         np.uint64, count)
    ones = sum(np.unpackbits(hashes[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(0, dtype=np.int64) for i in range(0, count, 8192))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(spark: SparkSession, shingle_words: int = 3):
    """Function from a text column to its 64-bit SimHash as a signed long.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is set if
    it is set in over half the XXH64 values of the shingles, repeats included. A text of
    fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    ship_package(spark)

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(text, shingle_words) for start, stop in slices(texts)
                         for text in texts_of(texts, start, stop)], pa.int64())

    return fingerprints


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Masks of the 64 positions, one of which misses any ``radius`` of them.

    Each level deals out the vectors in another order, so masks of several levels laid
    over each other leave about half the free positions with every level.
    """
    vectors = range(1, 2 ** (radius + 1))
    order = np.random.default_rng(level).permutation(BITS).tolist()
    return [sum(1 << p for i, p in enumerate(order) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _star(nodes: np.ndarray, prints: np.ndarray, members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members of each bucket; give every one that is close to others, and the
    smallest node that a chain of close members leads to."""
    ends = np.repeat(np.cumsum(members), members)
    none = np.empty(0, np.int64)
    first, second, at = [none], [none], np.arange(len(nodes))
    for lag in range(1, int(members.max(initial=1))):
        at = at[at + lag < ends[at]]
        close = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= radius]
        first.append(close)
        second.append(close + lag)
    a, b = np.concatenate(first), np.concatenate(second)
    label, before = nodes.copy(), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
    return nodes[label != nodes], label[label != nodes]


def _close_in_buckets(radius: int):
    def run(batches):
        for batch in batches:
            members = sizes(batch.column(0)).astype(np.int64)
            fields = batch.column(0).flatten()
            nodes, prints = (fields.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            work, ends = np.cumsum(members ** 2), np.concatenate(([0], np.cumsum(members)))
            start = 0
            while start < len(members):
                done = work[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(work, done + LARGEST_BUCKET ** 2, "right")))
                own = slice(ends[start], ends[stop])
                star = _star(nodes[own], prints[own], members[start:stop], radius)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in star], ["a", "b"])
                start = stop

    return run


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join all fingerprints at ``radius`` or fewer differing bits.

    ``prints`` has one row for each distinct value: ``node`` and ``fingerprint``, both
    long. Not every close pair is a link, but a chain of links joins every close pair.
    """
    ship_package(prints.sparkSession)
    rest = prints.select("node", "fingerprint", F.lit(0).cast("long").alias("mask"))
    found, level = [], 0
    while not found or not rest.isEmpty():
        masks = F.array(*[F.lit(_signed(m)).cast("long") for m in covering_masks(radius, level)])
        keyed = (rest.select("node", "fingerprint", "mask", F.explode(masks).alias("more"))
                 .select("node", "fingerprint", F.col("mask").bitwiseOR(F.col("more")).alias("mask"))
                 .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        if level:
            keyed = keyed.distinct()
        crowded = keyed.groupBy("mask", "key").agg(F.count("*").alias("members")).filter("members > 1")
        shared = cut_lineage(keyed.join(crowded, ["mask", "key"]))
        buckets = (shared.filter(F.col("members") <= LARGEST_BUCKET).groupBy("mask", "key")
                   .agg(F.collect_list(F.struct("node", "fingerprint")).alias("bucket")).select("bucket"))
        found.append(buckets.mapInArrow(_close_in_buckets(radius), "a long, b long"))
        rest = shared.filter(F.col("members") > LARGEST_BUCKET).select("node", "fingerprint", "mask")
        level += 1
    return reduce(DataFrame.union, found)


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row for each text: ``key``, ``fingerprint`` and ``component``.

    ``component`` is the smallest key that a chain of fingerprints, each within
    ``radius`` bits of the next, leads to. Equal fingerprints are compared once, under
    their smallest key. Keys must be long and not null. Other columns are dropped.
    """
    spark = texts.sparkSession
    prints = cut_lineage(texts.select(F.col(key).alias("id"), fingerprint(spark, shingle_words)(text).alias("fingerprint")))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    groups = components(close_links(nodes, radius))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component")
