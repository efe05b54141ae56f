"""SimHash groups against a comparison of all pairs."""

import itertools
import os
import random
import re

import xxhash
from pyspark.sql import functions as F

from galecast.llm import jobs, simhash, texts
from galecast.llm.components import components


def plain_fingerprint(text, size=3):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=3):
    """Smallest key reachable over close pairs, by comparing every pair."""
    group = {k: k for k in prints}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            x, y = sorted((root(a), root(b)))
            group[y] = x
    return {k: root(k) for k in prints}


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    given = {r["doc_id"]: r["text"] for r in texts.read_texts(spark, folder).collect()}
    prints = {k: plain_fingerprint(t) for k, t in given.items()}
    groups = plain_components(prints)
    found = jobs.near_duplicate_documents(spark, folder).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {
        k: (f"{prints[k]:016x}", groups[k]) for k in given}
    assert len(found) == len(given)


def test_any_few_bits_are_missed_by_some_mask():
    for level in range(3):
        masks = simhash.covering_masks(3, level)
        for bits in itertools.combinations(range(64), 3):
            assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_crowded_fingerprints_are_split_further(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", 64)
    rng = random.Random(3)
    base = rng.getrandbits(63)
    values = {base ^ sum(1 << b for b in rng.sample(range(30), rng.randrange(9))) for _ in range(500)}
    prints = dict(enumerate(sorted(values)))
    nodes = spark.createDataFrame(list(prints.items()), "node long, fingerprint long")
    groups = {r["node"]: r["component"] for r in components(simhash.close_links(nodes, 3)).collect()}
    assert {k: groups.get(k, k) for k in prints} == plain_components(prints)


def test_odd_texts(spark):
    # Made-up texts: null, empty, white space only, fewer words than a shingle.
    rows = [(5, None), (3, ""), (9, " \t\n"), (4, "One"), (8, "one"), (7, "É one"), (6, "é one"), (1, "x " * 30000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(1))
    found = {r["doc_id"]: r for r in simhash.near_duplicates(df).collect()}
    assert len(found) == len(rows)
    assert [found[k]["component"] for k in (5, 3, 9, 4, 8)] == [3, 3, 3, 4, 4]
    assert found[7]["fingerprint"] != found[6]["fingerprint"]
    for k, text in rows:
        assert found[k]["fingerprint"] % 2**64 == plain_fingerprint(text)
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (8, 7), (8, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 60)}
    assert {k: v for k, v in found.items() if k != v} == want
