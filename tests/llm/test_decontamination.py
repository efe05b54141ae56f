"""Benchmark phrases against a search of every window in every text."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from galecast.llm import decontamination, jobs, texts


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(rows, items, size=10):
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1)) if w else ():
            phrases.setdefault(tuple(w[i:i + size]), set()).add(item)
    lengths = {len(p) for p in phrases}
    out = {}
    for key, text in rows:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if own := phrases.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        out[key] = len(w), len(hit), found
    return out


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    want = plain([tuple(r) for r in texts.read_texts(spark, folder).collect()],
                 [tuple(r) for r in texts.read_texts(spark, folder, "benchmark", "item_id").collect()])
    found = jobs.benchmark_contamination(spark, folder).collect()
    assert len(found) == len(want) and any(r["contaminated"] for r in found)
    for r in found:
        n_words, n_hit, items = want[r["doc_id"]]
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
            n_words, n_hit, len(items), digest, n_hit > 0)


# Made-up texts: repeated words, short items, items that are empty, null or the same.
ROWS = [(1, "A b-a B a b, a"), (2, None), (3, ""), (4, "x a b"), (5, "é É 9"), (6, "c d e f g h"), (7, "c d z e f g"), (8, "g")]
ITEMS = [("i", "a b a"), ("j", "é"), ("k", None), ("l", " ,"), ("m", "c d e f"), ("n", "c d e f"), (None, "b"), ("o", "g h i")]


def test_odd_texts(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("n_words", F.lit(0))
    items = spark.createDataFrame(ITEMS[:6] + ITEMS[7:], "item_id string, text string").withColumn("key", F.lit(0))
    for at_once in (200_000, 2):
        monkeypatch.setattr(decontamination, "PHRASES_AT_ONCE", at_once)
        found = decontamination.contamination(df, items, size=3).collect()
        want = plain(ROWS, ITEMS[:6] + ITEMS[7:], 3)
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"])) for r in found} == want
        assert len(found) == len(ROWS)
    assert decontamination.contamination(df.limit(0), items).count() == 0
    assert [r["n_hit"] for r in decontamination.contamination(df, items.limit(0)).collect()] == [0] * len(ROWS)


def test_words_near_their_place(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string")
    index = decontamination.build_index(df, "doc_id", "text", [b"c", b"d", b"e", b"f"])
    phrase = [[0, 1, 2, 3]]
    assert [tuple(r) for r in decontamination.find_phrases(index, phrase, 4).collect()] == [(6, 0, 0)]
    near = {r["key"] for r in decontamination.find_phrases(index, phrase, 4, slack=1).collect()}
    assert near == {6, 7}
