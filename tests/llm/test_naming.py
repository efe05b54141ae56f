"""Exact duplicates against a dictionary of the whole texts."""

import hashlib
import os

from pyspark.sql import functions as F

from galecast.llm import jobs, naming, texts


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def check(found, rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(lowered(text), []).append(key)
    assert len(found) == len(rows)
    want = sorted((k, max(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g)
    assert sorted((r[0], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r[0] == r["keep_id"] for r in found if r["kept"])


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in texts.read_texts(spark, folder).collect()]
    check(jobs.exact_duplicate_documents(spark, folder).collect(), rows)


def test_long_and_odd_texts(spark, monkeypatch):
    # Made-up texts of several blocks, some equal up to their last or first character.
    long = "".join(chr(97 + i * i % 23) for i in range(9000))
    rows = [(1, long), (2, long.upper()), (3, long + "x"), (4, "x" + long), (5, long[:4096]), (6, long[:4096] * 2),
            (7, long[:4096] * 3), (8, None), (9, ""), (10, "É"), (11, "é"), (12, "a" * 50000), (12, "a" * 50000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("other")).repartition(5)
    check(naming.exact_duplicates(df).collect(), rows)
    monkeypatch.setattr(naming, "NUMBERED_BYTES", 5000)
    check(naming.exact_duplicates(df.coalesce(1)).collect(), rows)
    assert naming.exact_duplicates(df.limit(0)).count() == 0
