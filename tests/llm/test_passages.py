"""Repeated passages against a dictionary of all windows."""

import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from galecast.llm import jobs, passages, texts


def plain(rows, size=20):
    first, split = {}, {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in rows}
    for k in sorted(split):
        for i in range(len(split[k]) - size + 1):
            first.setdefault(tuple(split[k][i:i + size]), (k, i))
    out = {}
    for k, words in split.items():
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] != (k, i) for j in range(i, i + size)}
        out[k] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    want = plain([tuple(r) for r in texts.read_texts(spark, folder).collect()])
    found = jobs.repeated_passages(spark, folder).collect()
    assert len(found) == len(want) and sum(r["n_removed"] for r in found) > 1000
    for r in found:
        n_words, n_removed, kept = want[r["doc_id"]]
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest())


def test_odd_texts(spark, monkeypatch):
    # Made-up texts over few words, so that windows overlap and repeat within a text.
    monkeypatch.setattr(passages, "SHARD_BYTES", 3000)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(40)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "same " * 3000), (103, "é x " * 9), (104, " \t"), (105, rows[3][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(1))
    found = passages.remove_repeated_passages(df, window=6, phrase=3).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == plain(rows, 6)
    assert passages.remove_repeated_passages(df.limit(0)).count() == 0
