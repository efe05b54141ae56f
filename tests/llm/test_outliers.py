"""Counts of texts against plain code; outliers against estimates of planted groups."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from galecast.llm import jobs, outliers, texts


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    given = {r["doc_id"]: r["text"] for r in texts.read_texts(spark, folder).collect()}
    found = jobs.rule_quality(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(given)
    for r in found:
        n, *others, repeated = counts(given[r["doc_id"]])
        assert tuple(r)[1:6] == (n, *others, repeated)
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n)
        assert not (r["kept"] and r["base_failed"])
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    good, bad = ([r["kept"] for r in found if not r["base_failed"] and labels.get(r["doc_id"]) == q] for q in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.2


def test_odd_texts(spark):
    # Made-up texts: white space, repeats that overlap or cross from one text to the next.
    rows = ["", None, " \n ", "a b c d e f g h", "a b c d e f g h", "x " * 20, "a\nb\na\n\n \na ", "é# 中|\x0bü",
            "a b c d e f g h i a b c d e f g h", "w " * 7, "one " * 50000 + "two"]
    df = spark.createDataFrame(list(enumerate(rows)), "k long, text string").coalesce(1)
    for r in df.select("text", outliers.statistics(spark)("text").alias("s")).collect():
        assert tuple(r["s"])[:5] == counts(r["text"])
        assert (r["s"]["looks"] is None) == (r["s"]["n_words"] == 0)


def test_planted_outliers(spark):
    """Up to a fifth of a group's rows are far away; they must not widen its estimate."""
    rng = np.random.default_rng(2)
    shape = np.array([[0.3, 0.0, 0.0], [0.25, 0.1, 0.0], [0.0, 0.1, 0.2]])
    rows = []
    for group, size in (("big", 3000), ("small", 150), (None, 40)):
        centre = rng.normal(size=3) * 3
        far = rng.random(size) < 0.2
        points = centre + rng.normal(size=(size, 3)) @ shape.T + np.outer(far, [0.0, 4.0, 0.0])
        rows += [(group, [float(v) for v in p], 10 ** 6, bool(f), "x") for p, f in zip(points, far)]
    rows += [("single", [9.0, 9.0, 9.0], 10 ** 6, False, "x"), ("single", None, 0, None, "x")]
    df = spark.createDataFrame(rows, "source string, looks array<double>, n_words long, far boolean, part string")
    found = outliers.mark_outliers(df.repartition(5), ["source"])
    assert found.columns == [*df.columns, "distance", "outlier"] and found.count() == len(rows)
    wrong = found.filter("looks is not null and outlier != far").count()
    assert wrong == 0
    assert [r["outlier"] for r in found.filter("looks is null").collect()] == [None]
    typical = found.filter("source = 'big' and not far").agg(F.median("distance")).first()[0]
    assert 1.5 < typical < 3          # the median of a chi-square distribution with 3 degrees is 2.37


def test_no_rows(spark):
    df = spark.createDataFrame([], "source string, looks array<double>, n_words long")
    assert outliers.mark_outliers(df, ["source"]).collect() == []
