"""Whitened vectors against numpy on the whole matrix."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from galecast.llm import jobs, whitening


def expected(x, fit, components):
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return ((n * x - total) ** 2).sum(axis=1), np.abs((x - total / n) @ axes[:, :components] / np.sqrt(values[:components])), \
        values[:components] / values.sum()


def check(rows, x, fit, components):
    deviation, whitened, explained = expected(x, fit, components)
    assert [r["deviation"] for r in rows] == deviation.tolist()
    assert np.abs(np.array([r["whitened"] for r in rows])) == pytest.approx(whitened, abs=1e-8)
    assert rows[0]["explained"] == pytest.approx(explained.tolist(), rel=1e-9)
    assert {r["n"] for r in rows} == {len(fit)} and rows[0]["identity_error"] < 1e-8


def test_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    given = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").toPandas()
    x = np.floor(np.array(given["embedding"].tolist(), float) * 1024).astype(int) + 100000
    found = jobs.whitened_embeddings(spark, folder)
    rows = found.groupBy("vec_id").agg(
        F.first("n").alias("n"), F.first("deviation").alias("deviation"), F.first("identity_error").alias("identity_error"),
        F.array_sort(F.collect_list(F.struct("component", "whitened", "explained"))).alias("axes")).orderBy("vec_id")
    rows = rows.withColumn("whitened", F.col("axes.whitened")).withColumn("explained", F.col("axes.explained")).collect()
    assert len(rows) == len(x) and [a["component"] for a in rows[0]["axes"]] == list(range(1, 9))
    check(rows, x, x, 8)


@pytest.mark.parametrize("count_copies", [True, False])
def test_many_copies(spark, monkeypatch, count_copies):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.integers(-9, 9, (60, 5)), np.repeat(rng.integers(-9, 9, (2, 5)), 70, axis=0)])
    df = spark.createDataFrame([(i, [int(v) for v in row], "x") for i, row in enumerate(x)], "vec_id long, x array<long>, n string")
    monkeypatch.setattr(whitening, "NUMBERED_BYTES", 200)
    rows = whitening.whiten(df.repartition(6), components=3, count_copies=count_copies).orderBy("vec_id").collect()
    check(rows, x, x if count_copies else np.unique(x, axis=0), 3)


def test_odd_rows(spark):
    big = float("3e38")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [0.5, -1.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, []), (7, [1.0, 2.0, 3.0]), (8, [big, -big])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    grid = df.select("vec_id", whitening.on_grid("embedding", 2, 10).alias("x"))
    assert {r["vec_id"]: r["x"] for r in grid.collect()} == {
        1: [12, 14], None: [11, 8], 2: None, 3: None, 4: None, 5: None, 6: [], 7: [12, 14, 16], 8: [2 ** 31 - 1, 1 - 2 ** 31]}
    found = whitening.whiten(grid).collect()
    assert sorted(r["vec_id"] or 0 for r in found) == [0, 1, 1, 8]
    assert all(len(r["whitened"]) == len(r["explained"]) >= 1 for r in found)
    # A distance beyond the range of a long is null: n * x alone exceeds 2 ** 32 here.
    assert {r["vec_id"]: r["deviation"] is None for r in found}[8]


def test_no_variance_and_no_rows(spark):
    df = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<long>")
    assert [(r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in whitening.whiten(df).collect()] == [(2, 0, [], None)] * 2
    assert whitening.whiten(df.limit(0)).collect() == []
