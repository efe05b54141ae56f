"""Boosted trees with missing values against a direct computation on made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from galecast.operators import boosting as B
from galecast.plans.classifier import fault_feature_importance

FEATURES = ["a", "b", "c"]


def made_up(n=600, seed=0):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, 3)), 1)
    x[rng.random((n, 3)) < [0.2, 0.1, 0.0]] = np.nan
    chance = 1 / (1 + np.exp(-(np.where(np.isnan(x[:, 0]), 2.0, x[:, 0]) + np.nan_to_num(x[:, 1]) * x[:, 2])))
    return x, (rng.random(n) < chance).astype(int)


def frame(spark, x, y):
    rows = [(int(label), *(None if np.isnan(v) and i % 2 else float(v) for v in row)) for i, (label, row) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, "label int, a double, b double, c double").repartition(5)


def grow(x, g, h, cuts, depth):
    """One tree by trying every split of every node on the rows themselves: each row's value."""
    def score(rows):
        return g[rows].sum() ** 2 / (h[rows].sum() + B.SHRINK)

    def values(rows, left):
        out = np.zeros(len(x))
        best = (B.LEAST_GAIN, None)
        if left:
            for f in range(x.shape[1]):
                for missing_left in (False, True):
                    for cut in cuts[f]:
                        to_left = rows & np.where(np.isnan(x[:, f]), missing_left, x[:, f] <= cut)
                        to_right = rows & ~to_left
                        if min(h[to_left].sum(), h[to_right].sum()) < B.LEAST_WEIGHT:
                            continue
                        gain = (score(to_left) + score(to_right) - score(rows)) / 2
                        if gain > best[0] + 1e-9:
                            best = gain, (to_left, to_right)
        if best[1]:
            return sum(values(side, left - 1) for side in best[1])
        out[rows] = -0.3 * g[rows].sum() / (h[rows].sum() + B.SHRINK)
        return out

    return values(np.ones(len(x), bool), depth)


def test_same_as_trying_every_split(spark):
    x, y = made_up()
    df = frame(spark, x, y)
    trees = B.fit_trees(df, FEATURES, rounds=3, depth=3)
    cuts = B.cut_points(df, FEATURES)
    margin = np.zeros(len(x))
    for _ in range(3):
        p = 1 / (1 + np.exp(-margin))
        margin += grow(x, p - y, p * (1 - p), cuts, 3)
    found = df.select(*FEATURES, B.tree_probability(trees).alias("p")).collect()
    key = {tuple(-99 if np.isnan(v) else v for v in row): 1 / (1 + np.exp(-m)) for row, m in zip(x, margin)}
    assert [r["p"] for r in found] == pytest.approx([key[tuple(-99 if v is None or np.isnan(v) else v for v in tuple(r)[:3])] for r in found])


def test_importance(spark):
    """A feature that is missing exactly where the label is 1 explains it; useless ones have no splits."""
    rng = np.random.default_rng(1)
    y = (rng.random(400) < 0.3).astype(int)
    x = np.column_stack([np.where(y == 1, np.nan, rng.normal(size=400)), np.full(400, 7.0), np.full(400, np.nan)])
    df = frame(spark, x, y)
    found = {r["feature"]: tuple(r)[1:] for r in B.feature_importance(B.fit_trees(df, FEATURES), df, FEATURES).collect()}
    assert found["a"][0] == y.sum() and found["a"][1] > 0 and found["a"][2] == pytest.approx(1)
    assert found["b"] == (0, 0, 0.0) and found["c"] == (400, 0, 0.0)


def test_one_label_or_no_rows(spark):
    x, y = made_up(30)
    for df in (frame(spark, x, np.zeros(30)), frame(spark, x, y).limit(0)):
        trees = B.fit_trees(df, FEATURES, rounds=2)
        assert trees.where("feature is not null").count() == 0
        assert [r["gain"] for r in B.feature_importance(trees, df, FEATURES).collect()] == [0.0] * 3
        assert df.where(B.tree_probability(trees) > 0.5).count() == 0


def test_fault_features(spark, data_root):
    found = fault_feature_importance(spark, os.path.join(data_root, "sf0.01"))
    assert found.columns == ["feature", "missing", "splits", "gain"] and found.count() == 6
    assert found.agg(F.sum("gain")).first()[0] == pytest.approx(1)
