"""Smoothed gaps against the solution of the whole linear system."""

import datetime as dt

import numpy as np
import pytest

from galecast.operators.smoothing import fill_smoothed

START = dt.datetime(2025, 3, 1)


def solved(y, stiffness=3.0):
    """x with the least sum of squares, from the dense normal equations."""
    known = ~np.isnan(y)
    steps = np.diff(np.eye(len(y)), axis=0)
    return np.linalg.solve(np.diag(known.astype(float)) + stiffness * steps.T @ steps, np.where(known, y, 0.0))


def made_up_series():
    rng = np.random.default_rng(3)
    out = {"single": np.array([5.0]), "constant end": np.array([np.nan, 2.0, np.nan, np.nan])}
    for name, n in (("long", 300), ("short", 41)):
        y = np.cumsum(rng.normal(size=n)) + 100
        for at in rng.integers(0, n, n // 8):
            y[at:at + rng.integers(1, 30)] = np.nan
        out[name] = y
    return out


@pytest.mark.parametrize("chunk", [1, 7, 40, 4096])
def test_chunks_give_the_exact_solution(spark, chunk):
    data = made_up_series() | {"empty": np.full(9, np.nan)}
    rows = [(name, START + dt.timedelta(minutes=10 * t), None if np.isnan(v) else float(v)) for name, y in data.items() for t, v in enumerate(y)]
    df = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double").repartition(4)
    found = fill_smoothed(df, chunk=chunk).toPandas().sort_values(["item_id", "timestamp"])
    assert len(found) == len(rows)
    for name, own in found.groupby("item_id"):
        y = data[name]
        want = y if name == "empty" else np.where(np.isnan(y), solved(y), y)
        assert own["target"].to_numpy(float) == pytest.approx(want, rel=1e-9, nan_ok=True)
        assert own["filled"].tolist() == (np.isnan(y) & ~np.isnan(want)).tolist()


def test_better_than_carrying_values_forward(spark):
    """On hidden values of a made-up random walk."""
    y = np.cumsum(np.random.default_rng(5).normal(size=3000))
    hidden = (np.arange(len(y)) // 40) % 4 == 1
    rows = [("A", START + dt.timedelta(minutes=10 * t), None if h else float(v)) for t, (v, h) in enumerate(zip(y, hidden))]
    df = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")
    found = fill_smoothed(df).toPandas().sort_values("timestamp")["target"].to_numpy()
    carried = np.array([y[t - t % 160 + 39] for t in range(len(y))])
    assert np.mean((found - y)[hidden] ** 2) < 0.7 * np.mean((carried - y)[hidden] ** 2)
