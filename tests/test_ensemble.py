"""The ensemble against plain computations on made-up turbines with a daily pattern."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from galecast.operators import ensemble as E
from galecast.operators import series as S
from galecast.operators.models import ModelTable
from galecast.operators.training import fit_forecaster, split_and_fill
from galecast.session import shared_folder


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(7)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i, n in enumerate((700, 450, 5)):
        noise = np.cumsum(rng.normal(size=n)) * 4
        rows += [(f"T{i}", start + dt.timedelta(minutes=10 * t), None if t % 50 == 3 else
                  float(200 + 90 * np.sin(2 * np.pi * t / 144) + noise[t])) for t in range(n)]
    rows += [("empty", start + dt.timedelta(minutes=10 * t), None) for t in range(40)]
    regular = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double").repartition(4)
    linear = fit_forecaster(regular, "linear", lags=12, horizon=24)
    model, report = E.fit_ensemble(regular, linear, "both")
    return regular, linear, model, {r[0]: r[1:] for r in report}


def test_weights_and_errors(fitted):
    _, linear, _, report = fitted
    weights = [w for name, (w, _, _) in report.items() if name != "ensemble"]
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1) and report["ensemble"][0] is None
    assert len({n for _, n, _ in report.values()}) == 1
    assert report["ensemble"][2] <= min(rmse for _, _, rmse in report.values()) + 1e-9
    assert report["linear"][2] == pytest.approx(linear.holdout_rmse)
    assert set(report) == {*E.MEMBERS, "linear", "ensemble"}


def test_reloaded_ensemble_gives_the_reported_error(spark, fitted):
    regular, _, model, report = fitted
    table = ModelTable(spark, shared_folder(spark, "models"))
    stored = table.load("both", table.save(model, "both"))
    train, holdout = split_and_fill(regular, 24)
    found = E.ensemble_forecast(S.last_values(train, E.CONTEXT), stored)
    steps = found.select("item_id", F.posexplode("mean").alias("i", "mean")).withColumn("step", F.col("i") + 1)
    off = steps.join(holdout, ["item_id", "step"]).where("actual is not null and mean is not null")
    n, rmse = off.agg(F.count("*"), F.sqrt(F.avg(F.pow(F.col("mean") - F.col("actual"), 2)))).first()
    assert (n, pytest.approx(rmse)) == report["ensemble"][1:]


def test_no_time_for_more_members(fitted):
    regular, linear, _, _ = fitted
    _, report = E.fit_ensemble(regular, linear, "few", time_left=lambda: 0)
    assert [r[0] for r in report] == ["last_value", "seasonal", "linear", "ensemble"]


def test_members(spark):
    values = [float(v) for v in np.random.default_rng(1).normal(size=300)]
    df = spark.createDataFrame([(values,), (values[:100],), ([4.0],)], "values array<double>")
    rows = df.select("values", *[E.MEMBERS[m](F.col("values"), 24).alias(m) for m in E.MEMBERS]).collect()
    for r in rows:
        y, n = r["values"], len(r["values"])
        assert r["last_value"] == [y[-1]] * 24
        assert r["last_hour"] == pytest.approx([np.mean(y[-6:])] * 24)
        assert r["last_day"] == pytest.approx([np.mean(y[-144:])] * 24)
        days = [[y[n - 1 + h - 144 * d] for d in (1, 2, 3) if n - 1 + h - 144 * d >= 0] for h in range(1, 25)]
        assert r["three_days"] == pytest.approx([np.mean(d) if d else y[-1] for d in days])


def test_greedy_weights_are_close_to_the_best():
    errors = np.random.default_rng(4).normal(size=(50, 3)) @ np.array([[1, 0.3, 0], [0, 1, 0.5], [0, 0, 2]]) + [0, 0.5, 0]
    products = errors.T @ errors
    grid = [np.array([a, b, 100 - a - b]) / 100 for a, b in itertools.product(range(101), repeat=2) if a + b <= 100]
    best = min(w @ products @ w for w in grid)
    found = E.greedy_weights(products)
    assert found @ products @ found <= best * 1.001
    assert E.greedy_weights(np.diag([1e-9, 5.0])) == pytest.approx([1, 0], abs=0.01)
