"""Joint forecasts on made-up turbines whose wind tells the power 12 steps later."""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from galecast.operators.joint import contexts, fit_jointly, forecast_jointly, standardised
from galecast.plans.exports import forecast_measures_jointly

MEASURES = ["power", "wind", "other"]
START = dt.datetime(2025, 3, 1)


def turbine(name, n, seed, other=True):
    rng = np.random.default_rng(seed)
    wind = 8 + np.convolve(rng.normal(size=n + 40), np.ones(12) / 4, "valid")[:n + 12]
    return [(name, START + dt.timedelta(minutes=10 * i), float(100 * wind[i]), float(wind[i + 12]),
             float(rng.normal()) if other else None) for i in range(n)]


@pytest.fixture(scope="module")
def grid(spark):
    rows = turbine("A", 1500, 1) + turbine("B", 900, 2, other=False) + turbine("C", 10, 3)
    # Some readings are missing, and so is the whole beginning of one measure.
    rows = [(i, t, None if k % 97 == 5 else p, w, o if k > 30 else None) for k, (i, t, p, w, o) in enumerate(rows)]
    return spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, power double, wind double, other double").repartition(5)


@pytest.fixture(scope="module")
def fitted(grid):
    model, report = fit_jointly(grid, MEASURES, "joint", lags=16, horizon=12)
    return model, {r["measure"]: r for r in report.collect()}


def test_wind_announces_power(grid, fitted):
    _, report = fitted
    assert report["power"]["rmse"] < 0.5 * report["power"]["rmse_last_value"]
    _, alone = fit_jointly(grid, ["power"], "alone", lags=16, horizon=12)
    assert report["power"]["rmse"] < 0.5 * alone.first()["rmse"]
    assert all(r["rmse"] <= r["rmse_last_value"] for r in report.values())


def test_report_matches_the_forecasts(grid, fitted):
    """Forecasts of the held-out steps, compared with the values there, give the reported errors."""
    model, report = fitted
    ranked = grid.toPandas().sort_values(["item_id", "timestamp"])
    back = ranked.groupby("item_id").cumcount(ascending=False)
    before = grid.sparkSession.createDataFrame(ranked[back >= 12].astype(object).where(ranked.notna(), None), grid.schema)
    context = contexts(standardised(before, MEASURES), MEASURES, 16)
    found = forecast_jointly(context, model).toPandas().pivot(index=["item_id", "timestamp"], columns="measure", values="mean")
    assert len(found) == 24 and found.loc["B", "other"].isna().all() and found["power"].notna().all()
    actual = ranked.set_index(["item_id", "timestamp"]).loc[found.index]
    for m in MEASURES:
        off = (actual[m].astype(float) - found[m]).dropna()
        assert (len(off), (off ** 2).mean() ** 0.5) == (report[m]["n"], pytest.approx(report[m]["rmse"]))


def test_chunks_do_not_matter(grid, fitted):
    again, _ = fit_jointly(grid, MEASURES, "joint", lags=16, horizon=12, chunk=70)
    for a, b in zip(*(sorted(m.collect(), key=lambda r: r["step"]) for m in (fitted[0], again))):
        assert a["weights"] == pytest.approx(b["weights"], abs=1e-6)
        assert json.loads(a["config"])["examples"] == json.loads(b["config"])["examples"] == [2322, 2322, 1461]


def test_short_and_missing_series(spark, grid):
    few = grid.where("item_id = 'C'")
    model, report = fit_jointly(few, MEASURES, "joint", lags=16, horizon=12)
    assert [(r["n"], r["rmse"]) for r in report.collect()] == [(0, None)] * 3
    last = {m: few.orderBy(F.desc("timestamp")).first()[m] for m in MEASURES}
    found = forecast_jointly(contexts(standardised(few, MEASURES), MEASURES, 16), model).collect()
    assert len(found) == 36 and all(r["mean"] == pytest.approx(last[r["measure"]]) for r in found)


def test_exported_measures(spark, data_root):
    found = forecast_measures_jointly(spark, os.path.join(data_root, "sf0.01"))
    assert found.columns == ["item_id", "part", "measure", "step", "timestamp", "mean"]
    rows = found.collect()
    assert len({(r["item_id"], r["part"], r["measure"], r["step"]) for r in rows}) == len(rows) > 0
    gap = {r["timestamp"] for r in rows if r["part"] == "next" and r["step"] == 1}
    assert {r["timestamp"] + dt.timedelta(minutes=10) for r in rows if r["part"] == "holdout" and r["step"] == 24} == gap
