import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.functions.linear import add_forecasts, linear_forecast, pack_model
from galecast.operators.models import ModelNotFound, ModelTable, _folder, select_model
from galecast.operators.series import mean_abs_scale, series_chunks
from galecast.operators.training import (fit_forecaster, gram_sums, naive_prior, offsets_of_models, residual_offsets, solve,
                                         split_and_fill)
from galecast.plans import models
from galecast.session import shared_folder
from galecast.sources.storage import claim

LAGS, H = 6, 3


def model_rows(spark, model_id="m", version=1, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(model_id, version, h, rng.normal(0, 0.2, LAGS).tolist(), float(rng.normal(0, 0.1)),
             [0.1, 0.5, 0.9], sorted(rng.normal(0, 0.1, 3).tolist()), json.dumps({"lags": LAGS}))
            for h in range(1, H + 1)]
    return spark.createDataFrame(rows, "model_id string, version int, step int, weights array<double>, "
                                       "intercept double, levels array<double>, offsets array<double>, "
                                       "config string")


def test_model_table_versions(spark):
    table = ModelTable(spark, shared_folder(spark, "models"))
    src = model_rows(spark)
    assert table.save(src, "copy") == 1
    assert table.save(src, "copy") == 2
    stored = table.frame()
    assert sorted({r["version"] for r in stored.collect()}) == [1, 2]
    v1 = sorted(table.load("copy", 1).collect(), key=lambda r: r["step"])
    orig = sorted(src.collect(), key=lambda r: r["step"])
    assert [r["weights"] for r in v1] == [r["weights"] for r in orig]
    assert table.load("copy").first()["version"] == 2
    with pytest.raises(ModelNotFound):
        table.load("nope")
    with pytest.raises(ModelNotFound):
        table.load("copy", 9)
    with pytest.raises(ModelNotFound):
        select_model(stored, "missing")


def test_saves_at_the_same_time(spark, data_root):
    """Ten writers: each variant is stored once, as a whole, under a version of its own."""
    source = {r["step"]: r for r in models.load_latest_model(spark, os.path.join(data_root, "sf0.001"), "base-hourly", 1).collect()}
    versions = {}
    for r in models.save_models_at_once(spark, os.path.join(data_root, "sf0.001")).collect():
        same = source[r["step"]]
        assert [r[c] for c in ("weights", "levels", "offsets", "config")] == [same[c] for c in ("weights", "levels", "offsets", "config")]
        versions.setdefault(r["version"], []).append(round(r["intercept"] - same["intercept"], 6))
    assert sorted(versions) == list(range(1, 11)) and all(len(v) == len(source) for v in versions.values())
    assert sorted(v[0] for v in versions.values()) == list(range(1, 11)) and all(len(set(v)) == 1 for v in versions.values())


def test_unfinished_save_and_odd_names(spark):
    """A version that a writer has claimed but not written yet is not loaded; names may hold any character."""
    table = ModelTable(spark, shared_folder(spark, "models"))
    name = "base/WT 1=ü%"
    assert table.save(model_rows(spark), name) == 1
    claim(spark, f"{table.root}/_claims/{_folder(name)}/version=2")
    assert table.load(name).first()["version"] == 1
    assert table.save(model_rows(spark), name) == 3
    assert {(r["model_id"], r["version"]) for r in table.frame().collect()} == {(name, 1), (name, 3)}


def test_linear_forecast_matches_numpy(spark):
    rows = model_rows(spark).collect()
    ctx = [5.0, 7.0, 6.0, 9.0]          # shorter than LAGS: left-padded with 5.0
    df = spark.createDataFrame([(ctx,)], "values array<double>").crossJoin(
        pack_model(model_rows(spark)))
    got = df.select(linear_forecast(F.col("values"), F.col("steps"), F.col("lags")).alias("f")).first()["f"]
    x = np.array([5.0, 5.0] + ctx)
    s = np.abs(x).mean()
    for r in sorted(rows, key=lambda r: r["step"]):
        core = np.dot(r["weights"], x / s) + r["intercept"]
        assert got["mean"][r["step"] - 1] == pytest.approx(s * core)
        assert got["quantiles"][r["step"] - 1] == pytest.approx([s * (core + o) for o in r["offsets"]])


def seasonal_frame(spark, items=4, n=600, period=12):
    rng = np.random.default_rng(1)
    rows = []
    base = dt.datetime(2025, 1, 1)
    for i in range(items):
        level = 100 * (i + 1)
        for t in range(n):
            v = level + 0.4 * level * np.sin(2 * np.pi * t / period) + rng.normal(0, 2)
            rows.append((f"T{i}", base + dt.timedelta(minutes=10 * t), float(v)))
    return spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")


def scaled_windows(train: DataFrame, lags: int, horizon: int) -> DataFrame:
    """Every complete window: ``past`` (L), ``future`` (H) and ``scale``.

    Windows holding a null (items that are entirely null) are skipped.
    """
    w = Window.partitionBy("item_id").orderBy("timestamp")
    win = (train.withColumn("__rn", F.row_number().over(w))
           .withColumn("__n", F.count(F.lit(1)).over(
               w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
           .withColumn("past", F.collect_list("target").over(w.rowsBetween(-(lags - 1), 0)))
           .withColumn("future", F.collect_list("target").over(w.rowsBetween(1, horizon)))
           .where((F.col("__rn") >= lags) & (F.col("__rn") + horizon <= F.col("__n"))
                  & (F.size("past") == lags) & (F.size("future") == horizon))
           .select("past", "future"))
    return win.withColumn("scale", mean_abs_scale("past"))


def test_chunked_gram_equals_row_windows(spark):
    reg = seasonal_frame(spark, items=3, n=300)
    train, _ = split_and_fill(reg, H)
    pdf = scaled_windows(train, 24, H).toPandas()
    past = np.stack(pdf.past.to_numpy())
    fut = np.stack(pdf.future.to_numpy())
    x = np.hstack([past, pdf.scale.to_numpy()[:, None]])
    for chunk in (50, 4096):
        xtx, xty, n = gram_sums(series_chunks(train, 24, H, chunk), 24, H, chunk)
        assert n == len(pdf)
        assert np.allclose(xtx, x.T @ x) and np.allclose(xty, x.T @ fut)


def test_fit_beats_naive_on_seasonal_series(spark):
    reg = seasonal_frame(spark)
    fit = fit_forecaster(reg, "fleet", lags=24, horizon=H, time_limit=100)
    naive = fit.candidates[0]["holdout_rmse"]
    assert fit.holdout_rmse < 0.5 * naive
    assert fit.examples > 0
    rows = sorted(fit.model.collect(), key=lambda r: r["step"])
    assert [r["step"] for r in rows] == [1, 2, 3]
    for r in rows:
        assert r["offsets"] == sorted(r["offsets"])
    # The stored weights are the ridge solution for the chosen strength.
    train, _ = split_and_fill(reg, H)
    xtx, xty, _ = gram_sums(series_chunks(train, 24, H), 24, H)
    lam = json.loads(rows[0]["config"])["lambda"]
    w = solve(xtx, xty, naive_prior(24, H), lam)
    assert np.allclose([r["weights"] for r in rows], w[:24].T)


def test_fine_tune_without_examples_keeps_base(spark):
    short = seasonal_frame(spark, items=2, n=20)
    base = np.random.default_rng(2).normal(0, 0.1, (25, H))
    fit = fit_forecaster(short, "base", lags=24, horizon=H, prior=base, time_limit=100)
    assert fit.examples == 0
    assert np.allclose(fit.weights, base)


def test_time_limit_leaves_a_fitted_model(spark):
    fit = fit_forecaster(seasonal_frame(spark, items=2, n=200), "x", lags=24, horizon=H, time_limit=0.0)
    assert len(fit.candidates) == 2 and fit.examples > 0
    assert not np.allclose(fit.weights, naive_prior(24, H))
    assert fit.holdout_rmse <= fit.candidates[0]["holdout_rmse"]
    for row in fit.model.collect():
        assert row["offsets"] == sorted(row["offsets"]) and any(row["offsets"])


def test_residual_offsets_are_the_percentiles(spark):
    train, _ = split_and_fill(seasonal_frame(spark, items=3, n=300), H)
    w = naive_prior(24, H)
    windows = scaled_windows(train, 24, H).toPandas()
    past, future = np.stack(windows.past.to_numpy()), np.stack(windows.future.to_numpy())
    residuals = np.sort((future - past[:, -1:]) / windows.scale.to_numpy()[:, None], axis=0)
    levels = [0.1, 0.5, 0.9]
    want = residuals[np.ceil(np.array(levels) * len(residuals)).astype(int) - 1].T
    assert np.array(residual_offsets(series_chunks(train, 24, H, 50), w, levels, 50)) == pytest.approx(want, rel=1e-4, abs=1e-7)
    assert residual_offsets(series_chunks(train.limit(0), 24, H), w, levels) == [[0.0] * 3] * H
    # Models that share the passes over the windows keep their own offsets.
    chunks, other = series_chunks(train, 24, H, 50), w * 0.5
    assert offsets_of_models(chunks, [w, other], levels, 50) == [residual_offsets(chunks, m, levels, 50) for m in (w, other)]


def test_batches_of_series_match_single_forecasts(spark):
    """Requests of several, one and no series, with a horizon below, at and above the stored steps."""
    model = pack_model(model_rows(spark))
    steps = len(model.first()["steps"])
    rows = [(0, [[5.0, 7.0, 6.0, 9.0], [0.0] * 4], 1), (1, [[float(i) for i in range(20)]], steps),
            (2, None, 3), (3, [[None, None], [1.5, -2.0]], steps + 5), (4, [], 2)]
    df = spark.createDataFrame(rows, "id int, series array<array<double>>, prediction_length int").coalesce(1)
    got = {r["id"]: r["found"] for r in add_forecasts(df, {"found": model.first()}).collect()}
    single = F.transform("series", lambda s: linear_forecast(s, F.col("steps"), F.col("lags"), F.col("prediction_length")))
    assert got == {r["id"]: r["want"] for r in df.crossJoin(model).select("id", single.alias("want")).collect()}
