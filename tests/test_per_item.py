"""A model for each item against the shared trainer run on that item alone."""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from galecast.operators.models import ModelTable
from galecast.operators.per_item import fine_tune_items
from galecast.operators.training import fit_forecaster, prior_from_model
from galecast.session import shared_folder

LAGS, H = 6, 3


def test_items_are_fitted_by_themselves(spark):
    # Made-up series: a wave, a noisy one with gaps, and one too short for a window.
    rng = np.random.default_rng(3)
    series = {"a": 50 + 20 * np.sin(np.arange(150) / 3), "b": 30 + rng.normal(0, 5, 120).cumsum(), "c": np.arange(1.0, 8)}
    start = dt.datetime(2025, 1, 1)
    rows = [(k, start + dt.timedelta(minutes=10 * i), None if k == "b" and i % 17 == 5 else float(v))
            for k, values in series.items() for i, v in enumerate(values)]
    regular = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")
    base = spark.createDataFrame(
        [("base", 4, h, [0.0] * (LAGS - 1) + [0.9], 0.1, [0.1, 0.5, 0.9], [-0.2, 0.0, 0.2], "{}") for h in range(1, H + 1)],
        "model_id string, version int, step int, weights array<double>, intercept double, levels array<double>, "
        "offsets array<double>, config string")
    models, report = fine_tune_items(regular, base, chunk=40)

    table = ModelTable(spark, shared_folder(spark, "models"))
    assert {r["version"] for r in table.save_all(models).collect()} == {1}
    assert {r["version"] for r in table.save_all(models).collect()} == {2}
    assert table.versions("base/a") == [1, 2]

    scores = {r["item_id"]: r for r in report.collect()}
    for item in "ab":
        alone = fit_forecaster(regular.where(F.col("item_id") == item), "x", LAGS, H,
                               prior=prior_from_model(base.collect(), LAGS, H), levels=[0.1, 0.5, 0.9])
        found = table.load(f"base/{item}").orderBy("step").collect()
        assert np.allclose([r["weights"] + [r["intercept"]] for r in found], alone.weights.T)
        want = [r["offsets"] for r in alone.model.orderBy("step").collect()]
        assert np.allclose([r["offsets"] for r in found], want, atol=1e-4)
        assert np.isclose(scores[item]["rmse"], alone.scores["RMSE"]) and scores[item]["rmse"] <= scores[item]["base_rmse"]
        assert json.loads(found[0]["config"])["base_version"] == 4
    kept = table.load("base/c").orderBy("step").collect()
    assert [(r["weights"], r["intercept"], r["offsets"]) for r in kept] == [
        (r["weights"], r["intercept"], r["offsets"]) for r in base.orderBy("step").collect()]
