"""Directly fitted quantiles against those that a mean forecast and offsets give."""

import datetime as dt
import json

import numpy as np
import pytest

from galecast.operators.quantile_training import fit_quantiles, quantile_loss
from galecast.operators.training import fit_forecaster

LEVELS, LAGS, HORIZON = [0.1, 0.5, 0.9], 4, 3


def series():
    """Made-up turbines whose noise grows with the size of the last change."""
    rng = np.random.default_rng(8)
    out = {}
    for name, n in [(f"T{i}", 250 + 40 * i) for i in range(12)]:
        y = [100.0, 101.0]
        for _ in range(n):
            y.append(100 + 0.6 * (y[-1] - 100) + (1 + 0.9 * abs(y[-1] - y[-2])) * rng.normal())
        out[name] = np.clip(y, 20, 400)
    return out


@pytest.fixture(scope="module")
def fitted(spark):
    start = dt.datetime(2025, 3, 1)
    rows = [(name, start + dt.timedelta(minutes=10 * t), float(v)) for name, y in series().items() for t, v in enumerate(y)]
    regular = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double").repartition(4)
    shifted = fit_forecaster(regular, "mean", LAGS, HORIZON, levels=LEVELS)
    model, report = fit_quantiles(regular, "quantiles", LEVELS, LAGS, HORIZON, chunk=300)
    return regular, shifted, model, report.collect()


def windows():
    """Scaled past with a constant, and scaled future, of all training windows."""
    width = LAGS + HORIZON
    cut = np.vstack([np.lib.stride_tricks.sliding_window_view(y[:-HORIZON], width) for y in series().values()])
    scale = np.abs(cut[:, :LAGS]).mean(axis=1, keepdims=True)
    return np.hstack([cut[:, :LAGS] / scale, np.ones_like(scale)]), cut[:, LAGS:] / scale


def weights_of(model):
    rows = sorted(model.collect(), key=lambda r: (r["step"], r["levels"][0]))
    assert [(r["step"], r["levels"]) for r in rows] == [(h, [q]) for h in (1, 2, 3) for q in LEVELS]
    return np.array([[*r["weights"], r["intercept"]] for r in rows]).reshape(HORIZON, len(LEVELS), -1)


def test_lower_training_loss_and_right_shares(fitted):
    _, shifted, model, _ = fitted
    x, y = windows()
    own = np.einsum("np,hqp->nhq", x, weights_of(model))
    offsets = np.array([r["offsets"] for r in sorted(shifted.model.collect(), key=lambda r: r["step"])])
    other = (x @ shifted.weights)[:, :, None] + offsets
    losses = [quantile_loss(y[:, :, None] - f, np.array(LEVELS)).sum() for f in (own, other)]
    assert losses[0] < losses[1]
    config = json.loads(model.first()["config"])
    assert config["examples"] == len(x) and config["training_loss"] == sorted(config["training_loss"], reverse=True)
    # A fitted quantile with a constant has its share of the values below it.
    assert (y[:, :, None] < own).mean(axis=0) == pytest.approx(np.tile(LEVELS, (HORIZON, 1)), abs=0.03)


def test_holdout_report(fitted):
    _, _, model, report = fitted
    weights, losses, last = weights_of(model), [], []
    for y in series().values():
        past, future = y[-HORIZON - LAGS:-HORIZON], y[-HORIZON:]
        scale = np.abs(past).mean()
        found = np.sort(weights @ [*(past / scale), 1.0], axis=1) * scale
        losses.append(quantile_loss(future[:, None] - found, np.array(LEVELS)))
        last.append(quantile_loss(future[:, None] - past[-1], np.array(LEVELS)))
    assert [r["n"] for r in report] == [12 * HORIZON] * len(LEVELS)
    assert [r["loss"] for r in report] == pytest.approx(np.vstack(losses).mean(axis=0))
    assert [r["loss_last_value"] for r in report] == pytest.approx(np.vstack(last).mean(axis=0))


def test_too_short_for_any_window(fitted):
    few = fitted[0].orderBy("item_id", "timestamp").limit(5)
    model, report = fit_quantiles(few, "short", LEVELS, LAGS, HORIZON)
    assert (weights_of(model) == [0, 0, 0, 1, 0]).all()
    assert [r["n"] for r in report.collect()] == [3, 3, 3]
