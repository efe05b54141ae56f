"""Fitting quantiles directly: own weights for each step and level.

The shared linear forecaster shifts one mean forecast by fixed offsets, so its bands are
equally wide, after scaling, for calm and for gusty turbines. Here every quantile level of
every step has weights of its own, which minimise the quantile loss over all windows.

Each round makes two passes over the windows. The first sums the gradient of every quantile's
loss; multiplied by the inverse Gram matrix, which all of them share, it gives a Newton
direction. The second measures the loss at several distances along it, and every quantile
takes its best one, or stays. The executors send sums only, so the driver's work does not
depend on the number of windows.
"""

from __future__ import annotations

import json
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from galecast.functions.linear import fit_context, mean_abs
from galecast.operators import series as S
from galecast.operators.training import (_chunk_windows, _scale, fit_forecaster, holdout_frame, naive_prior,
                                         split_and_fill, summed_places)
from galecast.session import cut_lineage, ship_package
from galecast.sources.tables import MODELS

ROUNDS = 12
# Distances tried along a Newton direction.
DISTANCES = np.array([0.1, 0.25, 0.5, 1.0, 2.0, 4.0])
# Rounds end when the total loss falls by a smaller share.
LEAST_GAIN = 1e-3


def quantile_loss(error: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """``2 * max(q * error, (q - 1) * error)`` with the levels along the last axis."""
    return 2 * np.maximum(levels * error, (levels - 1) * error)


def _summed(chunks: DataFrame, reduce, lags: int, horizon: int, chunk: int, size: int) -> np.ndarray:
    """Sum of ``reduce(x, y)`` over all windows: scaled past with a constant, scaled future."""
    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            for past, future in _chunk_windows(batch, lags, horizon, chunk):
                scale = _scale(past)
                total += reduce(np.hstack([past / scale, np.ones_like(scale)]), future / scale)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    return summed_places(chunks.mapInArrow(run, "place long, value double"), size)


def _gradient(weights: np.ndarray, levels: np.ndarray):
    """Sum over windows of x times (level - [value below the quantile]), then each quantile's loss."""
    p, horizon, q = weights.shape

    def reduce(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        error = y[:, :, None] - (x @ weights.reshape(p, -1)).reshape(-1, horizon, q)
        pull = levels - (error < 0) - 0.5 * (error == 0)
        return np.concatenate([(x.T @ pull.reshape(len(x), -1)).ravel(), quantile_loss(error, levels).sum(axis=0).ravel()])

    return reduce


def _losses(weights: np.ndarray, direction: np.ndarray, levels: np.ndarray):
    """Loss of every quantile at each of ``DISTANCES`` along its direction."""
    p, horizon, q = weights.shape

    def reduce(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        error = y[:, :, None] - (x @ weights.reshape(p, -1)).reshape(-1, horizon, q)
        change = (x @ direction.reshape(p, -1)).reshape(-1, horizon, q)
        return np.concatenate([quantile_loss(error - d * change, levels).sum(axis=0).ravel() for d in DISTANCES])

    return reduce


def holdout_loss(frame: DataFrame, weights: np.ndarray, levels: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of held-out values, and the summed loss of each level: of the model, and of
    repeating the last value. The step's quantiles are sorted, so that they never cross."""
    p, horizon, q = weights.shape
    lags = p - 1
    ship_package(frame.sparkSession)
    ready = (frame.where(F.element_at("values", -1).isNotNull())
             .select(fit_context(F.col("values"), lags).alias("x"), "actual")
             .select("x", mean_abs(F.col("x")).alias("scale"),
                     F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: F.element_at("actual", h)).alias("actual")))

    def run(batches):
        n, own, last = 0, np.zeros(q), np.zeros(q)
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column("x").to_pylist(), dtype=np.float64)
                y = np.array(batch.column("actual").to_pylist(), dtype=np.float64)
                scale = batch.column("scale").to_numpy()[:, None]
                found = (np.hstack([x / scale, np.ones_like(scale)]) @ weights.reshape(p, -1)).reshape(-1, horizon, q)
                known = ~np.isnan(y)
                n += int(known.sum())
                own += quantile_loss((y[:, :, None] - np.sort(found, axis=2) * scale[:, :, None])[known], levels).sum(axis=0)
                last += quantile_loss((y - x[:, -1:])[known][:, None], levels).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * q + 1)), pa.array(np.concatenate([[n], own, last]))],
                                         ["place", "value"])

    total = summed_places(ready.mapInArrow(run, "place long, value double"), 2 * q + 1)
    return int(total[0]), total[1:q + 1], total[q + 1:]


def fit_quantiles(regular: DataFrame, model_id: str, levels: list[float], lags: int = 144, horizon: int = 24,
                  time_limit: float = 100.0, step_seconds: int = S.TEN_MINUTES,
                  chunk: int = S.CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Fit weights for each step and level; returns the model's rows and the holdout report.

    Starts from the shared linear forecaster with its offsets and only ever lowers the training
    loss, until it settles or the time is over. Should no round beat repeating the last value on
    the holdout, the last value is the model. The model has a row for each step and level, with this one
    level in ``levels``. The report has ``level, n, loss, loss_last_value``: mean losses on the holdout.
    """
    start = time.monotonic()
    spark, q = regular.sparkSession, np.array(levels)
    regular = cut_lineage(regular)
    mean = fit_forecaster(regular, model_id, lags, horizon, levels=levels, time_limit=time_limit / 2, step_seconds=step_seconds)
    offsets = np.array([r["offsets"] for r in sorted(mean.model.collect(), key=lambda r: r["step"])])
    weights = np.repeat(mean.weights[:, :, None], len(levels), axis=2)
    weights[-1] += offsets

    train, holdout = split_and_fill(regular, horizon)
    frame = holdout_frame(train, holdout, lags).cache()
    chunks = S.series_chunks(train, lags, horizon, chunk).persist(StorageLevel.MEMORY_AND_DISK)
    p, size = lags + 1, weights[0].size

    gram = _summed(chunks, lambda x, y: (x.T @ x).ravel(), lags, horizon, chunk, p * p).reshape(p, p)
    windows = gram[-1, -1]
    inverse = np.linalg.inv(gram / max(windows, 1.0) + 1e-6 * np.eye(p))
    tried, losses = [(holdout_loss(frame, weights, q), weights)], []
    while windows and len(losses) < ROUNDS and (not losses or time.monotonic() - start < time_limit):
        sums = _summed(chunks, _gradient(weights, q), lags, horizon, chunk, (p + 1) * size)
        pull, loss = sums[:p * size].reshape(p, -1) / windows, sums[p * size:]
        if losses and losses[-1] - loss.sum() < LEAST_GAIN * losses[-1]:
            break
        losses.append(float(loss.sum()))
        # The mean loss is about the spread of the values around a quantile.
        direction = ((inverse @ pull) * (loss / windows)).reshape(weights.shape)
        found = _summed(chunks, _losses(weights, direction, q), lags, horizon, chunk, len(DISTANCES) * size)
        found = np.vstack([loss, found.reshape(len(DISTANCES), -1)])
        distance = np.append(0.0, DISTANCES)[found.argmin(axis=0)].reshape(weights.shape[1:])
        weights = weights + distance * direction
        tried.append((holdout_loss(frame, weights, q), weights))

    (n, loss, last), weights = min(tried[1:] or tried, key=lambda t: t[0][1].sum())
    if loss.sum() > last.sum() or not windows:
        weights, loss = np.repeat(naive_prior(lags, horizon)[:, :, None], len(levels), axis=2), last
    frame.unpersist()
    chunks.unpersist()
    config = json.dumps({"kind": "quantiles", "lags": lags, "prediction_length": horizon, "scaling": "mean_abs",
                         "step_seconds": step_seconds, "examples": int(windows), "training_loss": losses,
                         "holdout_loss": (loss / n).tolist() if n else None})
    rows = [(model_id, 0, h + 1, weights[:-1, h, i].tolist(), float(weights[-1, h, i]), [level], [0.0], config)
            for h in range(horizon) for i, level in enumerate(levels)]
    report = [(level, n, *((float(x[i] / n) if n else None) for x in (loss, last))) for i, level in enumerate(levels)]
    return (spark.createDataFrame(rows, MODELS),
            spark.createDataFrame(report, "level double, n long, loss double, loss_last_value double"))
