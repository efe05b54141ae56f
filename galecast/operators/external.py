"""Distributed inference with a pretrained forecaster the user supplies.

The model is produced by a *loader*: a picklable callable returning an
object with ``predict(context, prediction_length, levels)`` where ``context``
is a float32 array ``[batch, length]`` left-padded with NaN, returning
``(quantiles [batch, H, Q], mean [batch, H])``. Scoring runs in
``mapInPandas``: each Python worker calls the loader once (the model is
cached per process and reused across tasks) and feeds it fixed-size padded
batches, so model loading never happens per row or per request.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOADED: dict[str, object] = {}

OUTPUT = ("item_id string, last_timestamp timestamp_ntz, step int, level double, "
          "value double, mean double")


def _model(key: str, loader: Callable[[], object]):
    model = _LOADED.get(key)
    if model is None:
        model = loader()
        _LOADED[key] = model
    return model


def padded(values: list, length: int) -> np.ndarray:
    """A context array as float32, left-padded with NaN to ``length``."""
    arr = np.asarray([np.nan if v is None else v for v in values[-length:]], dtype=np.float32)
    out = np.full(length, np.nan, dtype=np.float32)
    if len(arr):
        out[length - len(arr):] = arr
    return out


def predict_with_loader(context: DataFrame, loader: Callable[[], object], model_key: str,
                        prediction_length: int, levels: list[float],
                        context_length: int = 512, batch_size: int = 64) -> DataFrame:
    """Forecast each context row (``item_id, last_timestamp, values``)."""
    from galecast.session import ship_package
    ship_package(context.sparkSession)
    q_levels = [float(q) for q in levels]

    def run(batches):
        model = _model(model_key, loader)
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                x = np.stack([padded(list(v), context_length) for v in chunk["values"]])
                quantiles, mean = model.predict(x, prediction_length, q_levels)
                b, h, q = quantiles.shape
                yield pd.DataFrame({
                    "item_id": np.repeat(chunk["item_id"].to_numpy(), h * q),
                    "last_timestamp": np.repeat(chunk["last_timestamp"].to_numpy(), h * q),
                    "step": np.tile(np.repeat(np.arange(1, h + 1, dtype=np.int32), q), b),
                    "level": np.tile(np.asarray(q_levels), b * h),
                    "value": quantiles.reshape(-1).astype(np.float64),
                    "mean": np.repeat(mean.reshape(-1).astype(np.float64), q)})

    return context.select("item_id", "last_timestamp", "values").mapInPandas(run, OUTPUT)


class OnnxLoader:
    """Loads an ONNX forecaster with inputs ``context`` [B, T] (float32) and
    ``prediction_length``, and outputs ``quantiles`` [B, H, Q], ``mean`` [B, H].

    The file must be readable from every executor (shared storage)."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self):
        import onnxruntime as ort
        session = ort.InferenceSession(self.path, providers=["CPUExecutionProvider"])
        return _OnnxModel(session)


class _OnnxModel:
    def __init__(self, session):
        self.session = session

    def predict(self, context, prediction_length, levels):
        out = self.session.run(["quantiles", "mean"], {
            "context": context, "prediction_length": np.asarray([prediction_length], np.int64)})
        return out[0], out[1]


class LinearNetLoader:
    """A one-layer network from stored linear-model rows (weights per step,
    intercept, offsets per level) on mean-scaled input: a small pretrained
    model that needs no files on the workers."""

    def __init__(self, steps: list[dict]):
        self.steps = sorted(steps, key=lambda r: r["step"])

    def __call__(self):
        w = np.asarray([r["weights"] for r in self.steps], dtype=np.float64)      # H x L
        b = np.asarray([r["intercept"] for r in self.steps], dtype=np.float64)    # H
        off = np.asarray([r["offsets"] for r in self.steps], dtype=np.float64)    # H x Q
        return _LinearNet(w, b, off)


class _LinearNet:
    def __init__(self, w, b, off):
        self.w, self.b, self.off = w, b, off

    def predict(self, context, prediction_length, levels):
        lags = self.w.shape[1]
        x = pd.DataFrame(context[:, -lags:].astype(np.float64).T).ffill().bfill().T.to_numpy()
        s = np.nanmean(np.abs(x), axis=1, keepdims=True)
        s = np.where(np.isfinite(s) & (s != 0), s, 1.0)
        core = (x / s) @ self.w[:prediction_length].T + self.b[:prediction_length]
        mean = s * core
        quantiles = s[:, :, None] * (core[:, :, None] + self.off[None, :prediction_length, :])
        return quantiles, mean


def with_timestamps(forecast: DataFrame, step_seconds: int) -> DataFrame:
    return forecast.select("item_id", "step", F.timestamp_add(
        "SECOND", F.col("step") * step_seconds, F.col("last_timestamp")).alias("timestamp"),
        "level", "value", "mean")
