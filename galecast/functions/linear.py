"""Scoring with a stored linear forecaster, as array expressions.

A model is one row per forecast step h with ``weights`` (one per lag,
oldest first), ``intercept``, ``levels`` and ``offsets`` (scaled residual
quantile per level). For a context x (the last L values, left-padded with
the first value when shorter), s = mean |x| (1 when 0) and z = x / s:

    mean[h]     = s * (weights_h . z + intercept_h)
    value[h, j] = s * (weights_h . z + intercept_h + offsets_h[j])

``linear_forecast`` takes the model from columns of the row. ``add_forecasts`` applies one
model to many lists of series: whole batches at a time, in Arrow, with the same sums in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galecast.functions.forecaster import let
from galecast.session import ship_package


def pack_model(model_rows: DataFrame) -> DataFrame:
    """One row holding a whole model version: step-ordered ``steps`` structs,
    ``levels`` and ``lags``. A model has at most a few dozen steps, so the
    packed row is small and bounded."""
    packed = model_rows.groupBy("model_id", "version").agg(
        F.sort_array(F.collect_list(F.struct("step", "weights", "intercept", "offsets")))
        .alias("steps"),
        F.first("levels").alias("levels"))
    return packed.withColumn("lags", F.size(F.element_at("steps", 1)["weights"]))


def fit_context(values: Column, lags: Column | int) -> Column:
    """Last ``lags`` values, left-padded with the first value when shorter."""
    n = F.size(values)
    lag = F.lit(lags) if isinstance(lags, int) else lags
    last = F.slice(values, F.greatest(F.lit(1), n - lag + 1), lag)
    pad = F.array_repeat(F.element_at(values, 1), F.greatest(F.lit(0), lag - n))
    return F.concat(pad, last)


def mean_abs(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + F.abs(x))
    m = total / F.size(values)
    return F.when(m.isNull() | (m == 0), F.lit(1.0)).otherwise(m)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def linear_forecast(values: Column, steps: Column, lags: Column, horizon: Column | None = None) -> Column:
    """``struct(mean array<double>, quantiles array<array<double>>)`` for the
    first ``horizon`` stored steps (all stored steps when None)."""
    use = steps if horizon is None else F.slice(steps, 1, horizon)

    def with_x(x):
        def with_s(s):
            def with_z(z):
                def at(st):
                    core = dot(st["weights"], z) + st["intercept"]
                    return F.struct((s * core).alias("mean"),
                                    F.transform(st["offsets"], lambda o: s * (core + o)).alias("q"))
                per = F.transform(use, at)
                return F.struct(F.transform(per, lambda e: e["mean"]).alias("mean"),
                                F.transform(per, lambda e: e["q"]).alias("quantiles"))
            return let(F.transform(x, lambda v: v / s), with_z)
        return let(mean_abs(x), with_s)

    return let(fit_context(values, lags), with_x)


def forecast_lists(model: Row, series: pa.ListArray, horizon: pa.Array) -> pa.ListArray:
    """Forecast each list of series for its own horizon. A series has no null or nothing but nulls."""
    weights, offsets = (np.array([s[c] for s in model["steps"]], dtype=np.float64) for c in ("weights", "offsets"))
    intercept = np.array([s["intercept"] for s in model["steps"]], dtype=np.float64)
    each = series.flatten()
    ends = np.append(0, np.cumsum(each.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    values = each.flatten().to_numpy(zero_copy_only=False)
    # The last values of each series; the first one stands in for those before it.
    back = np.arange(-model["lags"], 0)
    x = values[np.maximum(ends[1:, None] + back, ends[:-1, None])]
    total, core = np.zeros(len(x)), np.zeros((len(x), len(weights)))
    for lag in x.T:
        total += np.abs(lag)
    scale = total / model["lags"]
    scale[scale == 0] = 1.0
    for lag, w in zip((x / scale[:, None]).T, weights.T):
        core += lag[:, None] * w
    core += intercept
    lengths = series.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    steps = np.minimum(np.repeat(horizon.fill_null(0).to_numpy(zero_copy_only=False), lengths), len(weights))
    row, step = np.nonzero(np.arange(len(weights)) < steps[:, None])
    core, scale, unknown = core[row, step], scale[row], np.isnan(total)[row]
    quantiles = scale[:, None] * (core[:, None] + offsets[step])

    def lists(sizes: np.ndarray, items: pa.Array, mask: pa.Array | None = None) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), items, mask=mask)

    levels = offsets.shape[1]
    per_step = lists(np.full(len(row), levels), pa.array(quantiles.ravel(), mask=np.repeat(unknown, levels)))
    forecasts = pa.StructArray.from_arrays(
        [lists(steps, pa.array(scale * core, mask=unknown)), lists(steps, per_step)], ["mean", "quantiles"])
    return lists(lengths, forecasts, series.is_null())


def add_forecasts(requests: DataFrame, models: dict[str, Row]) -> DataFrame:
    """Forecast the arrays of series in ``series`` for ``prediction_length`` steps with each model.

    Adds a column of ``array<struct(mean, quantiles)>``, as ``linear_forecast`` gives them, under the
    name of each model, a row of ``pack_model``.
    """
    ship_package(requests.sparkSession)

    def run(batches):
        for batch in batches:
            series, horizon = batch.column("series"), batch.column("prediction_length")
            for name, model in models.items():
                batch = batch.append_column(name, forecast_lists(model, series, horizon))
            yield batch

    steps = T.ArrayType(T.DoubleType())
    forecasts = T.ArrayType(T.StructType([T.StructField("mean", steps), T.StructField("quantiles", T.ArrayType(steps))]))
    return requests.mapInArrow(run, T.StructType(requests.schema.fields + [T.StructField(name, forecasts) for name in models]))
