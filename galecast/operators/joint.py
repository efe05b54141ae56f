"""One forecaster for several measures of an item: vector autoregression.

Every measure is forecast from the recent values of all of them, so that wind can announce
power. Measures are standardised by each item's own mean and deviation. The executors sum
the products of all windows into one Gram matrix for each forecast measure; the driver
solves for each step's weights on the lags of all measures.

Weights give the change from the last value. A model with zero weights repeats this value;
it is among the candidates that each measure chooses from by its error on the holdout.

A table of measures has the columns ``item_id, timestamp`` and one for each measure, on a
regular grid with null for missing values.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.operators import series as S
from galecast.operators.training import chunk_windows, summed_places
from galecast.session import cut_lineage, ship_package
from galecast.sources.tables import MODELS

# Shrinkage of the weights, relative to the mean diagonal of the Gram matrix.
SHRINKAGE = (1e-6, 1e-4, 1e-3, 1e-2, 1e-1, 1.0)


def regular_measures(readings: DataFrame, measures: list[str], step_seconds: int = S.TEN_MINUTES) -> DataFrame:
    """Mean of every measure per item and bucket, with null rows for buckets without a reading."""
    buckets = (readings.withColumn("timestamp", S.bucket_start("timestamp", step_seconds))
               .groupBy("item_id", "timestamp").agg(*[F.avg(m).alias(m) for m in measures]))
    return S.insert_missing(buckets, step_seconds)


def standardised(grid: DataFrame, measures: list[str]) -> DataFrame:
    """Fill every measure, forward and at the start backward, and standardise it per item.

    Adds ``centre`` and ``spread`` (one number for each measure); the spread of a constant
    measure is 1. A measure without any value stays null.
    """
    whole = Window.partitionBy("item_id")
    for m in measures:
        grid = S.fill_forward(grid, m)
    centre = [F.avg(m).over(whole) for m in measures]
    deviation = [F.stddev_pop(m).over(whole) for m in measures]
    grid = grid.withColumn("centre", F.array(*centre)).withColumn(
        "spread", F.array(*[F.when(d > 0, d).otherwise(1.0) for d in deviation]))
    return grid.withColumns({m: (F.col(m) - F.col("centre")[i]) / F.col("spread")[i] for i, m in enumerate(measures)})


def contexts(scaled: DataFrame, measures: list[str], lags: int) -> DataFrame:
    """Per item: ``last_timestamp``, ``centre``, ``spread`` and the last ``lags`` rows of measures."""
    recent = Window.partitionBy("item_id").orderBy(F.col("timestamp").desc())
    rows = scaled.withColumn("__rn", F.row_number().over(recent)).where(F.col("__rn") <= lags)
    return rows.groupBy("item_id").agg(
        F.max("timestamp").alias("last_timestamp"), F.first("centre").alias("centre"), F.first("spread").alias("spread"),
        F.sort_array(F.collect_list(F.struct("timestamp", F.array(*measures).alias("v")))).alias("__rows")
    ).select("item_id", "last_timestamp", "centre", "spread", F.transform("__rows", lambda r: r["v"]).alias("values"))


def _features(values: np.ndarray) -> np.ndarray:
    """Windows x (measures * lags + 1): a measure without values counts as average."""
    flat = np.nan_to_num(values.reshape(len(values), -1))
    return np.hstack([flat, np.ones((len(flat), 1))])


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.array(v, dtype=np.float64) for v in column.to_pylist()]


def _context_features(values: list[np.ndarray], lags: int) -> np.ndarray:
    """As ``_features``; contexts shorter than ``lags`` start with their first row repeated."""
    full = [np.vstack([np.repeat(v[:1], lags - len(v), axis=0), v]).T for v in values]
    return _features(np.stack(full))


def _products(size: int, lags: int, horizon: int, chunk: int):
    """For each forecast measure: Gram matrix, products with the future changes, and windows."""
    p = size * lags + 1
    columns = ["values", *(f"m{i}" for i in range(1, size))]

    def run(batches):
        total = np.zeros((size, p + horizon + 1, p))
        for batch in batches:
            for windows in chunk_windows(batch, columns, lags, horizon, chunk):
                x = _features(np.stack([w[:, :lags] for w in windows], axis=1))
                gram = x.T @ x
                for i, w in enumerate(windows):
                    if not np.isnan(w[0, 0]):           # filled: all values of an item or none
                        change = w[:, lags:] - w[:, lags - 1:lags]
                        total[i] += np.vstack([gram, change.T @ x, np.full((1, p), len(x))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    return run


def _errors(candidates: np.ndarray, lags: int):
    """Squared errors of all candidates (candidate, measure, features, step) on the holdout."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            values, actual = _numbers(batch.column("values")), batch.column("actual").to_pylist()
            x = _context_features(values, lags)
            spread = np.stack(_numbers(batch.column("spread")))
            last = np.stack([v[-1] for v in values]) * spread + np.stack(_numbers(batch.column("centre")))
            # Items x measures x steps; steps that the item lacks stay unknown.
            true = np.full((len(values), last.shape[1], candidates.shape[-1]), np.nan)
            for i, rows in enumerate(actual):
                for row in rows:
                    true[i, :, row["step"] - 1] = np.array(row["v"], dtype=np.float64)
            for c, weights in enumerate(candidates):
                off = last[:, :, None] + spread[:, :, None] * np.einsum("np,mph->nmh", x, weights) - true
                known = ~np.isnan(off)
                for m in range(last.shape[1]):
                    yield pa.RecordBatch.from_pydict({
                        "candidate": [c], "measure": [m], "n": [int(known[:, m].sum())],
                        "squares": [float((off[:, m][known[:, m]] ** 2).sum())]})

    return run


def fit_jointly(grid: DataFrame, measures: list[str], model_id: str, lags: int = 24, horizon: int = 24,
                step_seconds: int = S.TEN_MINUTES, chunk: int = S.CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Fit one model on all items; returns its rows and the holdout error of each measure.

    The last ``horizon`` rows of each item are held out before anything is filled. The report
    has ``measure, n, rmse, rmse_last_value`` over the held-out values; both errors are null
    without any. In the model's rows ``weights`` holds, for each forecast measure in turn, the weights
    of all lags of the first measure, oldest first, then those of the second and so on, and a constant.
    """
    spark, size = grid.sparkSession, len(measures)
    ship_package(spark)
    newest = Window.partitionBy("item_id").orderBy(F.col("timestamp").desc())
    grid = cut_lineage(grid.withColumn("__back", F.row_number().over(newest)))
    train = cut_lineage(standardised(grid.where(F.col("__back") > horizon).drop("__back"), measures))

    # The first measure takes the place of the target, the others travel with it.
    named = train.select("item_id", "timestamp", F.col(measures[0]).alias("target"),
                         *[F.col(m).alias(f"m{i}") for i, m in enumerate(measures) if i])
    chunks = S.series_chunks(named, lags, horizon, chunk, extra=[f"m{i}" for i in range(1, size)])
    p = size * lags + 1
    parts = chunks.mapInArrow(_products(size, lags, horizon, chunk), "place long, value double")
    total = summed_places(parts, size * (p + horizon + 1) * p).reshape(size, p + horizon + 1, p)

    candidates = [np.zeros((size, p, horizon))]
    for share in SHRINKAGE if total.any() else ():
        weights = np.zeros((size, p, horizon))
        for i, sums in enumerate(total):
            gram = sums[:p]
            if sums[-1, 0]:
                weights[i] = np.linalg.solve(gram + share * np.trace(gram) / p * np.eye(p), sums[p:-1].T)
        candidates.append(weights)
    stacked = np.stack(candidates)

    actual = grid.where(F.col("__back") <= horizon).groupBy("item_id").agg(
        F.collect_list(F.struct((horizon + 1 - F.col("__back")).alias("step"), F.array(*measures).alias("v"))).alias("actual"))
    held_out = contexts(train, measures, lags).join(actual, "item_id")
    scored = held_out.mapInArrow(_errors(stacked, lags), "candidate long, measure long, n long, squares double")
    scores = {(r["candidate"], r["measure"]): (r["n"], r["squares"]) for r in
              scored.groupBy("candidate", "measure").agg(F.sum("n").alias("n"), F.sum("squares").alias("squares")).collect()}

    best = [min(range(len(stacked)), key=lambda c, m=m: scores.get((c, m), (0, 0.0))[1]) for m in range(size)]
    report = []
    for m, name in enumerate(measures):
        n = scores.get((0, m), (0, 0.0))[0]
        rmse = [(scores[c, m][1] / n) ** 0.5 if n else None for c in (best[m], 0)]
        report.append((name, n, *rmse))
    chosen = np.stack([stacked[c, m] for m, c in enumerate(best)])
    config = json.dumps({
        "kind": "joint", "measures": measures, "lags": lags, "prediction_length": horizon, "step_seconds": step_seconds,
        "shrinkage": [None if c == 0 else SHRINKAGE[c - 1] for c in best], "examples": [int(t[-1, 0]) for t in total],
        "holdout_rmse": {row[0]: row[2] for row in report}})
    rows = [(model_id, 0, h + 1, chosen[:, :, h].ravel().tolist(), 0.0, [], [], config) for h in range(horizon)]
    return (spark.createDataFrame(rows, MODELS),
            spark.createDataFrame(report, "measure string, n long, rmse double, rmse_last_value double"))


def forecast_jointly(context: DataFrame, model_rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per context, measure and step: ``measure, step, timestamp, mean``.

    ``context`` comes from ``contexts`` with the model's measures and lags. The mean is null for
    a measure without a value.
    """
    keys = keys or ["item_id"]
    ship_package(context.sparkSession)
    rows = sorted(model_rows.collect(), key=lambda r: r["step"])      # one model version: a row for each step
    config = json.loads(rows[0]["config"])
    measures, lags = config["measures"], config["lags"]
    weights = np.stack([np.array(r["weights"]).reshape(len(measures), -1) for r in rows], axis=-1)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                values = _numbers(batch.column("values"))
                spread = np.stack(_numbers(batch.column("spread")))
                last = np.stack([v[-1] for v in values]) * spread + np.stack(_numbers(batch.column("centre")))
                change = np.einsum("np,mph->nmh", _context_features(values, lags), weights)
                mean = last[:, :, None] + spread[:, :, None] * change
                lists = [[None if np.isnan(steps[0]) else steps.tolist() for steps in item] for item in mean]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in [*keys, "last_timestamp"]), pa.array(lists, pa.list_(pa.list_(pa.float64())))],
                    [*keys, "last_timestamp", "means"])

    kinds = ", ".join(f"{k} {context.schema[k].dataType.simpleString()}" for k in [*keys, "last_timestamp"])
    found = context.mapInArrow(run, f"{kinds}, means array<array<double>>")
    steps = F.sequence(F.lit(1), F.lit(len(rows)))
    return (found.select(*keys, "last_timestamp", F.posexplode("means").alias("m", "mean"))
            .select(*keys, "last_timestamp", F.element_at(F.array(*map(F.lit, measures)), F.col("m") + 1).alias("measure"),
                    "mean", F.explode(steps).alias("step"))
            .select(*keys, "measure", "step", F.timestamp_add(
                "SECOND", F.col("step") * config["step_seconds"], F.col("last_timestamp")).alias("timestamp"),
                F.get("mean", F.col("step") - 1).alias("mean")))
