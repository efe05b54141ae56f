"""A linear forecaster of its own for every item, fine-tuned from a stored one.

The candidates are those of the shared forecaster, but each item's are fitted on its own
windows and judged on its own holdout, so no item changes another's model. An item's windows
are formed chunk by chunk in one task, which holds the residuals of its regular series: their
number is bounded by the time that the item has run, not by how often it reports.
"""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galecast.functions.linear import linear_forecast, pack_model
from galecast.operators import series as S
from galecast.operators.training import (SHRINKAGE, _chunk_windows, _gram_partials, _model_steps, _scale, holdout_frame,
                                         prior_from_model, solve, split_and_fill)
from galecast.session import cut_lineage, ship_package

FITS = "item_id string, candidate int, steps array<struct<step:int,weights:array<double>,intercept:double,offsets:array<double>>>"


def _fit_item(prior: np.ndarray, levels: list[float], time_limit: float, chunk: int):
    """The prior and its fine-tuned versions, with offsets from one item's residuals."""
    lags, horizon = prior.shape[0] - 1, prior.shape[1]
    p, schema = lags + 1, to_arrow_schema(StructType.fromDDL(FITS))

    def offsets(batches: list[pa.RecordBatch], w: np.ndarray) -> list[list[float]]:
        residuals = [future / s - np.hstack([past / s, np.ones((len(past), 1))]) @ w
                     for batch in batches for past, future in _chunk_windows(batch, lags, horizon, chunk) for s in [_scale(past)]]
        return np.quantile(np.concatenate(residuals), levels, axis=0, method="inverted_cdf").T.tolist()

    def run(chunks: pa.Table) -> pa.Table:
        start = time.monotonic()
        batches = chunks.sort_by("chunk").combine_chunks().to_batches()
        sums = next(_gram_partials(lags, horizon, chunk)(batches)).column(0)[0].values.to_numpy()
        rows = []
        if sums[-1]:
            xtx, xty = sums[:p * p].reshape(p, p), sums[p * p:-1].reshape(p, horizon)
            base = max(np.trace(xtx) / p, 1e-12)
            for i, alpha in enumerate((None, *SHRINKAGE)):
                if i > 1 and time.monotonic() - start >= time_limit:
                    break
                w = prior if alpha is None else solve(xtx, xty, prior, alpha * base)
                rows.append({"item_id": chunks.column("item_id")[0].as_py(), "candidate": i,
                             "steps": _model_steps(w, offsets(batches, w), levels)})
        return pa.Table.from_pylist(rows, schema)

    return run


def fine_tune_items(regular: DataFrame, base: DataFrame, time_limit: float = 100.0,
                    chunk: int = S.CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Models of all items in a regular series table, and how they did on the holdout.

    ``base`` is one stored model version. The first table has ``item_id`` and the columns of a
    model but for its version; the second ``item_id, n, rmse, base_rmse`` over the ``n`` values
    held out. An item without a complete window or a value to judge by keeps the base model.
    ``time_limit`` (seconds) holds for each item.
    """
    ship_package(regular.sparkSession)
    stored = base.collect()  # one model version: a row for each step
    lags, horizon, levels = len(stored[0]["weights"]), len(stored), list(stored[0]["levels"])
    regular = cut_lineage(regular)
    train, holdout = split_and_fill(regular, horizon)
    fits = cut_lineage(S.series_chunks(train, lags, horizon, chunk).groupBy("item_id").applyInArrow(
        _fit_item(prior_from_model(stored, lags, horizon), levels, time_limit, chunk), FITS))

    judged = (fits.join(holdout_frame(train, holdout, lags), "item_id")
              .select("item_id", "candidate", "actual", F.posexplode(linear_forecast(F.col("values"), F.col("steps"), F.lit(lags))["mean"])
                      .alias("i", "mean"))
              .withColumn("error", F.element_at("actual", F.col("i") + 1) - F.col("mean"))
              .groupBy("item_id", "candidate").agg(F.count("error").alias("n"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))
              .filter("n > 0"))
    report = cut_lineage(judged.groupBy("item_id").agg(
        F.first("n").alias("n"), F.min(F.struct("rmse", "candidate")).alias("best"),
        F.min(F.when(F.col("candidate") == 0, F.col("rmse"))).alias("base_rmse"))
        .select("item_id", "n", "best.rmse", "base_rmse", "best.candidate"))

    first = stored[0]
    chosen = fits.join(report, ["item_id", "candidate"]).select("item_id", "rmse", F.col("steps").alias("own"))
    packed = pack_model(base).select("steps")
    config = F.to_json(F.struct(
        F.lit(lags).alias("lags"), F.lit(horizon).alias("prediction_length"), F.array(*map(F.lit, levels)).alias("levels"),
        F.lit("mean_abs").alias("scaling"), F.lit(S.TEN_MINUTES).alias("step_seconds"), F.lit("ActivePower").alias("target"),
        F.lit(first["model_id"]).alias("base_model"), F.lit(first["version"]).alias("base_version"), F.col("rmse").alias("holdout_rmse")))
    models = (regular.select("item_id").distinct().join(chosen, "item_id", "left").crossJoin(F.broadcast(packed))
              .select("item_id", F.concat(F.lit(first["model_id"] + "/"), "item_id").alias("model_id"), config.alias("config"),
                      F.inline(F.coalesce("own", "steps")))
              .withColumn("levels", F.array(*map(F.lit, levels))))
    return models, report.drop("candidate")
