"""Forecast operators built on the training-free forecaster.

Each takes a context table (``item_id``-like keys, ``last_timestamp``,
``values``) and returns long-format forecasts. Contexts hold at most a bounded
number of values per row, so these are narrow, shuffle-free projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.forecaster import (NINE_LEVELS, explode_forecast, explode_interval,
                                           seasonal_naive)


def coverage_levels(coverage: float) -> list[float]:
    """Levels (low, median, high) for a central interval of ``coverage``."""
    if not 0.0 < coverage < 1.0:
        raise ValueError("coverage must lie in (0, 1)")
    return [round((1 - coverage) / 2, 10), 0.5, round((1 + coverage) / 2, 10)]


def quantile_forecast(context: DataFrame, keys: list[str], season: int, horizon: int,
                      levels: list[float] | None = None, step_seconds: int | None = None,
                      values: str = "values") -> DataFrame:
    """Long forecast: keys, step, [timestamp], level, value, mean."""
    levels = NINE_LEVELS if levels is None else levels
    fc = seasonal_naive(context, values, season, horizon, levels)
    out = explode_forecast(fc, keys + (["last_timestamp"] if step_seconds else []), levels)
    if step_seconds:
        out = out.withColumn("timestamp", F.timestamp_add(
            "SECOND", F.col("step") * step_seconds, F.col("last_timestamp")))
        out = out.select(*keys, "step", "timestamp", "level", "value", "mean")
    return out


def interval_forecast(context: DataFrame, keys: list[str], season: int, horizon: int,
                      coverage: float = 0.8, step_seconds: int | None = None,
                      values: str = "values") -> DataFrame:
    """keys, step, [timestamp], mean, low, median, high for a central interval."""
    levels = coverage_levels(coverage)
    fc = seasonal_naive(context, values, season, horizon, levels)
    out = explode_interval(fc, keys + ["last_timestamp"], levels)
    if step_seconds:
        out = out.withColumn("timestamp", F.timestamp_add(
            "SECOND", F.col("step") * step_seconds, F.col("last_timestamp")))
    return out.drop("last_timestamp")


def prediction_interval(forecast: DataFrame, keys: list[str], coverage: float = 0.8,
                        extra: list[str] | None = None,
                        levels: list[float] | None = None) -> DataFrame:
    """Pivot long quantile forecasts to low/median/high per key and step.

    Raises when the levels a coverage needs are not in the input. Callers that
    know the input's ``levels`` pass them; otherwise the input is read for them.
    """
    low, mid, high = coverage_levels(coverage)
    if levels is None:
        levels = [r["level"] for r in forecast.select("level").distinct().collect()]
    present = {round(q, 10) for q in levels}
    missing = [q for q in (low, mid, high) if round(q, 10) not in present]
    if missing:
        raise ValueError(f"coverage {coverage} needs levels {missing} not present in the forecast")
    extra = extra or []
    lv = F.round(F.col("level"), 10)
    return forecast.groupBy(*keys, "step", *extra).agg(
        F.max(F.when(lv == low, F.col("value"))).alias("low"),
        F.max(F.when(lv == mid, F.col("value"))).alias("median"),
        F.max(F.when(lv == high, F.col("value"))).alias("high"))


def evaluate_rmse(forecast: DataFrame, actual: DataFrame, keys: list[str] | None = None,
                  value: str = "mean", target: str = "target") -> DataFrame:
    """RMSE per series and pooled (series id null), skipping null actuals.

    ``forecast`` and ``actual`` are joined on ``(item_id, timestamp)``; every
    series of the forecast gets a row (n 0 and rmse null without errors).
    """
    keys = keys or ["item_id", "timestamp"]
    err = F.col(value) - F.col(target)
    joined = (forecast.select(*keys, value)
              .join(actual.where(F.col(target).isNotNull()).select(*keys, target), keys))
    aggs = [F.count(err).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")]
    items = forecast.select("item_id").distinct()
    per = items.join(joined.groupBy("item_id").agg(*aggs), "item_id", "left")
    pooled = joined.agg(*aggs).withColumn("item_id", F.lit(None).cast("string"))
    return per.unionByName(pooled).select(
        "item_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rmse")
