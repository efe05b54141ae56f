"""Jobs that compare what turbines produced with what they should have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.functions.forecaster import let, seasonal_naive
from galecast.functions.requests import tail
from galecast.functions.timeparse import bucket_start, epoch_seconds
from galecast.operators import series as S
from galecast.plans.forecasting import (HOURLY_CONTEXT, hourly_buckets, interval_from_hours,
                                        site_interval)
from galecast.plans.preparation import series_from
from galecast.session import cut_lineage
from galecast.sources import tables


def status_is(name: str) -> Column:
    """Whether a reading's status is ``name``; case and white space around it don't matter."""
    return F.upper(F.regexp_replace("status", r"^\s+|\s+$", "")) == name


def day_ahead(hours: DataFrame) -> DataFrame:
    """Forecast every hour from what was known at the midnight before it.

    ``hours`` holds observed hours (``item_id, timestamp, target`` and further
    columns). Returns the whole hourly grid with ``low`` and ``median``, the 10% and
    50% levels; null where no earlier day has a value. Later days never change them.

    Hours are packed by day, so the window that gathers a context moves over a few
    dozen arrays and not over single hours.
    """
    by_item = Window.partitionBy("item_id")
    known = F.last("target", ignorenulls=True).over(
        by_item.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0))
    grid = S.insert_missing(hours, S.HOUR).withColumn("known", known)
    fields = [c for c in grid.columns if c not in ("item_id", "timestamp")]
    days = grid.groupBy("item_id", F.to_date("timestamp").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("timestamp", *fields))).alias("hours"))
    span = -(-HOURLY_CONTEXT // 24)
    earlier = F.flatten(F.collect_list("hours.known").over(
        by_item.orderBy("day").rowsBetween(-span, -1)))

    def back_filled(past: Column) -> Column:
        first = F.get(F.filter(past, lambda x: x.isNotNull()), F.lit(0))
        return let(first, lambda f: F.transform(past, lambda x: F.coalesce(x, f)))

    context = days.withColumn("context", let(tail(earlier, HOURLY_CONTEXT), back_filled))
    forecast = seasonal_naive(context, "context", 24, 24, [0.1, 0.5])

    def with_forecast(h: Column) -> Column:
        levels = F.get("quantiles", F.hour(h["timestamp"]))
        return F.struct(*[h[c].alias(c) for c in ("timestamp", *fields) if c != "known"],
                        F.get(levels, F.lit(0)).alias("low"), F.get(levels, F.lit(1)).alias("median"))

    return forecast.select("item_id", F.inline(F.transform("hours", with_forecast)))


def shortfalls(hours: DataFrame) -> DataFrame:
    """Runs of consecutive hours whose mean power lies below the day-ahead band."""
    short = (day_ahead(hours).where(F.col("target") < F.col("low"))
             .withColumn("position", F.floor(epoch_seconds("timestamp") / S.HOUR)))
    in_order = F.row_number().over(Window.partitionBy("item_id").orderBy("position"))
    return (short.withColumn("run", F.col("position") - in_order).groupBy("item_id", "run")
            .agg(F.min("timestamp").alias("event_start"), F.max("timestamp").alias("event_end"),
                 F.count(F.lit(1)).alias("hours"),
                 (F.sum(F.col("median") - F.col("target")) / 1000).alias("shortfall_mwh"))
            .drop("run"))


def power_shortfall_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for maintenance: when each turbine fell short of its 80% day-ahead band."""
    return shortfalls(hourly_buckets(series_from(spark, data_dir)))


def curtailment(series: DataFrame) -> DataFrame:
    """Curtailed hours and lost energy per item and day.

    ``series`` also holds each reading's ``status``. An hour counts by the share of its
    readings that are curtailed; its loss is that share of what the curtailed readings
    lack to the day-ahead median.
    """
    curtailed = status_is("CURTAILED")
    hours = (series.withColumn("timestamp", bucket_start("timestamp", S.HOUR))
             .groupBy("item_id", "timestamp")
             .agg(F.avg("target").alias("target"),
                  (F.count_if(curtailed) / F.count(F.lit(1))).alias("share"),
                  F.avg(F.when(curtailed, F.col("target"))).alias("power")))
    lacking = F.greatest(F.lit(0.0), F.col("median") - F.col("power"))
    lost = F.when(F.col("median").isNotNull(),
                  F.when(F.col("power").isNull(), 0.0).otherwise(F.col("share") * lacking / 1000))
    return (day_ahead(hours).where(F.col("share") > 0)
            .groupBy("item_id", F.to_date("timestamp").alias("day"))
            .agg(F.sum("share").alias("curtailed_hours"), F.sum(lost).alias("lost_mwh")))


def curtailment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the grid operator owes for: curtailed hours and energy per turbine and day."""
    return curtailment(S.prepare_series(tables.telemetry(spark, data_dir), keep=["status"]))


def power_curves(series: DataFrame, turbines: DataFrame) -> DataFrame:
    """Mean power per item and wind speed against that of all turbines of its model.

    ``series`` also holds ``wind_speed`` and ``status``. Wind speeds are grouped by half
    metres a second; each turbine counts once in its model's curve.
    """
    wind = F.col("wind_speed")
    usable = (F.col("target").isNotNull() & ~F.isnan(wind) & (F.abs(wind) != float("inf"))
              & status_is("OK"))
    per_item = (series.where(usable)
                .groupBy("item_id", (F.floor(wind * 2) / 2).alias("wind_bin"))
                .agg(F.count(F.lit(1)).alias("n"), F.avg("target").alias("mean_power")))
    models = turbines.select(F.col("turbine_id").alias("item_id"), "model_code")
    # The curve and its comparison both read these few rows per turbine.
    per_item = cut_lineage(per_item.join(models, "item_id"))
    curve = per_item.groupBy("model_code", "wind_bin").agg(F.avg("mean_power").alias("fleet_power"))
    return per_item.join(curve, ["model_code", "wind_bin"]).select(
        "item_id", "model_code", "wind_bin", "n", "mean_power", "fleet_power",
        (F.col("mean_power") - F.col("fleet_power")).alias("deviation"))


def power_curve_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines that make less power than others of their model at the same wind."""
    series = S.prepare_series(tables.telemetry(spark, data_dir), keep=["wind_speed", "status"])
    return power_curves(series, tables.turbines(spark, data_dir))


def reconcile(items: DataFrame, sites: DataFrame) -> DataFrame:
    """Move item and site forecasts as little as possible so that they add up.

    Takes ``item_id, site_id, timestamp, forecast`` and ``site_id, timestamp, top_down``.
    By least squares, the gap between a site and its n items is shared equally by all
    n + 1 forecasts.
    """
    known = (items.where(F.col("forecast").isNotNull())
             .join(sites.where(F.col("top_down").isNotNull()), ["site_id", "timestamp"]))
    together = Window.partitionBy("site_id", "timestamp")  # the turbines of one site
    share = (F.col("top_down") - F.col("bottom_up")) / (F.col("n") + 1)
    return (known.withColumn("n", F.count(F.lit(1)).over(together))
            .withColumn("bottom_up", F.sum("forecast").over(together))
            .select("item_id", "site_id", "timestamp", "forecast", "bottom_up", "top_down",
                    (F.col("forecast") + share).alias("reconciled"),
                    (F.col("top_down") - share).alias("site_reconciled")))


def fleet_forecast_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecasts of turbines and sites that agree with each other."""
    hours = cut_lineage(hourly_buckets(series_from(spark, data_dir)))  # for both levels
    turbines = tables.turbines(spark, data_dir).select(
        F.col("turbine_id").alias("item_id"), "site_id")
    items = (interval_from_hours(hours).join(turbines, "item_id")
             .select("item_id", "site_id", "timestamp", F.col("median").alias("forecast")))
    sites = site_interval(hours, turbines).select(
        "site_id", "timestamp", F.col("median").alias("top_down"))
    return reconcile(items, sites)
