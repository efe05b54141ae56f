"""Forecasting jobs with the training-free forecaster, and their backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.functions.forecaster import (INTERVAL_LEVELS, NINE_LEVELS, explode_forecast,
                                           seasonal_naive)
from galecast.functions.timeparse import bucket_start
from galecast.operators import series as S
from galecast.operators.forecast import coverage_levels, interval_forecast, prediction_interval as pivot_interval
from galecast.operators.forecast import quantile_forecast
from galecast.plans.preparation import SERIES_SQL, context_10min, series_from
from galecast.session import cut_lineage, shared_folder
from galecast.sources import sinks, tables

HOURLY_CONTEXT = 512


def hourly_buckets(series: DataFrame) -> DataFrame:
    """Mean of non-null target per item and whole hour (observed hours only)."""
    return S.bucket_means(series, S.HOUR)


def hourly_filled(series: DataFrame) -> DataFrame:
    """Every hour from each item's first to last, filled forward (leading back-filled)."""
    return S.fill_forward(S.insert_missing(hourly_buckets(series), S.HOUR))


def hourly_interval(series: DataFrame, coverage: float = 0.8) -> DataFrame:
    return interval_from_hours(hourly_buckets(series), coverage)


def interval_from_hours(hours: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Interval forecast of the next 24 hours from observed hourly means."""
    ctx = S.tail_context(hours, HOURLY_CONTEXT, S.HOUR)
    return interval_forecast(ctx, ["item_id"], season=24, horizon=24, coverage=coverage,
                             step_seconds=S.HOUR)


def hourly_power_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """80% interval and median of hourly mean power over the next 24 hours."""
    out = hourly_interval(series_from(spark, data_dir))
    return out.select("item_id", "step", "timestamp", "low", "median", "high")


def predict_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine quantiles per item and 10-minute step (season 144, 24 steps)."""
    ctx = context_10min(spark, data_dir, 512)
    return quantile_forecast(ctx, ["item_id"], season=144, horizon=24,
                             levels=NINE_LEVELS).select("item_id", "step", "level", "value")


def predict_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context_10min(spark, data_dir, 512)
    fc = seasonal_naive(ctx, "values", 144, 24, [0.5])
    return fc.select("item_id", F.posexplode("mean").alias("pos", "mean")).select(
        "item_id", (F.col("pos") + 1).alias("step"), "mean")


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly history then the 24-hour median and 80% band, on one time axis.

    The hourly buckets feed both the history and the forecast, so they are
    materialised once."""
    buckets = cut_lineage(hourly_buckets(series_from(spark, data_dir)))
    hist = S.fill_forward(S.insert_missing(buckets, S.HOUR)).select(
        "item_id", "timestamp", F.lit("history").alias("kind"), F.col("target").alias("actual"),
        *[F.lit(None).cast("double").alias(c) for c in ("low", "median", "high")])
    ctx = S.tail_context(buckets, HOURLY_CONTEXT, S.HOUR)
    fc = interval_forecast(ctx, ["item_id"], season=24, horizon=24, step_seconds=S.HOUR).select(
        "item_id", "timestamp", F.lit("forecast").alias("kind"),
        F.lit(None).cast("double").alias("actual"), "low", "median", "high")
    return hist.unionByName(fc)


def site_interval(hours: DataFrame, turbines: DataFrame) -> DataFrame:
    """Interval forecast of each site's total hourly power, from hourly means per
    item and the turbine list (``item_id, site_id``).

    Turbine hourly means are computed first (much smaller than raw rows),
    then joined to the turbine list; AQE turns that join into a broadcast at
    run time when the turbine side is small, without a hint on a table that
    grows with the fleet.
    """
    hourly = hours.where(F.col("target").isNotNull()).join(turbines, "item_id")
    site = hourly.groupBy("site_id", "timestamp").agg(F.sum("target").alias("target"))
    ctx = S.tail_context(site, HOURLY_CONTEXT, S.HOUR, key="site_id")
    out = interval_forecast(ctx, ["site_id"], season=24, horizon=24, step_seconds=S.HOUR)
    return out.select("site_id", "step", "timestamp", "low", "median", "high")


def site_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    turb = tables.turbines(spark, data_dir).select(F.col("turbine_id").alias("item_id"), "site_id")
    return site_interval(hourly_buckets(series_from(spark, data_dir)), turb)


def daily_energy(series: DataFrame) -> DataFrame:
    """Daily energy (MWh) from the filled hourly series, complete days only."""
    hourly = hourly_filled(series)
    return (hourly.groupBy("item_id", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("hours"), (F.sum("target") / 1000.0).alias("target"))
            .where(F.col("hours") == 24).drop("hours"))


def capacity_factor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy of each turbine against what its rated power could make.

    Complete days of the filled hourly series (as ``daily_energy_forecast``
    uses them); turbines match ``turbines.turbine_id`` exactly and items
    without a match are left out. capacity_factor = energy / (rated_kw * 24 h).
    """
    days = daily_energy(series_from(spark, data_dir))
    rated = tables.turbines(spark, data_dir).select(F.col("turbine_id").alias("item_id"), "rated_kw")
    return (days.join(rated, "item_id")
            .select("item_id", "day", F.col("target").alias("energy_mwh"), "rated_kw",
                    (F.col("target") / (F.col("rated_kw") * 24 / 1000.0)).alias("capacity_factor")))


def daily_energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    days = daily_energy(series_from(spark, data_dir)).withColumn(
        "timestamp", F.col("day").cast("timestamp_ntz")).drop("day")
    ctx = S.last_values(days, 512)
    out = interval_forecast(ctx, ["item_id"], season=7, horizon=7, step_seconds=S.DAY)
    return out.select("item_id", "step", F.to_date("timestamp").alias("day"),
                      "low", "median", "high")


def own_step_context(series: DataFrame, context_length: int = 512) -> DataFrame:
    """Per item: buckets of its own inferred step anchored at its first
    timestamp, gaps filled, last ``context_length`` buckets packed.

    The series feeds several branches (gaps, anchors, buckets), so its
    lineage is cut once with a reliable checkpoint in the shared folder
    instead of re-deriving it from the raw telemetry in every branch.

    Only readings that can reach the context are put into buckets: those in
    it, the last value before it, and the item's first bucket, which tells
    whether the context is shorter. So the buckets of an item stay few
    however long its history is.
    """
    series = cut_lineage(series)
    sizes = series.groupBy("item_id").agg(F.min("timestamp").alias("__anchor"), F.max("timestamp").alias("__last"))
    step = F.coalesce(F.col("step_seconds"), F.lit(1))
    start = F.timestamp_add("SECOND", -(context_length - 1) * step, bucket_start("__last", step, F.col("__anchor")))
    # One row per item: small, reused by several joins, so also checkpointed.
    freq = cut_lineage(S.infer_frequency(series).select("item_id", "step_seconds")
                       .join(sizes, "item_id").withColumn("__start", start).drop("__last"))
    # One row per item is sent to all tasks: a join by item would put an item's whole history into one.
    earlier = (series.join(F.broadcast(freq), "item_id")
               .where((F.col("timestamp") < F.col("__start")) & F.col("target").isNotNull())
               .groupBy("item_id").agg(F.max("timestamp").alias("__held")))
    ser = series.join(F.broadcast(freq.join(earlier, "item_id", "left")), "item_id")
    held = bucket_start("__held", step, F.col("__anchor"))
    buckets = (ser.withColumn("timestamp", bucket_start("timestamp", step, F.col("__anchor")))
               .where((F.col("timestamp") >= F.col("__start")) | (F.col("timestamp") == F.col("__anchor"))
                      | (F.col("timestamp") == held))
               .groupBy("item_id", "timestamp")
               .agg(F.avg("target").alias("target"), F.first("step_seconds").alias("step_seconds"))
               .withColumn("__step", F.coalesce(F.col("step_seconds"), F.lit(1).cast("bigint"))))
    ctx = S.tail_context(buckets, context_length, "__step")
    return ctx.join(freq.select("item_id", "step_seconds"), "item_id")


def all_turbines_forecast_arrays(series: DataFrame) -> DataFrame:
    ctx = own_step_context(series, 512)
    return seasonal_naive(ctx, "values", 1, 24, NINE_LEVELS)


def forecast_all_turbines_frame(series: DataFrame) -> DataFrame:
    fc = all_turbines_forecast_arrays(series)
    out = explode_forecast(fc, ["item_id", "last_timestamp", "step_seconds"], NINE_LEVELS)
    return out.select("item_id", "step", F.timestamp_add(
        "SECOND", F.col("step") * F.col("step_seconds"), F.col("last_timestamp")).alias("timestamp"),
        "level", "value", "mean")


def forecast_all_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine quantiles and the mean for 24 steps of each item's own step,
    written to a forecast table."""
    out = shared_folder(spark, "forecast_table")
    # A small table: sorting it by key would run the forecast twice, once for sampling.
    return sinks.write_table(forecast_all_turbines_frame(series_from(spark, data_dir)), out)


def prediction_interval(spark: SparkSession, data_dir: str, coverage: float = 0.8) -> DataFrame:
    fc = forecast_all_turbines_frame(series_from(spark, data_dir))
    return pivot_interval(fc, ["item_id"], coverage, extra=["timestamp"], levels=NINE_LEVELS).select(
        "item_id", "step", "timestamp", "low", "median", "high")


def response_json(quantiles: F.Column, mean: F.Column) -> F.Column:
    """The service's response text ``{"forecast": [quantiles, mean]}``.

    The two parts have different depths, so each is rendered with
    ``to_json`` and the texts are joined.
    """
    return F.concat(F.lit('{"forecast": ['), F.to_json(quantiles), F.lit(", "),
                    F.to_json(mean), F.lit("]}"))


def export_forecast_json(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = all_turbines_forecast_arrays(series_from(spark, data_dir))
    return fc.select("item_id", response_json(F.array(F.col("quantiles")),
                                              F.array(F.col("mean"))).alias("body"))


def build_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request body per item from its last 48 filled hourly means."""
    ctx = S.tail_context(hourly_buckets(series_from(spark, data_dir)), 48, S.HOUR)
    ctx = ctx.where(F.exists("values", lambda x: x.isNotNull()))
    body = F.to_json(F.struct(F.col("values").alias("series"),
                              F.lit(24).alias("prediction_length")))
    return ctx.select(F.col("item_id").alias("request_id"), body.alias("body"))


# ---------------------------------------------------------------- backtests

def _hourly_ranked(series: DataFrame) -> DataFrame:
    """Unfilled hourly grid with each row's rank from the end (1 = last hour)."""
    reg = S.insert_missing(hourly_buckets(series), S.HOUR)
    w = Window.partitionBy("item_id").orderBy(F.col("timestamp").desc())
    # Feeds the history, holdout and item-list branches: materialised once.
    return cut_lineage(reg.withColumn("rn", F.row_number().over(w)))


def _origin_errors(ranked: DataFrame, origins: int, levels: list[float]) -> DataFrame:
    """Forecast errors for held-out days: origin o holds out ranks
    24(o-1)+1..24o and forecasts them from all earlier hours.

    Each item's last hours are packed once; every origin takes its history and its day
    from there. Output: item_id, origin, actual, mean, low, high (rows for non-null actuals).
    """
    w = Window.partitionBy("item_id").orderBy("timestamp")
    known = F.when(F.col("target").isNotNull(), F.struct("rn", "target"))
    filled = (ranked.withColumn("filled", F.last("target", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("earliest", F.first(known, ignorenulls=True).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    packed = filled.where(F.col("rn") <= HOURLY_CONTEXT + 24 * origins).groupBy("item_id").agg(
        F.first("earliest").alias("earliest"), F.sort_array(F.collect_list(F.struct("timestamp", "target", "filled"))).alias("hours"))
    held_out = 24 * F.col("origin")
    size = F.size("hours") - held_out
    # Hours before the first value take this value, if it lies in the history.
    lead = F.when(F.col("earliest.rn") > held_out, F.col("earliest.target"))
    history = F.transform(F.slice("hours.filled", F.greatest(F.lit(1), size - HOURLY_CONTEXT + 1), F.least(size, F.lit(HOURLY_CONTEXT))),
                          lambda x: F.coalesce(x, lead))
    ctx = packed.select("*", F.explode(F.sequence(F.lit(1), F.lit(origins))).alias("origin")).where(size > 0).select(
        "item_id", "origin", history.alias("values"), F.slice("hours.target", size + 1, 24).alias("actual"))
    fc = seasonal_naive(ctx, "values", 24, 24, levels)
    steps = fc.select("item_id", "origin", F.inline(F.transform(
        "quantiles", lambda qs, i: F.struct(
            F.get("actual", i).alias("actual"), F.element_at("mean", i + 1).alias("mean"),
            F.element_at(qs, 1).alias("low"), F.element_at(qs, -1).alias("high")))))
    # Errors feed the per-item and pooled aggregates: materialised once.
    return cut_lineage(steps.where(F.col("actual").isNotNull()))


def _with_pooled(per_key: DataFrame, errors: DataFrame, group: list[str], aggs) -> DataFrame:
    """Per-key metrics for every key in ``per_key`` plus pooled rows (item_id null)."""
    by_item = per_key.join(errors.groupBy("item_id", *group).agg(*aggs), ["item_id", *group], "left")
    if group:
        pooled = per_key.select(*group).distinct().join(
            errors.groupBy(*group).agg(*aggs), group, "left")
    else:
        pooled = errors.agg(*aggs)
    pooled = pooled.withColumn("item_id", F.lit(None).cast("string"))
    return by_item.unionByName(pooled)


def _rmse_aggs(err: F.Column):
    return [F.count(err).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")]


def backtest_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each item's last 24 hours and report RMSE per item and pooled."""
    ranked = _hourly_ranked(series_from(spark, data_dir))
    errs = _origin_errors(ranked, 1, INTERVAL_LEVELS)
    items = ranked.select("item_id").distinct()
    err = F.col("mean") - F.col("actual")
    out = _with_pooled(items, errs, [], _rmse_aggs(err))
    return out.select("item_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rmse")


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = _hourly_ranked(series_from(spark, data_dir))
    errs = _origin_errors(ranked, 1, INTERVAL_LEVELS)
    items = ranked.select("item_id").distinct()
    inside = (F.col("low") <= F.col("actual")) & (F.col("actual") <= F.col("high"))
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(inside).alias("inside")]
    out = _with_pooled(items, errs, [], aggs)
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select("item_id", n.alias("n"), F.coalesce("inside", F.lit(0)).cast("bigint")
                      .alias("inside"), F.when(n > 0, F.col("inside") / n).alias("coverage"))


def rolling_origin_backtest(spark: SparkSession, data_dir: str, origins: int = 7) -> DataFrame:
    ranked = _hourly_ranked(series_from(spark, data_dir))
    errs = _origin_errors(ranked, origins, INTERVAL_LEVELS)
    keys = ranked.select("item_id").distinct().select(
        "item_id", F.explode(F.sequence(F.lit(1), F.lit(origins))).alias("origin"))
    err = F.col("mean") - F.col("actual")
    out = _with_pooled(keys, errs, ["origin"], _rmse_aggs(err))
    return out.select("item_id", "origin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      "rmse")


def calibrated_power_interval(spark: SparkSession, data_dir: str, coverage: float = 0.8, origins: int = 7) -> DataFrame:
    """Interval of each turbine's next 24 hours, widened or narrowed by its past errors.

    The same forecaster also forecasts the last ``origins`` days, each from the hours before it. An
    hour's score tells how far its mean lay outside the band (negative inside). The band moves by
    ``margin``, the score that the wanted share of the ``n`` scores does not exceed: split
    conformal prediction, which holds whatever the errors' distribution.
    """
    hours = cut_lineage(series_from(spark, data_dir))
    errors = _origin_errors(_hourly_ranked(hours), origins, coverage_levels(coverage))
    scores = errors.select("item_id", F.greatest(F.col("low") - F.col("actual"), F.col("actual") - F.col("high")).alias("score"))
    # At most 24 scores for each origin.
    sorted_scores = scores.groupBy("item_id").agg(F.array_sort(F.collect_list("score")).alias("scores"))
    n = F.size("scores")
    rank = F.least(n, F.ceil(F.round(F.lit(coverage) * (n + 1), 9)).cast("int"))
    margins = sorted_scores.where(n > 0).select("item_id", F.element_at("scores", rank).alias("margin"), n.cast("long").alias("n"))
    return (hourly_interval(hours, coverage).join(margins, "item_id", "left").select(
        "item_id", "step", "timestamp",
        F.when(F.col("n") > 0, F.least("median", F.col("low") - F.col("margin"))).alias("low"), "median",
        F.when(F.col("n") > 0, F.greatest("median", F.col("high") + F.col("margin"))).alias("high"),
        "margin", F.coalesce("n", F.lit(0)).alias("n")))


def detect_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each turbine's hourly power repeats best by day, by week or not at all."""
    hours = S.insert_missing(hourly_buckets(series_from(spark, data_dir)), S.HOUR)
    return S.detect_season(hours, {"daily": 24, "weekly": 168}, horizon=24)


def approx_interval_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly interval forecast from each item's whole history.

    The drift is an exact average and the residual quantiles come from a
    mergeable sketch, both grouped aggregates; only the last season of
    values is packed per item, so no item's history is collected whole.
    """
    filled = hourly_filled(series_from(spark, data_dir))
    w = Window.partitionBy("item_id").orderBy("timestamp")
    n_all = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing))
    rows = (filled.withColumn("t", F.row_number().over(w)).withColumn("n", n_all)
            .withColumn("m", F.when(F.col("n") > 24, 24).otherwise(1))
            .withColumn("r", F.when(F.col("m") == 24, F.col("target") - F.lag("target", 24).over(w))
                        .otherwise(F.col("target") - F.lag("target", 1).over(w))))
    stats = rows.groupBy("item_id").agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.max("timestamp").alias("last_timestamp"),
        F.avg("r").alias("d"),
        F.percentile_approx("r", INTERVAL_LEVELS, 10000).alias("p"),
        F.sort_array(F.collect_list(F.when(F.col("t") > F.col("n") - F.col("m"),
                                           F.struct("t", "target")))).alias("season"))
    d = F.coalesce(F.col("d"), F.lit(0.0))

    def at(h):
        k = F.floor((h - 1) / F.col("m")) + 1
        base = F.element_at("season", F.pmod(h - 1, F.col("m")) + 1)["target"]
        mean = base + k * d
        band = [mean + F.sqrt(k.cast("double")) * (F.coalesce(F.element_at("p", j), d) - d)
                for j in (1, 2, 3)]
        return F.struct(h.alias("step"), mean.alias("mean"), band[0].alias("low"),
                        band[1].alias("median"), band[2].alias("high"))

    out = stats.select("item_id", "last_timestamp",
                       F.inline(F.transform(F.sequence(F.lit(1), F.lit(24)), at)))
    return out.select("item_id", "step", F.timestamp_add("SECOND", F.col("step") * S.HOUR,
                                                         F.col("last_timestamp")).alias("timestamp"),
                      "mean", "low", "median", "high")


# ------------------------------------------------------------------ DuckDB SQL
# Independent statement of ``capacity_factor_daily`` in DuckDB SQL.

CAPACITY_FACTOR_SQL = f"""
WITH s AS ({SERIES_SQL}),
b AS (SELECT item_id, time_bucket(INTERVAL '1 hour', timestamp) AS timestamp, avg(target) AS target
      FROM s GROUP BY 1, 2),
g AS (SELECT item_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL '1 hour'))
             AS timestamp FROM b GROUP BY 1),
f AS (SELECT g.item_id, g.timestamp,
             coalesce(b.target,
                      last_value(b.target IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.timestamp
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      first_value(b.target IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.timestamp
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS target
      FROM g LEFT JOIN b USING (item_id, timestamp)),
d AS (SELECT item_id, CAST(timestamp AS DATE) AS day, sum(target) / 1000.0 AS energy_mwh
      FROM f GROUP BY 1, 2 HAVING count(*) = 24)
SELECT d.item_id, d.day, d.energy_mwh, t.rated_kw, d.energy_mwh / (t.rated_kw * 24 / 1000.0) AS capacity_factor
FROM d JOIN turbines t ON t.turbine_id = d.item_id
"""


def _filled_grid_sql(step: str) -> str:
    """Filled regular grid of the series at ``step`` (a DuckDB interval), as SQL."""
    return f"""
WITH s AS ({SERIES_SQL}),
b AS (SELECT item_id, time_bucket(INTERVAL '{step}', timestamp) AS timestamp, avg(target) AS target
      FROM s GROUP BY 1, 2),
g AS (SELECT item_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL '{step}'))
             AS timestamp FROM b GROUP BY 1)
SELECT g.item_id, g.timestamp,
       coalesce(b.target,
                last_value(b.target IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(b.target IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS target
FROM g LEFT JOIN b USING (item_id, timestamp)
"""


def _interval_sql(step: str, season: int, horizon: int, context: int) -> str:
    """The training-free 80% interval forecast, stated in DuckDB SQL."""
    return f"""
WITH f AS ({_filled_grid_sql(step)}),
c AS (SELECT item_id, max(timestamp) AS last_ts, list(target ORDER BY timestamp) AS y
      FROM (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY timestamp DESC)
            <= {context})
      GROUP BY item_id),
p AS (SELECT *, len(y) AS n, CASE WHEN len(y) > {season} THEN {season} ELSE 1 END AS m FROM c),
r AS (SELECT *, CASE WHEN n > m THEN list_transform(range(m + 1, n + 1), lambda t: y[t] - y[t - m])
                     ELSE []::DOUBLE[] END AS r FROM p),
q AS (SELECT *, coalesce(list_avg(r), 0.0) AS d,
             list_aggregate(r, 'quantile_cont', 0.1) AS p1,
             list_aggregate(r, 'quantile_cont', 0.5) AS p5,
             list_aggregate(r, 'quantile_cont', 0.9) AS p9 FROM r),
h AS (SELECT *, unnest(range(1, {horizon} + 1)) AS step FROM q),
k AS (SELECT *, (step - 1) // m + 1 AS k, y[n - m + 1 + (step - 1) % m] + ((step - 1) // m + 1) * d AS mean
      FROM h)
SELECT item_id, CAST(step AS INTEGER) AS step, last_ts + step * INTERVAL '{step}' AS timestamp,
       mean + sqrt(k) * (coalesce(p1, d) - d) AS low,
       mean + sqrt(k) * (coalesce(p5, d) - d) AS median,
       mean + sqrt(k) * (coalesce(p9, d) - d) AS high
FROM k
"""


HOURLY_INTERVAL_SQL = _interval_sql("1 hour", 24, 24, 512)


def _forecast_sql(context_sql: str, step: str, season: int, horizon: int,
                  levels: list[float]) -> str:
    """The training-free forecast of contexts (item_id, last_ts, y) at several
    levels, in DuckDB SQL: item_id, step, timestamp, level, value, mean."""
    lv = ", ".join(str(q) for q in levels)
    return f"""
WITH c AS ({context_sql}),
p AS (SELECT *, len(y) AS n, CASE WHEN len(y) > {season} THEN {season} ELSE 1 END AS m FROM c),
r AS (SELECT *, CASE WHEN n > m THEN list_transform(range(m + 1, n + 1), lambda t: y[t] - y[t - m])
                     ELSE []::DOUBLE[] END AS r FROM p),
q AS (SELECT *, coalesce(list_avg(r), 0.0) AS d,
             CASE WHEN len(r) > 0 THEN list_aggregate(r, 'quantile_cont', [{lv}]) END AS pq FROM r),
h AS (SELECT *, unnest(range(1, {horizon} + 1)) AS step FROM q),
k AS (SELECT *, (step - 1) // m + 1 AS k, y[n - m + 1 + (step - 1) % m] + ((step - 1) // m + 1) * d AS mean
      FROM h),
l AS (SELECT *, unnest(range(1, {len(levels)} + 1)) AS j FROM k)
SELECT item_id, CAST(step AS INTEGER) AS step, last_ts + step * INTERVAL '{step}' AS timestamp,
       [{lv}][j] AS level, mean + sqrt(k) * (coalesce(pq[j], d) - d) AS value, mean
FROM l
"""


def _last_values_sql(filled_sql: str, context: int) -> str:
    return f"""
SELECT item_id, max(timestamp) AS last_ts, list(target ORDER BY timestamp) AS y
FROM (SELECT * FROM ({filled_sql})
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY timestamp DESC) <= {context})
GROUP BY item_id
"""


def _quantile_forecast_sql(step: str, season: int, horizon: int, context: int,
                           levels: list[float]) -> str:
    return _forecast_sql(_last_values_sql(_filled_grid_sql(step), context), step, season,
                         horizon, levels)


def _backtest_errors_sql(levels: list[float]) -> str:
    """Hourly holdout of the last 24 hours: errors per held-out hour, in DuckDB SQL."""
    filled_train = f"""
WITH s AS ({SERIES_SQL}),
b AS (SELECT item_id, time_bucket(INTERVAL '1 hour', timestamp) AS timestamp, avg(target) AS target
      FROM s GROUP BY 1, 2),
g AS (SELECT item_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL '1 hour'))
             AS timestamp FROM b GROUP BY 1),
rk AS (SELECT g.item_id, g.timestamp, b.target,
              row_number() OVER (PARTITION BY g.item_id ORDER BY g.timestamp DESC) AS rn
       FROM g LEFT JOIN b USING (item_id, timestamp))
SELECT item_id, timestamp,
       coalesce(target,
                last_value(target IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(target IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS target
FROM rk WHERE rn > 24
"""
    return filled_train, _forecast_sql(_last_values_sql(filled_train, 512), "1 hour", 24, 24, levels)


_HELD_OUT_SQL = f"""
WITH s AS ({SERIES_SQL}),
b AS (SELECT item_id, time_bucket(INTERVAL '1 hour', timestamp) AS timestamp, avg(target) AS target
      FROM s GROUP BY 1, 2),
g AS (SELECT item_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL '1 hour'))
             AS timestamp FROM b GROUP BY 1)
SELECT g.item_id, b.target AS actual,
       25 - row_number() OVER (PARTITION BY g.item_id ORDER BY g.timestamp DESC) AS step
FROM g LEFT JOIN b USING (item_id, timestamp)
"""

_BACKTEST_FORECAST_SQL = _backtest_errors_sql([0.1, 0.9])[1]

BACKTEST_RMSE_SQL = f"""
WITH h AS ({_HELD_OUT_SQL}),
fc AS (SELECT DISTINCT item_id, step, mean FROM ({_BACKTEST_FORECAST_SQL})),
e AS (SELECT item_id, mean - actual AS err FROM fc JOIN h USING (item_id, step)
      WHERE h.step >= 1 AND actual IS NOT NULL),
items AS (SELECT DISTINCT item_id FROM h)
SELECT i.item_id, count(e.err) AS n, sqrt(avg(e.err * e.err)) AS rmse
FROM items i LEFT JOIN e USING (item_id) GROUP BY i.item_id
UNION ALL
SELECT NULL, count(err), sqrt(avg(err * err)) FROM e
"""

INTERVAL_COVERAGE_SQL = f"""
WITH h AS ({_HELD_OUT_SQL}),
fc AS (SELECT item_id, step, max(value) FILTER (WHERE level = 0.1) AS low,
              max(value) FILTER (WHERE level = 0.9) AS high
       FROM ({_BACKTEST_FORECAST_SQL}) GROUP BY 1, 2),
e AS (SELECT item_id, CAST(low <= actual AND actual <= high AS INTEGER) AS inside
      FROM fc JOIN h USING (item_id, step) WHERE h.step >= 1 AND actual IS NOT NULL),
items AS (SELECT DISTINCT item_id FROM h),
per AS (SELECT i.item_id, count(e.inside) AS n, coalesce(sum(e.inside), 0) AS inside
        FROM items i LEFT JOIN e USING (item_id) GROUP BY i.item_id
        UNION ALL SELECT NULL, count(inside), coalesce(sum(inside), 0) FROM e)
SELECT item_id, n, CAST(inside AS BIGINT) AS inside, CASE WHEN n > 0 THEN inside / n END AS coverage
FROM per
"""


NINE_LEVELS_10MIN_SQL = _quantile_forecast_sql("10 minutes", 144, 24, 512, NINE_LEVELS)
PREDICT_QUANTILES_SQL = f"SELECT item_id, step, level, value FROM ({NINE_LEVELS_10MIN_SQL})"
PREDICT_MEAN_SQL = f"SELECT DISTINCT item_id, step, mean FROM ({NINE_LEVELS_10MIN_SQL})"

HISTORY_WITH_FORECAST_SQL = f"""
SELECT item_id, timestamp, 'history' AS kind, target AS actual,
       CAST(NULL AS DOUBLE) AS low, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS high
FROM ({_filled_grid_sql("1 hour")})
UNION ALL
SELECT item_id, timestamp, 'forecast', CAST(NULL AS DOUBLE), low, median, high
FROM ({HOURLY_INTERVAL_SQL})
"""

_DAILY_ENERGY_SQL = f"""
SELECT item_id, CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS timestamp, sum(target) / 1000.0 AS target
FROM ({_filled_grid_sql("1 hour")}) GROUP BY 1, 2 HAVING count(*) = 24
"""

DAILY_ENERGY_FORECAST_SQL = f"""
SELECT item_id, step, CAST(timestamp AS DATE) AS day,
       max(value) FILTER (WHERE level = 0.1) AS low,
       max(value) FILTER (WHERE level = 0.5) AS median,
       max(value) FILTER (WHERE level = 0.9) AS high
FROM ({_forecast_sql(_last_values_sql(_DAILY_ENERGY_SQL, 512), "1 day", 7, 7, [0.1, 0.5, 0.9])})
GROUP BY 1, 2, 3
"""

_SITE_HOURLY_SQL = f"""
WITH s AS ({SERIES_SQL}),
b AS (SELECT item_id, time_bucket(INTERVAL '1 hour', timestamp) AS timestamp, avg(target) AS target
      FROM s GROUP BY 1, 2),
t AS (SELECT t.site_id AS item_id, b.timestamp, sum(b.target) AS target
      FROM b JOIN turbines t ON t.turbine_id = b.item_id WHERE b.target IS NOT NULL GROUP BY 1, 2),
g AS (SELECT item_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL '1 hour'))
             AS timestamp FROM t GROUP BY 1)
SELECT g.item_id, g.timestamp,
       coalesce(t.target,
                last_value(t.target IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(t.target IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS target
FROM g LEFT JOIN t USING (item_id, timestamp)
"""

SITE_HOURLY_FORECAST_SQL = f"""
SELECT item_id AS site_id, step, timestamp,
       max(value) FILTER (WHERE level = 0.1) AS low,
       max(value) FILTER (WHERE level = 0.5) AS median,
       max(value) FILTER (WHERE level = 0.9) AS high
FROM ({_forecast_sql(_last_values_sql(_SITE_HOURLY_SQL, 512), "1 hour", 24, 24, [0.1, 0.5, 0.9])})
GROUP BY 1, 2, 3
"""


# Errors of repeating each hour's power a number of hours later, and the season with the least.
SEASON_SQL = f"""
WITH s AS ({SERIES_SQL}),
h AS (SELECT item_id, date_trunc('hour', timestamp) AS t, avg(target) AS p FROM s GROUP BY ALL),
v AS (SELECT a.item_id, k, avg((a.p - b.p) ** 2) AS v
      FROM h a CROSS JOIN (SELECT unnest(range(1, 25) || [168]) AS k) JOIN h b
        ON b.item_id = a.item_id AND b.t = a.t - k * INTERVAL 1 HOUR
      WHERE a.p IS NOT NULL AND b.p IS NOT NULL GROUP BY ALL),
e AS (SELECT i.item_id,
             sqrt(CASE WHEN count(*) FILTER (WHERE k <= 24) = 24 THEN avg(v) FILTER (WHERE k <= 24) END) AS rmse_none,
             sqrt(max(v) FILTER (WHERE k = 24)) AS rmse_daily, sqrt(max(v) FILTER (WHERE k = 168)) AS rmse_weekly
      FROM (SELECT DISTINCT item_id FROM h) i LEFT JOIN v USING (item_id) GROUP BY ALL)
SELECT item_id, CASE least(rmse_none, rmse_daily, rmse_weekly)
                WHEN rmse_none THEN 1 WHEN rmse_daily THEN 24 WHEN rmse_weekly THEN 168 ELSE 1 END AS season,
       rmse_none, rmse_daily, rmse_weekly
FROM e
"""
