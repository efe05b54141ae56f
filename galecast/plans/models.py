"""Jobs that fit, store, load and use the shared linear forecaster."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.forecaster import NINE_LEVELS
from galecast.functions.linear import linear_forecast, pack_model
from galecast.operators import series as S
from galecast.operators.ensemble import fit_ensemble
from galecast.operators.models import ModelTable, select_model
from galecast.operators.per_item import fine_tune_items
from galecast.operators.quantile_training import fit_quantiles
from galecast.operators.training import (METRICS, candidate_scores, fit_by_metric, fit_forecaster, holdout_errors,
                                         holdout_frame, naive_prior, prior_from_model, split_and_fill)
from galecast.plans.preparation import regular_10min, series_from
from galecast.session import cut_lineage, shared_folder
from galecast.sources import sinks, tables

BASE_MODEL = "base-10min"
FLEET_MODEL = "fleet-10min"
CSV_MODEL = "csv-10min"
ENSEMBLE_MODEL = "fleet-ensemble"
QUANTILE_MODEL = "fleet-quantile"
LAGS = 144
HORIZON = 24


def stored_forecast(context: DataFrame, model_rows: DataFrame, step_seconds: int = S.TEN_MINUTES,
                    keys: list[str] | None = None) -> DataFrame:
    """Forecast every context row with one stored model version.

    The model is packed into a single row (steps x lags numbers, bounded by
    the model, not the data) and broadcast to the context rows.
    """
    keys = keys or ["item_id"]
    packed = pack_model(model_rows).select("steps", "levels", "lags")
    scored = context.crossJoin(F.broadcast(packed)).withColumn(
        "__fc", linear_forecast(F.col("values"), F.col("steps"), F.col("lags")))
    rows = F.flatten(F.transform(
        F.col("__fc.quantiles"),
        lambda qs, i: F.transform(qs, lambda v, j: F.struct(
            F.element_at("steps", i + 1)["step"].alias("step"),
            F.element_at("levels", j + 1).alias("level"),
            v.alias("value"),
            F.element_at(F.col("__fc.mean"), i + 1).alias("mean")))))
    out = scored.select(*keys, "last_timestamp", F.inline(rows))
    return out.select(*keys, "step", F.timestamp_add("SECOND", F.col("step") * step_seconds,
                                                    F.col("last_timestamp")).alias("timestamp"),
                      "level", "value", "mean")


def model_context(spark: SparkSession, data_dir: str, lags: int) -> DataFrame:
    buckets = S.bucket_means(series_from(spark, data_dir), S.TEN_MINUTES)
    return S.tail_context(buckets, lags, S.TEN_MINUTES)


def _lags_of(model_rows: DataFrame) -> int:
    return int(model_rows.select(F.size("weights").alias("l")).first()["l"])


def predict_from_stored_model(spark: SparkSession, data_dir: str,
                              model_id: str = BASE_MODEL) -> DataFrame:
    """24 ten-minute steps per item from the latest stored version."""
    model = select_model(tables.stored_models(spark, data_dir), model_id).cache()
    ctx = model_context(spark, data_dir, _lags_of(model))
    return stored_forecast(ctx, model)


def load_latest_model(spark: SparkSession, data_dir: str, model_id: str = BASE_MODEL,
                      version: int | None = None) -> DataFrame:
    return select_model(tables.stored_models(spark, data_dir), model_id, version)


def save_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 'base-hourly' v1 twice as 'copy-hourly' in an empty model table."""
    source = select_model(tables.stored_models(spark, data_dir), "base-hourly", 1)
    table = ModelTable(spark, shared_folder(spark, "model_table"))
    table.save(source, "copy-hourly")
    table.save(source, "copy-hourly")
    return table.frame()


def save_models_at_once(spark: SparkSession, data_dir: str, writers: int = 10) -> DataFrame:
    """Store variants of 'base-hourly' v1 under one id from several threads at the same time.

    Variant i has i added to every intercept. Returns all rows of the table.
    """
    source = select_model(tables.stored_models(spark, data_dir), "base-hourly", 1).cache()
    table = ModelTable(spark, shared_folder(spark, "model_table"))
    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(lambda i: table.save(source.withColumn("intercept", F.col("intercept") + i), "shared-hourly"),
                      range(1, writers + 1)))
    return table.frame()


def seeded_model_table(spark: SparkSession, data_dir: str) -> ModelTable:
    """A model table holding every stored base model, for jobs that add versions."""
    table = ModelTable(spark, shared_folder(spark, "model_table"))
    (tables.stored_models(spark, data_dir).write.mode("append")
     .partitionBy("model_id", "version").parquet(table.root))
    return table


def train_model(regular: DataFrame, table: ModelTable, model_id: str, time_limit: float,
                report_path: str | None = None, prior_model: DataFrame | None = None,
                extra_config: dict | None = None, eval_metric: str = "RMSE") -> DataFrame:
    """Fit on a regular 10-minute series table, append as a new version,
    and return the stored rows of that version."""
    prior = levels = None
    if prior_model is not None:
        rows = prior_model.collect()  # one model version: H rows of L weights
        prior = prior_from_model(rows, LAGS, HORIZON)
        levels = list(rows[0]["levels"])
    fit = fit_forecaster(regular, model_id, LAGS, HORIZON, eval_metric, prior=prior, levels=levels,
                         time_limit=time_limit, extra_config=extra_config,
                         report_path=report_path)
    version = table.save(fit.model, model_id)
    return table.load(model_id, version)


def train_forecaster(spark: SparkSession, data_dir: str, model_table: str | None = None,
                     time_limit: float = 100.0) -> DataFrame:
    """Fit 'fleet-10min' on the telemetry and append it to a model table."""
    out = shared_folder(spark, "train_forecaster")
    table = ModelTable(spark, model_table or f"{out}/models")
    return train_model(regular_10min(spark, data_dir), table, FLEET_MODEL, time_limit,
                       report_path=f"{out}/holdout_rmse")


def train_forecaster_time_limited(spark: SparkSession, data_dir: str,
                                  time_limit: float = 10.0) -> DataFrame:
    """As ``train_forecaster`` under a short budget; the stored config lists
    the candidates finished in time."""
    return train_forecaster(spark, data_dir, time_limit=time_limit)


def train_forecaster_by_metric(spark: SparkSession, data_dir: str, model_table: str | None = None,
                               metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """The fleet forecaster that each evaluation metric picks from the same candidates.

    One row per metric: its winner's scores on ``n`` held-out values, and in ``naive`` the
    metric for repeating each turbine's last value. Every winner is appended to the model
    table; its config names the metric. An unknown metric is an error.
    """
    regular = cut_lineage(regular_10min(spark, data_dir))
    table = ModelTable(spark, model_table or shared_folder(spark, "model_table"))
    fits = fit_by_metric(regular, FLEET_MODEL, list(metrics), LAGS, HORIZON, time_limit=float("inf"))
    naive = candidate_scores(holdout_frame(*split_and_fill(regular, HORIZON), LAGS), [(naive_prior(LAGS, HORIZON), None)], NINE_LEVELS)[0]
    rows = []
    for metric, fit in fits.items():
        table.save(fit.model, FLEET_MODEL)
        rows.append((metric, fit.scores["n"], *(fit.scores[m] for m in METRICS), naive[metric]))
    return spark.createDataFrame(rows, "eval_metric string, n bigint, rmse double, mae double, wql double, naive double")


def train_forecaster_ensemble(spark: SparkSession, data_dir: str, model_table: str | None = None,
                              time_limit: float = 100.0) -> DataFrame:
    """Unlike forecasters, weighted into one by their errors on the holdout.

    One row for each member and one for the ensemble: ``model, weight, n, rmse`` over ``n``
    held-out values. Members and weights are stored together as a new version of
    'fleet-ensemble'.
    """
    start = time.monotonic()
    regular = cut_lineage(regular_10min(spark, data_dir))
    linear = fit_forecaster(regular, ENSEMBLE_MODEL, LAGS, HORIZON, time_limit=time_limit)
    model, report = fit_ensemble(regular, linear, ENSEMBLE_MODEL, HORIZON,
                                 time_left=lambda: start + time_limit - time.monotonic())
    ModelTable(spark, model_table or shared_folder(spark, "model_table")).save(model, ENSEMBLE_MODEL)
    return spark.createDataFrame(report, "model string, weight double, n bigint, rmse double")


def train_quantile_forecaster(spark: SparkSession, data_dir: str, model_table: str | None = None,
                              time_limit: float = 100.0) -> DataFrame:
    """Fit the nine quantile levels of every step directly and store them as a new version.

    One row for each step and level of 'fleet-quantile'. The mean loss of each level on the holdout
    goes to the table ``holdout_loss``.
    """
    out = shared_folder(spark, "train_quantiles")
    model, report = fit_quantiles(regular_10min(spark, data_dir), QUANTILE_MODEL, NINE_LEVELS, LAGS, HORIZON, time_limit)
    report.write.parquet(f"{out}/holdout_loss")
    table = ModelTable(spark, model_table or f"{out}/models")
    stored = table.load(QUANTILE_MODEL, table.save(model, QUANTILE_MODEL))
    return stored.select("model_id", "version", "step", F.element_at("levels", 1).alias("level"), "weights", "intercept", "config")


def fine_tune_forecaster(spark: SparkSession, data_dir: str, base_model_id: str = BASE_MODEL,
                         time_limit: float = 100.0) -> DataFrame:
    """Fine-tune the latest base version on the fleet and store the next version."""
    table = seeded_model_table(spark, data_dir)
    base = table.load(base_model_id)
    base_version = int(base.first()["version"])
    return train_model(regular_10min(spark, data_dir), table, base_model_id, time_limit,
                       prior_model=base, extra_config={"base_model": base_model_id,
                                                       "base_version": base_version})


def fine_tune_per_turbine(spark: SparkSession, data_dir: str, base_model_id: str = BASE_MODEL,
                          time_limit: float = 100.0) -> DataFrame:
    """Fine-tune the latest base version for every turbine by itself and store one model for each.

    A model's id is that of the base, a slash and the item. The RMSE of each turbine on its
    holdout, and that of the base model there, go to the table ``holdout_rmse``.
    """
    table = seeded_model_table(spark, data_dir)
    fitted, report = fine_tune_items(regular_10min(spark, data_dir), table.load(base_model_id), time_limit)
    report.write.parquet(f"{shared_folder(spark, 'fine_tune_per_turbine')}/holdout_rmse")
    return table.save_all(cut_lineage(fitted)).select(
        "item_id", "model_id", "version", "step", "weights", "intercept", "levels", "offsets", "config")


def fit_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store, reload, and forecast every item 24 ten-minute steps."""
    out = shared_folder(spark, "fit_and_forecast")
    table = ModelTable(spark, f"{out}/models")
    stored = train_model(regular_10min(spark, data_dir), table, FLEET_MODEL, 100.0)
    version = int(stored.first()["version"])
    model = table.load(FLEET_MODEL, version).cache()
    ctx = model_context(spark, data_dir, LAGS)
    return sinks.write_keyed(stored_forecast(ctx, model), f"{out}/forecast",
                             ["item_id", "step", "level"])


def _rmse_table(errors: DataFrame, keys: DataFrame, group: list[str]) -> DataFrame:
    err = F.col("mean") - F.col("actual")
    aggs = [F.count(err).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")]
    per = keys.join(errors.groupBy("item_id", *group).agg(*aggs), ["item_id", *group], "left")
    groups = keys.select(*group).distinct() if group else None
    pooled = (groups.join(errors.groupBy(*group).agg(*aggs), group, "left") if group
              else errors.agg(*aggs))
    out = per.unionByName(pooled.withColumn("item_id", F.lit(None).cast("string")))
    return out.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def compare_model_versions(spark: SparkSession, data_dir: str,
                           model_id: str = BASE_MODEL) -> DataFrame:
    """RMSE of each stored version on every item's last 24 buckets."""
    models = tables.stored_models(spark, data_dir).where(F.col("model_id") == model_id).cache()
    versions = models.select("version").distinct()
    regular = cut_lineage(regular_10min(spark, data_dir))
    train, holdout = split_and_fill(regular, HORIZON)
    longest = models.agg(F.max(F.size("weights")).alias("l")).first()["l"]
    ctx = S.last_values(train, longest or LAGS)
    packed = pack_model(models).select("version", "steps", "levels", "lags")
    scored = (ctx.crossJoin(F.broadcast(packed))
              .withColumn("__fc", linear_forecast(F.col("values"), F.col("steps"), F.col("lags"))))
    fc = scored.select("item_id", "version", F.posexplode("__fc.mean").alias("i", "mean")).select(
        "item_id", "version", (F.col("i") + 1).alias("step"), "mean")
    errors = cut_lineage(fc.join(holdout.where(F.col("actual").isNotNull()), ["item_id", "step"]))
    keys = regular.select("item_id").distinct().crossJoin(F.broadcast(versions))
    return _rmse_table(errors, keys, ["version"]).select("item_id", "version", "n", "rmse")


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained fleet model against repeating the last value, per item and pooled."""
    regular = cut_lineage(regular_10min(spark, data_dir))
    fit = fit_forecaster(regular, FLEET_MODEL, LAGS, HORIZON, time_limit=100.0)
    train, holdout = split_and_fill(regular, HORIZON)
    frame = holdout_frame(train, holdout, LAGS)
    model_err = holdout_errors(frame, fit.weights, [0.5])
    last = S.last_values(train, 1).select("item_id", F.element_at("values", 1).alias("last"))
    err_m = F.col("mean") - F.col("actual")
    err_n = F.col("last") - F.col("actual")
    joined = model_err.join(last, "item_id")
    aggs = [F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err_m * err_m)).alias("rmse_model"),
            F.sqrt(F.avg(err_n * err_n)).alias("rmse_naive")]
    items = regular.select("item_id").distinct()
    per = items.join(joined.groupBy("item_id").agg(*aggs), "item_id", "left")
    pooled = joined.agg(*aggs).withColumn("item_id", F.lit(None).cast("string"))
    out = per.unionByName(pooled)
    return out.select("item_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      "rmse_model", "rmse_naive")


def predict_with_external_model(spark: SparkSession, data_dir: str, loader=None,
                                model_key: str | None = None) -> DataFrame:
    """Forecast every item with a user-supplied pretrained forecaster.

    ``loader`` returns the model on each worker (see
    ``galecast.operators.external``); by default it is a one-layer network
    built from the latest stored 'base-10min' model. Contexts are the last
    512 filled 10-minute values, left-padded for fixed-size batches.
    """
    from galecast.operators.external import LinearNetLoader, predict_with_loader, with_timestamps
    if loader is None:
        model = select_model(tables.stored_models(spark, data_dir), BASE_MODEL)
        rows = [r.asDict() for r in model.select("step", "weights", "intercept", "offsets").collect()]
        levels = list(model.first()["levels"])
        loader = LinearNetLoader(rows)
        model_key = model_key or f"{BASE_MODEL}:{model.first()['version']}"
    else:
        levels = [round(0.1 * i, 1) for i in range(1, 10)]
        model_key = model_key or repr(loader)
    ctx = model_context(spark, data_dir, 512)
    fc = predict_with_loader(ctx, loader, model_key, HORIZON, levels, context_length=512)
    return with_timestamps(fc, S.TEN_MINUTES)
