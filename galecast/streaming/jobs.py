"""Structured Streaming jobs with checkpoints.

Each job reads a table as a file stream, keeps its progress in a checkpoint
folder, and writes so that replaying a micro-batch after a failure changes
nothing:

* every micro-batch writes into folders named by its batch id, which a replay
  overwrites, and what it writes depends only on the batch and on earlier ones;
* requests are answered once: a batch leaves out those that an earlier batch
  answered. A redelivery repeats the time it was sent, so only the answers of
  the dates in the batch are searched, however long the stream has run;
* the series is a store of merged batches (``SeriesStore``); jobs derived from
  it recompute the hours or items that a batch touches, and readers take each
  one from the latest batch that wrote it.

Every job can be stopped at any point and restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.requests import parse_bodies
from galecast.functions.timeparse import bucket_start
from galecast.operators import series as S
from galecast.operators.models import select_model
from galecast.operators.upsert import SeriesStore
from galecast.plans.forecasting import interval_from_hours
from galecast.plans.serving import BASE_MODEL, score_requests, score_with_model
from galecast.session import shared_folder
from galecast.sources import tables
from galecast.sources.storage import exists, is_folder


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream with its declared schema.

    A table stored as a folder of Parquet files is streamed from that
    folder; a table stored as one file is streamed from its parent folder
    with a file-name filter.
    """
    schema = tables.SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = tables.table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an update log with their ``batch_id``; empty before the first batch."""
    schema += ", batch_id bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Resolve an update log: per key, the latest batch's row."""
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    w = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("w"))
    return w.select(*keys, *[F.col("w." + c).alias(c) for c in values])


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run(query_builder, checkpoint: str, available_now: bool = True):
    """Start a stream from ``query_builder(writer)`` and wait until all
    available input is processed."""
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    started = q.start()
    started.awaitTermination()
    return started


# ------------------------------------------------------------- request streams

def unseen_requests(batch: DataFrame, log: DataFrame, batch_id: int) -> DataFrame:
    """Requests of a batch, each once, that no earlier batch has logged."""
    dated = batch.dropDuplicates(["request_id"]).withColumn("sent_on", F.to_date("sent_at"))
    # A batch spans a handful of dates; they select the log's folders to search.
    dates = [r["sent_on"] for r in dated.select("sent_on").distinct().collect()]
    seen = log.where((F.col("batch_id") < batch_id) & F.col("sent_on").isin(dates))
    return dated.join(seen.select("sent_on", "request_id"), ["sent_on", "request_id"], "left_anti")


def request_stream(spark: SparkSession, data_dir: str, out: str, handle, schema: str,
                   max_files: int | None = None) -> DataFrame:
    """Pass each request once through ``handle`` and log what it returns.

    ``handle`` takes new requests and returns ``request_id`` and further columns, as
    ``schema`` lists them. The log lies under ``out`` by batch and date of sending.
    """
    path = f"{out}/log"
    schema += ", sent_on date"

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = unseen_requests(batch, read_log(spark, path, schema), batch_id)
        # Each date's answers go to few files, not to one from every task.
        (handle(new).hint("rebalance", "sent_on").write.mode("overwrite").partitionBy("sent_on")
         .parquet(f"{path}/batch_id={batch_id}"))
        batch.unpersist()

    src = stream_table(spark, data_dir, "forecast_requests", max_files)
    run(src.writeStream.foreachBatch(each), f"{out}/checkpoint")
    return read_log(spark, path, schema)


RESPONSES_SCHEMA = "request_id string, error string, response string"


def serve_stream(spark: SparkSession, data_dir: str, out: str, max_files: int | None = None,
                 model: DataFrame | None = None) -> DataFrame:
    """Answer forecast requests as they arrive, each exactly once.

    ``model`` holds the rows of one stored model version; without it the
    training-free forecaster answers.
    """
    def answer(new: DataFrame) -> DataFrame:
        if model is None:
            return score_requests(new, keep=["sent_on"])
        return score_with_model(new, model, keep=["sent_on"])

    log = request_stream(spark, data_dir, out, answer, RESPONSES_SCHEMA, max_files)
    return log.select("request_id", "error", "response")


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve_stream(spark, data_dir, shared_folder(spark, "serve_stream"))


def serve_requests_stream_with_model(spark: SparkSession, data_dir: str,
                                     model_id: str = BASE_MODEL) -> DataFrame:
    """Answer the request stream with the latest stored version of a fitted model."""
    model = select_model(tables.stored_models(spark, data_dir), model_id).cache()
    return serve_stream(spark, data_dir, shared_folder(spark, "serve_model_stream"), model=model)


def request_counts_stream(spark: SparkSession, data_dir: str, out: str,
                          max_files: int | None = None) -> DataFrame:
    """Requests and failed requests per client and hour, late arrivals included."""
    def check(new: DataFrame) -> DataFrame:
        return parse_bodies(new).select(
            "request_id", "client_id", bucket_start("sent_at", S.HOUR).alias("hour"),
            F.col("error").isNotNull().alias("failed"), "sent_on")

    log = request_stream(spark, data_dir, out, check, "request_id string, client_id string, "
                         "hour timestamp_ntz, failed boolean", max_files)
    return log.groupBy("client_id", "hour").agg(F.count(F.lit(1)).alias("requests"),
                                                F.count_if("failed").alias("errors"))


def stream_request_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_counts_stream(spark, data_dir, shared_folder(spark, "request_counts"))


# ----------------------------------------------------------- telemetry streams

def ingest_stream(spark: SparkSession, data_dir: str, out: str, on_merge=None,
                  max_files: int | None = None) -> SeriesStore:
    """Merge the telemetry stream into a series store at ``out``.

    ``on_merge(store, batch_id)`` runs after each merge, for jobs derived from
    the series.
    """
    store = SeriesStore(spark, f"{out}/series")

    def each(batch: DataFrame, batch_id: int) -> None:
        # Not cached: each of the two passes reads a few columns of the files, in splits of bounded size.
        bad = S.keyed_readings(batch).where(F.col("timestamp").isNull())
        _write_batch(bad.select("reading_id", "ts_text", "received_at"), f"{out}/quarantine", batch_id)
        store.merge(batch, batch_id)
        if on_merge is not None:
            on_merge(store, batch_id)

    src = stream_table(spark, data_dir, "scada_readings", max_files)
    run(src.writeStream.foreachBatch(each), f"{out}/checkpoint")
    return store


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_stream(spark, data_dir, shared_folder(spark, "ingest_stream")).series()


HOURLY_SCHEMA = "item_id string, hour timestamp_ntz, mean_power double, points bigint"


def update_hours(store: SeriesStore, batch_id: int, log: str) -> None:
    """Recompute the hours for which a batch holds readings."""
    hour = bucket_start("timestamp", S.HOUR).alias("hour")
    days = store.days_of(batch_id)
    touched = (store.rows(days).where(F.col("batch_id") == batch_id)
               .select("item_id", hour).distinct())
    hours = (store.series(days).select("item_id", hour, "target")
             .join(touched, ["item_id", "hour"], "left_semi")
             .groupBy("item_id", "hour")
             .agg(F.avg("target").alias("mean_power"), F.count(F.lit(1)).alias("points")))
    _write_batch(hours, log, batch_id)


def hourly_power_stream(spark: SparkSession, data_dir: str, out: str,
                        max_files: int | None = None) -> DataFrame:
    """Hourly mean power per item, recomputed for the hours a batch touches."""
    log = f"{out}/hourly"
    ingest_stream(spark, data_dir, out, lambda store, b: update_hours(store, b, log), max_files)
    return latest_per_key(read_log(spark, log, HOURLY_SCHEMA), ["item_id", "hour"])


def stream_hourly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_power_stream(spark, data_dir, shared_folder(spark, "hourly_stream"))


FORECAST_SCHEMA = ("item_id string, step int, timestamp timestamp_ntz, low double, "
                   "median double, high double")


def latest_forecast_stream(spark: SparkSession, data_dir: str, out: str,
                           max_files: int | None = None) -> DataFrame:
    """Each item's 24-hour interval forecast, replaced when its data changes.

    Forecasts read the maintained hourly means, not the readings behind them.
    """
    hourly, log = f"{out}/hourly", f"{out}/forecasts"

    def update(store: SeriesStore, batch_id: int) -> None:
        update_hours(store, batch_id, hourly)
        hours = read_log(spark, hourly, HOURLY_SCHEMA)
        items = hours.where(F.col("batch_id") == batch_id).select("item_id").distinct()
        means = (latest_per_key(hours.join(items, "item_id", "left_semi"), ["item_id", "hour"])
                 .select("item_id", F.col("hour").alias("timestamp"),
                         F.col("mean_power").alias("target")))
        fc = interval_from_hours(means)
        _write_batch(fc.select("item_id", "step", "timestamp", "low", "median", "high"),
                     log, batch_id)

    ingest_stream(spark, data_dir, out, update, max_files)
    return latest_per_key(read_log(spark, log, FORECAST_SCHEMA), ["item_id", "step"])


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_forecast_stream(spark, data_dir, shared_folder(spark, "forecast_stream"))
