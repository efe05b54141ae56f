"""Each turbine's expected power for the next day, kept current from a small running state.

The forecast of an hour is the weighted mean of the power at the same hour on the days before
it, each day counting half as much as the next. The state holds the readings of the hours that a
forecast still needs, so late readings and corrections count, and the telemetry is never read
again. Older hours are dropped.

Every micro-batch writes the state after it to a folder of its own, made from the batch and the
state before; a replay overwrites it with the same rows. Readings are merged by turbine and time, so
the work on one turbine spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.timeparse import bucket_start
from galecast.operators import series as S
from galecast.operators.upsert import winners
from galecast.session import shared_folder
from galecast.sources.storage import remove
from galecast.streaming.jobs import _write_batch, latest_per_key, read_log, run, stream_table

DAYS = 28
STEPS = 24
STATE_SCHEMA = "item_id string, timestamp timestamp_ntz, target double, received_at timestamp_ntz, reading_id bigint"
SMOOTHED_SCHEMA = "item_id string, step int, timestamp timestamp_ntz, mean double"


def hour() -> Column:
    return bucket_start("timestamp", S.HOUR)


def latest_hours(readings: DataFrame) -> DataFrame:
    return readings.groupBy("item_id").agg(F.max(hour()).alias("latest"))


def still_needed(readings: DataFrame) -> DataFrame:
    """Readings of the hours that a forecast after each turbine's latest hour looks back to."""
    # One row per turbine, so the readings stay where they are.
    recent = readings.join(F.broadcast(latest_hours(readings)), "item_id")
    return recent.where(hour() > F.timestamp_add("HOUR", F.lit(-24 * DAYS), F.col("latest"))).drop("latest")


def smoothed_forecast(state: DataFrame) -> DataFrame:
    """``item_id, step, timestamp, mean`` for the hours after each turbine's latest one."""
    latest = latest_hours(state)
    hours = state.groupBy("item_id", hour().alias("hour")).agg(F.avg("target").alias("power")).where(F.col("power").isNotNull())
    # An hour lies whole days before exactly one of the next 24 hours.
    back = F.timestamp_diff("HOUR", F.col("hour"), F.col("latest"))
    day = F.floor(back / STEPS) + 1
    weight = F.pow(F.lit(0.5), day)
    past = (hours.join(F.broadcast(latest), "item_id")
            .groupBy("item_id", (STEPS * day - back).cast("int").alias("step"))
            .agg((F.sum(weight * F.col("power")) / F.sum(weight)).alias("mean")))
    steps = latest.select("item_id", "latest", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("step"))
    return steps.join(past, ["item_id", "step"], "left").select(
        "item_id", "step", F.timestamp_add("HOUR", F.col("step"), F.col("latest")).alias("timestamp"), "mean")


def smoothed_forecast_stream(spark: SparkSession, data_dir: str, out: str, max_files: int | None = None) -> DataFrame:
    """Forecast of each turbine after all readings so far: ``item_id, step, timestamp, mean``.

    A stopped stream resumes from its checkpoint under ``out``.
    """
    log = f"{out}/forecasts"
    written: list[str] = []

    def update(batch: DataFrame, number: int) -> None:
        readings = S.keyed_readings(batch).where(F.col("timestamp").isNotNull()).select(
            "item_id", "timestamp", "target", "received_at", "reading_id")
        known = readings
        if number:
            before = batch.sparkSession.read.schema(STATE_SCHEMA).parquet(f"{out}/state/{number - 1}")
            known = readings.unionByName(before)
        folder = f"{out}/state/{number}"
        winners(still_needed(known)).write.mode("overwrite").parquet(folder)
        state = batch.sparkSession.read.schema(STATE_SCHEMA).parquet(folder)
        changed = readings.select("item_id").distinct()
        _write_batch(smoothed_forecast(state.join(F.broadcast(changed), "item_id", "left_semi")), log, number)
        # Only the state before a batch is needed to repeat it.
        written.append(folder)
        if len(written) > 2:
            remove(spark, written.pop(0))

    run(stream_table(spark, data_dir, "scada_readings", max_files).writeStream.foreachBatch(update), f"{out}/checkpoint")
    return latest_per_key(read_log(spark, log, SMOOTHED_SCHEMA), ["item_id", "step"])


def stream_smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed_forecast_stream(spark, data_dir, shared_folder(spark, "smoothed_stream"))
