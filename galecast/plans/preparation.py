"""Jobs that prepare and audit the turbine series.

Every job takes ``(spark, data_dir)``: the folder holding the input tables as
``<name>.parquet``. Jobs that must persist results write into a fresh folder
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.timeparse import offset_seconds, wall_clock, zone_suffix
from galecast.operators import series as S
from galecast.operators.smoothing import fill_smoothed
from galecast.operators.upsert import SeriesStore
from galecast.session import cut_lineage, shared_folder
from galecast.sources import sinks, tables

SERIES_KEYS = ["item_id", "timestamp"]


def series_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed series table computed from the telemetry."""
    return S.prepare_series(tables.telemetry(spark, data_dir))


def regular_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.regularize(series_from(spark, data_dir), S.TEN_MINUTES)


def quarantine(readings: DataFrame) -> DataFrame:
    """Messages that preparation rejects or alters, with the first reason."""
    distinct = readings.dropDuplicates(["reading_id"])
    t = wall_clock("ts_text")
    p = F.col("active_power")
    reason = (F.when(t.isNull(), "bad_time")
              .when(F.isnan(p), "nan_power")
              .when(p.isin(*S.SENTINELS), "sentinel_power"))
    return (distinct.select("reading_id", "turbine_id", "ts_text", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def prepare_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry -> series table, persisted with its quarantine table.

    The series table is written clustered by (item_id, timestamp); the
    quarantine table lists rejected or altered messages with the reason.
    """
    readings = tables.telemetry(spark, data_dir)
    out = shared_folder(spark, "prepare_training_series")
    sinks.write_table(quarantine(readings), f"{out}/quarantine")
    return sinks.write_keyed(S.prepare_series(readings), f"{out}/series", SERIES_KEYS)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading_id (redeliveries are identical copies)."""
    return tables.telemetry(spark, data_dir).dropDuplicates(["reading_id"])


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = shared_folder(spark, "quarantine")
    return sinks.write_table(quarantine(tables.telemetry(spark, data_dir)), out)


def regularize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return regular_10min(spark, data_dir)


def infer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    # The gaps, their carries and the row counts all read the series.
    return S.infer_frequency(cut_lineage(series_from(spark, data_dir)))


def fill_gaps_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fill_forward(regular_10min(spark, data_dir))


def fill_gaps_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular series with estimates in their gaps that rest on the readings around them."""
    return fill_smoothed(regular_10min(spark, data_dir))


def fill_gaps_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fill_zero(regular_10min(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.holdout_split(regular_10min(spark, data_dir), 24)


def context_10min(spark: SparkSession, data_dir: str, context_length: int = 512) -> DataFrame:
    """Last ``context_length`` filled 10-minute values per item."""
    buckets = S.bucket_means(series_from(spark, data_dir), S.TEN_MINUTES)
    return S.tail_context(buckets, context_length, S.TEN_MINUTES)


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return context_10min(spark, data_dir, 512)


def build_padded_context(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context_10min(spark, data_dir, 512)
    return ctx.select("item_id", "last_timestamp", S.pad_left("values", 512).alias("values"))


def scale_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.scale_context(context_10min(spark, data_dir, 512))


def filled_train_part(regular: DataFrame, prediction_length: int = 24) -> DataFrame:
    """Train rows of the holdout split, filled within each item."""
    split = S.holdout_split(regular, prediction_length)
    train = split.where(F.col("split") == "train").drop("split")
    return S.fill_forward(train)


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    train = filled_train_part(regular_10min(spark, data_dir), 24)
    return S.training_windows(train, lags=144, prediction_length=24, stride=6)


def future_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    ser = cut_lineage(series_from(spark, data_dir))
    return S.future_index(ser, S.infer_frequency(ser), 24)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_profile(series_from(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.gap_runs(regular_10min(spark, data_dir), S.TEN_MINUTES)


def data_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_completeness(regular_10min(spark, data_dir))


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages landing over an hour after they were measured, per item and day."""
    distinct = tables.telemetry(spark, data_dir).dropDuplicates(["reading_id"])
    wall = wall_clock("ts_text")
    off = offset_seconds("ts_text")
    zoned = distinct.select(
        S.clean_item_id("turbine_id").alias("item_id"), wall.alias("wall"),
        off.alias("off"), "received_at").where(F.col("wall").isNotNull() & F.col("off").isNotNull())
    instant = F.timestamp_add("SECOND", -F.col("off"), F.col("wall"))
    delay = F.timestamp_diff("SECOND", instant, F.col("received_at"))
    return (zoned.select("item_id", F.to_date("wall").alias("day"), delay.alias("delay"))
            .groupBy("item_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("delay") > 3600).alias("late"),
                 F.max("delay").alias("max_delay_seconds")))


def wall_clock_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series keys reached by two or more distinct messages."""
    distinct = tables.telemetry(spark, data_dir).dropDuplicates(["reading_id"])
    keyed = (S.keyed_readings(distinct).where(F.col("timestamp").isNotNull())
             .withColumn("zone", zone_suffix("ts_text")))
    return (keyed.groupBy("item_id", "timestamp")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("zone").alias("offsets"),
                 F.max(F.struct("received_at", "reading_id")).alias("w"))
            .where(F.col("readings") >= 2)
            .select("item_id", "timestamp", "readings", "offsets",
                    F.col("w.reading_id").alias("winner")))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """5th, 50th and 95th percentiles of power per item from a mergeable
    sketch (``percentile_approx``): partial sketches are built before the
    shuffle, so a very long series never sits whole in one task."""
    ser = series_from(spark, data_dir)
    q = F.percentile_approx("target", [0.05, 0.5, 0.95], 10000)
    return (ser.where(F.col("target").isNotNull()).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("item_id", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def publish_series(series: DataFrame, path: str) -> DataFrame:
    """Write a series table partitioned by month ('YYYY-MM'), replacing only
    the months present in ``series``; rerunning gives the same data set."""
    dated = series.withColumn("month", F.date_format("timestamp", "yyyy-MM"))
    # Days spread a month of a very long series over several tasks.
    (dated.repartition("month", "item_id", F.to_date("timestamp")).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("month").parquet(path))
    return series.sparkSession.read.parquet(path).select("item_id", "timestamp", "target", "month")


def publish_series_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    path = shared_folder(spark, "series_dataset")
    return publish_series(series_from(spark, data_dir), path)


def receipt_cutoff(readings: DataFrame) -> datetime | None:
    """Midpoint between the first and last received_at, floored to the second;
    None without readings."""
    row = readings.agg(F.min("received_at").alias("a"), F.max("received_at").alias("b")).first()
    if row["a"] is None:
        return None
    return (row["a"] + (row["b"] - row["a"]) / 2).replace(microsecond=0)


def upsert_series_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series table from the first half of receipts, merge the rest.

    Returns one row per key whose winner came from the later batch.
    """
    readings = tables.telemetry(spark, data_dir)
    cut = F.lit(receipt_cutoff(readings)).cast("timestamp_ntz")
    store = SeriesStore(spark, shared_folder(spark, "series_store"))
    store.merge(readings.where(F.col("received_at") < cut), 0)
    store.merge(readings.where(F.col("received_at") >= cut), 1)
    return store.changes(1)


# ------------------------------------------------------------------ DuckDB SQL
# Independent statements of what the jobs above return, in DuckDB SQL over the
# input tables registered as views by name; the tests compare both.

WALL_CLOCK_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"
PARSED_TIME_SQL = (f"TRY_CAST(regexp_extract(trim(ts_text), '{WALL_CLOCK_RE}', 1) || ' ' || "
                   f"regexp_extract(trim(ts_text), '{WALL_CLOCK_RE}', 2) AS TIMESTAMP)")
VALID_TIME_SQL = f"(regexp_matches(trim(ts_text), '{WALL_CLOCK_RE}') AND {PARSED_TIME_SQL} IS NOT NULL)"

SERIES_SQL = f"""
SELECT item_id, ts AS timestamp, target FROM (
  SELECT upper(regexp_replace(turbine_id, '^\\s+|\\s+$', '', 'g')) AS item_id,
         {PARSED_TIME_SQL} AS ts,
         CASE WHEN isnan(active_power) OR active_power IN (99999, -99999) THEN NULL
              ELSE active_power END AS target,
         received_at, reading_id
  FROM scada_readings WHERE {VALID_TIME_SQL}
) QUALIFY row_number() OVER (PARTITION BY item_id, ts ORDER BY received_at DESC, reading_id DESC) = 1
"""

REGULAR_10MIN_SQL = f"""
WITH s AS ({SERIES_SQL}),
b AS (SELECT item_id, time_bucket(INTERVAL '10 minutes', timestamp) AS timestamp,
             avg(target) AS target FROM s GROUP BY 1, 2),
g AS (SELECT item_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL '10 minutes'))
             AS timestamp FROM b GROUP BY 1)
SELECT g.item_id, g.timestamp, b.target FROM g LEFT JOIN b USING (item_id, timestamp)
"""

DEDUPED_READINGS_SQL = "SELECT DISTINCT ON (reading_id) * FROM scada_readings"

QUARANTINED_READINGS_SQL = f"""
SELECT reading_id, turbine_id, ts_text, reason FROM (
  SELECT reading_id, turbine_id, ts_text,
         CASE WHEN ts_text IS NULL OR NOT {VALID_TIME_SQL} THEN 'bad_time'
              WHEN isnan(active_power) THEN 'nan_power'
              WHEN active_power IN (99999, -99999) THEN 'sentinel_power' END AS reason
  FROM ({DEDUPED_READINGS_SQL})
) WHERE reason IS NOT NULL
"""

FREQUENCY_SQL = f"""
WITH s AS ({SERIES_SQL}),
g AS (SELECT item_id, epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY item_id ORDER BY timestamp))
             AS gap FROM s),
c AS (SELECT item_id, gap::BIGINT AS gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY 1, 2),
st AS (SELECT item_id, gap AS step FROM c
       QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, gap) = 1),
irr AS (SELECT c.item_id, bool_or(c.gap % st.step <> 0) AS irregular FROM c JOIN st USING (item_id) GROUP BY 1),
p AS (SELECT item_id, count(*) AS n_points FROM s GROUP BY 1)
SELECT p.item_id, p.n_points, st.step AS step_seconds, coalesce(irr.irregular, false) AS irregular
FROM p LEFT JOIN st USING (item_id) LEFT JOIN irr USING (item_id)
"""

FILLED_FORWARD_SQL = f"""
WITH r AS ({REGULAR_10MIN_SQL})
SELECT item_id, timestamp,
       coalesce(target,
                last_value(target IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(target IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS target
FROM r
"""

FILLED_ZERO_SQL = f"SELECT item_id, timestamp, coalesce(target, 0.0) AS target FROM ({REGULAR_10MIN_SQL})"

HOLDOUT_SPLIT_SQL = f"""
SELECT item_id, timestamp, target,
       CASE WHEN row_number() OVER (PARTITION BY item_id ORDER BY timestamp DESC) <= 24
            THEN 'holdout' ELSE 'train' END AS split
FROM ({REGULAR_10MIN_SQL})
"""

CONTEXT_512_SQL = f"""
SELECT item_id, max(timestamp) AS last_timestamp, list(target ORDER BY timestamp) AS "values"
FROM (SELECT * FROM ({FILLED_FORWARD_SQL})
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY timestamp DESC) <= 512)
GROUP BY item_id
"""

SERIES_PROFILE_SQL = f"""
SELECT item_id, count(*) AS n_points, count(*) - count(target) AS n_null,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       min(target) AS min_target, max(target) AS max_target, avg(target) AS mean_target
FROM ({SERIES_SQL}) GROUP BY item_id
"""

GAP_RUNS_SQL = f"""
WITH n AS (SELECT item_id, timestamp,
                  (epoch(timestamp) / 600)::BIGINT
                  - row_number() OVER (PARTITION BY item_id ORDER BY timestamp) AS run
           FROM ({REGULAR_10MIN_SQL}) WHERE target IS NULL)
SELECT item_id, min(timestamp) AS gap_start, max(timestamp) AS gap_end, count(*) AS buckets
FROM n GROUP BY item_id, run
"""

DAILY_COMPLETENESS_SQL = f"""
SELECT item_id, CAST(timestamp AS DATE) AS day, count(*) AS buckets, count(target) AS filled,
       count(target) / count(*) AS share
FROM ({REGULAR_10MIN_SQL}) GROUP BY 1, 2
"""

LATE_READINGS_SQL = f"""
WITH d AS ({DEDUPED_READINGS_SQL}),
z AS (SELECT upper(regexp_replace(turbine_id, '^\\s+|\\s+$', '', 'g')) AS item_id,
             {PARSED_TIME_SQL} AS wall,
             regexp_extract(trim(ts_text), '{WALL_CLOCK_RE}', 3) AS zone, received_at
      FROM d WHERE {VALID_TIME_SQL}),
o AS (SELECT item_id, wall, received_at,
             CASE WHEN zone = 'Z' THEN 0
                  ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                       * (CAST(zone[2:3] AS INTEGER) * 3600 + CAST(zone[5:6] AS INTEGER) * 60) END AS off
      FROM z WHERE zone <> '')
SELECT item_id, CAST(wall AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE epoch(received_at) - (epoch(wall) - off) > 3600) AS late,
       max(epoch(received_at) - (epoch(wall) - off))::BIGINT AS max_delay_seconds
FROM o GROUP BY 1, 2
"""

COLLISIONS_SQL = f"""
WITH d AS ({DEDUPED_READINGS_SQL}),
k AS (SELECT upper(regexp_replace(turbine_id, '^\\s+|\\s+$', '', 'g')) AS item_id,
             {PARSED_TIME_SQL} AS timestamp,
             regexp_extract(trim(ts_text), '{WALL_CLOCK_RE}', 3) AS zone, received_at, reading_id
      FROM d WHERE {VALID_TIME_SQL}),
a AS (SELECT item_id, timestamp, count(*) AS readings, count(DISTINCT zone) AS offsets
      FROM k GROUP BY 1, 2 HAVING count(*) >= 2),
w AS (SELECT item_id, timestamp, reading_id AS winner FROM k
      QUALIFY row_number() OVER (PARTITION BY item_id, timestamp
                                 ORDER BY received_at DESC, reading_id DESC) = 1)
SELECT a.item_id, a.timestamp, a.readings, a.offsets, w.winner FROM a JOIN w USING (item_id, timestamp)
"""
