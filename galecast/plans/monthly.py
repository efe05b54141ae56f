"""Jobs over metered monthly energy: restatement resolution, gap checks and
calendar-month forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.forecaster import INTERVAL_LEVELS, NINE_LEVELS, seasonal_naive
from galecast.functions.timeparse import month_index, month_text
from galecast.operators import series as S
from galecast.sources import tables


def latest_reports(monthly: DataFrame) -> DataFrame:
    """One row per turbine and month: the latest report wins, ties to the
    larger energy (nulls lose); ``reports`` counts the restatements."""
    win = F.max(F.struct("reported_on", "energy_mwh")).alias("w")
    return (monthly.groupBy("turbine_id", "month").agg(win, F.count(F.lit(1)).alias("reports"))
            .select("turbine_id", "month", F.col("w.energy_mwh").alias("energy_mwh"), "reports",
                    F.col("w.reported_on").alias("reported_on")))


def latest_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_reports(tables.monthly_energy(spark, data_dir))


def monthly_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_reports(tables.monthly_energy(spark, data_dir)).withColumn(
        "idx", month_index("month"))
    per = latest.groupBy("turbine_id").agg(
        F.min("idx").alias("first"), F.max("idx").alias("last"),
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("energy_mwh").isNull()).alias("null_values"),
        F.collect_list("idx").alias("have"))
    all_months = F.sequence(F.col("first"), F.col("last"))
    missing = F.array_except(all_months, F.col("have"))
    return per.select(
        "turbine_id", month_text(F.col("first")).alias("first_month"),
        month_text(F.col("last")).alias("last_month"),
        (F.col("last") - F.col("first") + 1).cast("bigint").alias("expected"),
        F.col("present").cast("bigint").alias("present"),
        F.col("null_values").cast("bigint").alias("null_values"),
        F.transform(F.array_sort(missing), month_text).alias("missing"))


def filled_months(monthly: DataFrame) -> DataFrame:
    """Every calendar month from each turbine's first to last, filled forward
    (leading gaps back-filled). Columns: item_id, idx (running month), target."""
    latest = latest_reports(monthly).select(
        F.col("turbine_id").alias("item_id"), month_index("month").alias("idx"),
        F.col("energy_mwh").alias("target"))
    bounds = latest.groupBy("item_id").agg(F.min("idx").alias("a"), F.max("idx").alias("b"))
    grid = bounds.select("item_id", F.explode(F.sequence("a", "b")).alias("idx"))
    return S.fill_forward(grid.join(latest, ["item_id", "idx"], "left"), time="idx")


def monthly_forecast(monthly: DataFrame, levels: list[float]) -> tuple[DataFrame, DataFrame]:
    filled = filled_months(monthly)
    ctx = S.last_values(filled, 512, time="idx").withColumnRenamed("last_timestamp", "last_idx")
    return filled, seasonal_naive(ctx, "values", 12, 12, levels)


def explore_forecast_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history then 12 months of median and 80% band, as chart rows."""
    filled, fc = monthly_forecast(tables.monthly_energy(spark, data_dir), INTERVAL_LEVELS)
    first = filled.groupBy("item_id").agg(F.min("idx").alias("first"))
    hist = filled.join(first, "item_id").select(
        "item_id", (F.col("idx") - F.col("first")).cast("int").alias("idx"),
        month_text(F.col("idx")).alias("month"), F.col("target").alias("history"),
        *[F.lit(None).cast("double").alias(c) for c in ("low", "median", "high")])
    steps = fc.join(first, "item_id").select(
        "item_id", "first", "last_idx", F.inline(F.transform(
            "quantiles", lambda qs, i: F.struct(
                (i + 1).alias("step"), F.element_at(qs, 1).alias("low"),
                F.element_at(qs, 2).alias("median"), F.element_at(qs, 3).alias("high")))))
    fut = steps.select(
        "item_id", (F.col("last_idx") + F.col("step") - F.col("first")).cast("int").alias("idx"),
        month_text(F.col("last_idx") + F.col("step")).alias("month"),
        F.lit(None).cast("double").alias("history"), "low", "median", "high")
    return hist.unionByName(fut)


def monthly_energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fc = monthly_forecast(tables.monthly_energy(spark, data_dir), NINE_LEVELS)
    lv = F.array(*[F.lit(q) for q in NINE_LEVELS])
    rows = F.flatten(F.transform("quantiles", lambda qs, i: F.transform(
        qs, lambda v, j: F.struct((i + 1).alias("step"), F.element_at(lv, j + 1).alias("level"),
                                  v.alias("value"),
                                  F.element_at("mean", i + 1).alias("mean")))))
    out = fc.select("item_id", "last_idx", F.inline(rows))
    return out.select("item_id", "step", month_text(F.col("last_idx") + F.col("step")).alias("month"),
                      "level", "value", "mean")


# ------------------------------------------------------------------ DuckDB SQL
# Independent statements of what the jobs above return, in DuckDB SQL.

LATEST_REPORTS_SQL = """
SELECT turbine_id, month, energy_mwh, count(*) OVER (PARTITION BY turbine_id, month) AS reports,
       reported_on
FROM monthly_energy
QUALIFY row_number() OVER (PARTITION BY turbine_id, month
                           ORDER BY reported_on DESC, energy_mwh DESC NULLS LAST) = 1
"""

MONTHLY_GAPS_SQL = f"""
WITH l AS (SELECT turbine_id, month, energy_mwh,
                  CAST(month[1:4] AS INTEGER) * 12 + CAST(month[6:7] AS INTEGER) - 1 AS idx
           FROM ({LATEST_REPORTS_SQL})),
b AS (SELECT turbine_id, min(idx) AS a, max(idx) AS z, count(*) AS present,
             count(*) - count(energy_mwh) AS null_values FROM l GROUP BY 1),
m AS (SELECT turbine_id, unnest(generate_series(a, z)) AS idx FROM b),
miss AS (SELECT m.turbine_id,
                list(printf('%04d-%02d', m.idx // 12, m.idx % 12 + 1) ORDER BY m.idx) AS missing
         FROM m ANTI JOIN l USING (turbine_id, idx) GROUP BY 1)
SELECT b.turbine_id, printf('%04d-%02d', a // 12, a % 12 + 1) AS first_month,
       printf('%04d-%02d', z // 12, z % 12 + 1) AS last_month, (z - a + 1)::BIGINT AS expected,
       present::BIGINT AS present, null_values::BIGINT AS null_values,
       coalesce(miss.missing, []::VARCHAR[]) AS missing
FROM b LEFT JOIN miss USING (turbine_id)
"""


def _monthly_forecast_sql() -> str:
    from galecast.plans.forecasting import _forecast_sql, _last_values_sql
    filled = f"""
WITH l AS ({LATEST_REPORTS_SQL}),
m AS (SELECT turbine_id AS item_id, strptime(month || '-01', '%Y-%m-%d') AS timestamp,
             energy_mwh AS target FROM l),
g AS (SELECT item_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL '1 month'))
             AS timestamp FROM m GROUP BY 1)
SELECT g.item_id, g.timestamp,
       coalesce(m.target,
                last_value(m.target IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(m.target IGNORE NULLS) OVER (PARTITION BY g.item_id ORDER BY g.timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS target
FROM g LEFT JOIN m USING (item_id, timestamp)
"""
    fc = _forecast_sql(_last_values_sql(filled, 512), "1 month", 12, 12, NINE_LEVELS)
    return f"SELECT item_id, step, strftime(timestamp, '%Y-%m') AS month, level, value, mean FROM ({fc})"


MONTHLY_ENERGY_FORECAST_SQL = _monthly_forecast_sql()
