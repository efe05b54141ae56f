"""Jobs over landed CSV exports: ingestion, duplicate files, multivariate forecasts,
and the training job that starts from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.forecaster import INTERVAL_LEVELS
from galecast.functions.timeparse import bucket_start
from galecast.operators import series as S
from galecast.operators.forecast import quantile_forecast
from galecast.operators.joint import contexts, fit_jointly, forecast_jointly, regular_measures, standardised
from galecast.operators.models import ModelTable
from galecast.plans.models import CSV_MODEL, HORIZON, train_model
from galecast.session import cut_lineage, shared_folder
from galecast.sources import sinks, tables
from galecast.sources.csv_exports import MEASURES, parse_exports, read_export_files
from galecast.sources.series_csv import (assign_item_id, read_series_csv, select_series_columns,
                                         to_series_frame)

JOINT_MODEL = "joint-10min"
JOINT_LAGS = 24


def ingest(exports: DataFrame, out: str) -> DataFrame:
    """Parse landed files, write readings and quarantine under ``out``."""
    readings, quarantine = parse_exports(exports)
    sinks.write_table(quarantine, f"{out}/quarantine")
    return sinks.write_keyed(readings, f"{out}/readings", ["item_id", "timestamp"])


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(tables.csv_exports(spark, data_dir), shared_folder(spark, "csv_ingest"))


def export_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose bodies are byte-for-byte equal, first delivery kept.

    Files are grouped by a SHA-256 digest and length of the body, so the
    shuffle carries a fixed-size key instead of whole file texts.
    """
    ex = tables.csv_exports(spark, data_dir)
    key = F.concat_ws(":", F.sha2("body", 256), F.octet_length("body").cast("string"))
    grouped = ex.groupBy(key.alias("k")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("exported_at", "export_id")).alias("first"),
        F.sort_array(F.collect_list("export_id")).alias("ids"))
    return (grouped.where(F.col("copies") >= 2)
            .select(F.col("first.export_id").alias("kept_id"),
                    F.array_remove("ids", F.col("first.export_id")).alias("duplicate_ids"),
                    "copies"))


def predict_multivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (item, measure) is its own series: 10-minute means, filled,
    last 512 buckets, training-free forecast (season 144, 24 steps)."""
    readings, _ = parse_exports(tables.csv_exports(spark, data_dir))
    cols = list(MEASURES.values())
    long = readings.unpivot(["item_id", "timestamp"], cols, "measure", "target")
    buckets = (long.withColumn("timestamp", bucket_start("timestamp", S.TEN_MINUTES))
               .groupBy("item_id", "measure", "timestamp").agg(F.avg("target").alias("target")))
    ctx = S.tail_context(buckets, 512, S.TEN_MINUTES, key=["item_id", "measure"])
    return quantile_forecast(ctx, ["item_id", "measure"], season=144, horizon=24,
                             levels=INTERVAL_LEVELS, step_seconds=S.TEN_MINUTES)


def forecast_measures_jointly(spark: SparkSession, data_dir: str, model_table: str | None = None) -> DataFrame:
    """Power, wind, rotor speed and temperature of each turbine, each forecast from all of them.

    Part 'holdout' forecasts each turbine's last 24 buckets from those before, part 'next' the
    24 buckets after the last. The model is stored as a new version; the holdout RMSE of each
    measure goes to the table ``holdout_rmse`` beside it.
    """
    out = shared_folder(spark, "joint_forecast")
    readings, _ = parse_exports(tables.csv_exports(spark, data_dir))
    measures = list(MEASURES.values())
    grid = cut_lineage(regular_measures(readings, measures))
    model, report = fit_jointly(grid, measures, JOINT_MODEL, JOINT_LAGS, HORIZON)
    report.write.parquet(f"{out}/holdout_rmse")
    table = ModelTable(spark, model_table or f"{out}/models")
    stored = table.load(JOINT_MODEL, table.save(model, JOINT_MODEL))

    before = S.holdout_split(grid, HORIZON).where(F.col("split") == "train").drop("split")
    parts = [contexts(standardised(rows, measures), measures, JOINT_LAGS).withColumn("part", F.lit(part))
             for part, rows in (("holdout", before), ("next", grid))]
    return forecast_jointly(parts[0].unionByName(parts[1]), stored, ["item_id", "part"])


def regular_power(readings: DataFrame) -> DataFrame:
    """Parsed readings -> active power on a 10-minute grid."""
    series = readings.select("item_id", "timestamp", F.col("active_power").alias("target"))
    return S.regularize(series, S.TEN_MINUTES)


def series_from_file(spark: SparkSession, uri: str, item_id: str, target: str) -> DataFrame:
    """The series in a headered CSV file (or several) of one turbine."""
    tagged = assign_item_id(read_series_csv(spark, uri), item_id)
    return to_series_frame(select_series_columns(tagged, "timestamp", target))


def fine_tune_from_files(spark: SparkSession, folder: str, table: ModelTable, base_model: str,
                         out: str, time_limit: float = 100.0) -> DataFrame:
    """CSV files in storage and a stored base model -> the base model's next version.

    Parsed readings, malformed lines and the holdout RMSE per turbine go to ``out``.
    Raises ``ModelNotFound`` before reading any file if the base model is missing.
    """
    base = table.load(base_model)
    config = {"base_model": base_model, "base_version": int(base.first()["version"])}
    regular = regular_power(ingest(read_export_files(spark, folder), out))
    return train_model(regular, table, base_model, time_limit, report_path=f"{out}/holdout_rmse",
                       prior_model=base, extra_config=config)


def train_forecaster_from_csv(spark: SparkSession, data_dir: str, model_table: str | None = None,
                              time_limit: float = 100.0) -> DataFrame:
    """Landed files -> series -> fitted 'csv-10min' forecaster, stored as a new version."""
    out = shared_folder(spark, "train_from_csv")
    regular = regular_power(ingest(tables.csv_exports(spark, data_dir), out))
    table = ModelTable(spark, model_table or f"{out}/models")
    return train_model(regular, table, CSV_MODEL, time_limit, report_path=f"{out}/holdout_rmse")


# ------------------------------------------------------------------ DuckDB SQL
# Independent statement of ``export_file_duplicates`` in DuckDB SQL.

DUPLICATE_FILES_SQL = """
WITH r AS (SELECT export_id, body,
                  row_number() OVER (PARTITION BY body ORDER BY exported_at, export_id) AS rn,
                  count(*) OVER (PARTITION BY body) AS copies
           FROM csv_exports)
SELECT max(export_id) FILTER (WHERE rn = 1) AS kept_id,
       list(export_id ORDER BY export_id) FILTER (WHERE rn > 1) AS duplicate_ids,
       max(copies) AS copies
FROM r WHERE copies >= 2 GROUP BY body
"""
