"""Typed access to the input tables.

Every table is read with a declared schema: the columns a job needs must be
present in the files (a missing column is an error, not a column of nulls),
and each is cast to its declared type. Only the declared columns are
selected, so Parquet scans read just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TELEMETRY = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("turbine_id", T.StringType()),
    T.StructField("ts_text", T.StringType()),
    T.StructField("active_power", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("rotor_rpm", T.DoubleType()),
    T.StructField("ambient_temp", T.DoubleType()),
    T.StructField("yaw_deg", T.DoubleType()),
    T.StructField("pitch_deg", T.DoubleType()),
    T.StructField("gearbox_temp", T.DoubleType()),
    T.StructField("generator_temp", T.DoubleType()),
    T.StructField("reactive_power", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CSV_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("turbine_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TURBINES = T.StructType([
    T.StructField("turbine_id", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("model_code", T.StringType()),
    T.StructField("rated_kw", T.DoubleType()),
    T.StructField("hub_height_m", T.DoubleType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("decommissioned_on", T.DateType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("tz_name", T.StringType()),
    T.StructField("capacity_mw", T.DoubleType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("responded_at", T.TimestampNTZType()),
])

MODELS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("levels", T.ArrayType(T.DoubleType())),
    T.StructField("offsets", T.ArrayType(T.DoubleType())),
    T.StructField("config", T.StringType()),
])

SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("turbine_id", T.StringType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("vib_rms", T.DoubleType()),
    T.StructField("gearbox_temp", T.DoubleType()),
    T.StructField("oil_temp", T.DoubleType()),
    T.StructField("power_dev", T.DoubleType()),
    T.StructField("rpm_std", T.DoubleType()),
    T.StructField("hours_since_service", T.DoubleType()),
])

MONTHLY_ENERGY = T.StructType([
    T.StructField("turbine_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("energy_mwh", T.DoubleType()),
    T.StructField("reported_on", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "scada_readings": TELEMETRY,
    "csv_exports": CSV_EXPORTS,
    "turbines": TURBINES,
    "sites": SITES,
    "forecast_requests": REQUESTS,
    "forecast_responses": RESPONSES,
    "base_models": MODELS,
    "train_samples": SAMPLES,
    "monthly_energy": MONTHLY_ENERGY,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select and cast ``df`` to ``schema``; raise if a declared column is absent."""
    present = {f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table with its declared schema (see ``SCHEMAS``)."""
    schema = schema or SCHEMAS[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scada_readings")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_responses")


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_energy")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_samples")


def csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_exports")


def turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turbines")


def stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_models")
