"""Reading series from headered CSV files in storage.

The training files are headered CSV whose first header cell is blank: that
unnamed first column holds the time. Every column is read as text (no schema
inference: inference would shift ``+02:00`` times to another clock and turn
columns with ``NA`` cells into strings), then the series columns are typed
explicitly: the time keeps its written clock, the target becomes a double
with missing-value tokens made null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.timeparse import wall_clock
from galecast.sources.csv_exports import number


def read_series_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Headered CSV files -> all columns as strings, the column without a name
    renamed ``timestamp``. Files must share one header (order included)."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(uri)
    # Spark names a column without a header after its place.
    unnamed = [c for i, c in enumerate(raw.columns) if c.strip() in ("", f"_c{i}")]
    return raw.withColumnRenamed(unnamed[0], "timestamp") if unnamed else raw


def assign_item_id(df: DataFrame, value_or_column: str | Column) -> DataFrame:
    """Tag rows with a series id: a constant string, or a Column."""
    col = value_or_column if isinstance(value_or_column, Column) else F.lit(value_or_column)
    return df.withColumn("item_id", col.cast("string"))


def select_series_columns(df: DataFrame, time_col: str, target: str) -> DataFrame:
    """Keep the id, the time (renamed ``timestamp``) and the target column."""
    missing = [c for c in ("item_id", time_col, target) if c not in df.columns]
    if missing:
        raise ValueError(f"missing series columns: {', '.join(missing)}")
    return df.select("item_id", F.col(time_col).alias("timestamp"), F.col(target).alias("target"))


def to_series_frame(df: DataFrame) -> DataFrame:
    """Typed series table from text columns ``item_id, timestamp, target``.

    Times keep their written clock (offsets dropped, never applied); rows
    whose time does not parse are left out; the target is a double, with
    empty cells, NA tokens and NaN made null. A null id is an error.
    Repeated keys are merged by the bucketing operators downstream.
    """
    typed = df.select(
        F.when(F.col("item_id").isNull(), F.raise_error(F.lit("series id is null")))
        .otherwise(F.col("item_id")).alias("item_id"),
        wall_clock(F.col("timestamp").cast("string")).alias("timestamp"),
        number(F.col("target").cast("string")).alias("target"))
    return typed.where(F.col("timestamp").isNotNull())
