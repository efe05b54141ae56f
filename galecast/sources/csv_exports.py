"""Parsing landed turbine CSV files held as whole-file text.

Each file's first line is its header: a blank first cell names the time
column and the other cells name measures, in any order. Values are matched
by header name, never by position. Lines are split and parsed with built-in
string functions (one exploded row per line), so files of any number spread
over all executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galecast.functions.timeparse import wall_clock

# Header names of the measures and the columns they become.
MEASURES = {"ActivePower": "active_power", "WindMs": "wind_ms", "GenRpm": "gen_rpm",
            "AirTempC": "air_temp_c"}

READINGS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in MEASURES.values()],
])

QUARANTINE = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


# <turbine_id>/<exported_at>_<export_id>.csv, with exported_at as 20250315T224552.000000
FILE_PATH_PATTERN = r"([^/]+)/(\d{8}T\d{6}\.\d{6})_(\d+)\.csv$"


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files in storage, one row each, with what their names say about them.

    Files lie in a folder per turbine and are named by the time and number of the
    export: ``WT-001/20250315T224552.000000_17.csv``. Files with other names are left
    out. Bodies stay text, so every file is read by its own header.
    """
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))

    def part(i: int) -> F.Column:
        return F.regexp_extract("path", FILE_PATH_PATTERN, i)

    files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
             .text(folder, wholetext=True).select(path.alias("path"), F.col("value").alias("body")))
    return files.where(F.col("path").rlike(FILE_PATH_PATTERN)).select(
        part(3).cast("bigint").alias("export_id"), part(1).alias("turbine_id"),
        F.col("path").alias("file_name"),
        F.to_timestamp_ntz(part(2), F.lit("yyyyMMdd'T'HHmmss.SSSSSS")).alias("exported_at"), "body")


def first_deliveries(exports: DataFrame) -> DataFrame:
    """Files without later copies: of equal bodies of one turbine the first export stays."""
    first = F.min(F.struct("exported_at", "export_id", "file_name", "body")).alias("f")
    return (exports.groupBy("turbine_id", F.sha2("body", 256), F.octet_length("body")).agg(first)
            .select("f.export_id", "turbine_id", "f.file_name", "f.exported_at", "f.body"))


def number(text: F.Column) -> F.Column:
    """A decimal number, or null for empty cells, NA tokens and other text."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def file_lines(exports: DataFrame) -> DataFrame:
    """One row per non-empty data line with its file's header and line number.

    The body is split and the header parsed once per file, in a projection
    below the explode; lines carry the small header array, never the body.
    """
    arr = F.split(F.col("body"), "\n")
    header = F.transform(
        F.split(F.regexp_replace(F.element_at(arr, 1), "\r$", ""), ",", -1), lambda h: F.trim(h))
    files = exports.select("export_id", "turbine_id", "file_name", "exported_at",
                           header.alias("header"), arr.alias("__lines"))
    lines = files.select("export_id", "turbine_id", "file_name", "exported_at", "header",
                         F.posexplode("__lines").alias("pos", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    data = lines.where((F.col("pos") > 0) & (F.length("line") > 0))
    return data.withColumn("line_number", (F.col("pos") + 1).cast("int"))


def parse_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed files -> (typed readings, quarantined lines).

    Readings hold one row per (item_id, timestamp): a file delivered again
    adds nothing, and where files disagree the later ``exported_at`` wins,
    ties to the larger ``export_id``.
    """
    lines = file_lines(first_deliveries(exports))
    fields = F.split("line", ",", -1)
    lines = lines.withColumn("fields", fields)
    ok_count = F.size("fields") == F.size("header")

    def cell(name: str) -> F.Column:
        # The value under header ``name`` (first occurrence), null when absent.
        pos = F.array_position("header", name)
        return F.when(ok_count & (pos > 0), F.element_at("fields", pos.cast("int")))

    # The time column is the one whose header cell is blank.
    parsed = lines.withColumn("timestamp", wall_clock(cell("")))
    reason = (F.when(~ok_count, "field_count")
              .when(F.col("timestamp").isNull(), "bad_time"))
    parsed = parsed.withColumn("reason", reason)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "export_id", "file_name", "line_number", "line", "reason")
    good = parsed.where(F.col("reason").isNull()).select(
        F.col("turbine_id").alias("item_id"), "timestamp", "exported_at", "export_id",
        "line_number", *[number(cell(k)).alias(v) for k, v in MEASURES.items()])
    order = F.struct("exported_at", "export_id", "line_number",
                     *[F.col(v) for v in MEASURES.values()])
    win = good.groupBy("item_id", "timestamp").agg(F.max(order).alias("w"))
    readings = win.select("item_id", "timestamp", *[F.col("w." + v).alias(v)
                                                    for v in MEASURES.values()])
    return readings, quarantine
