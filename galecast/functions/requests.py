"""Forecast request bodies: parsing, validation and response text.

A request body is a JSON object with ``series`` (a flat list of numbers or a
list of such lists) and an optional integer ``prediction_length`` (3 when
absent). Bodies are parsed once into a VARIANT; JSON types are checked with
``schema_of_variant`` so text such as ``"12"`` never passes as a number, and
a bad body yields an error code instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.functions.forecaster import NINE_LEVELS, forward_fill_array, naive_forecast

DEFAULT_PREDICTION_LENGTH = 3
MAX_PREDICTION_LENGTH = 1024
LARGEST_FLOAT = 3.4028234663852886e38
SERVING_CONTEXT = 512

_NUMBER = r"(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|VOID)"
FLAT_SHAPE = rf"^ARRAY<{_NUMBER}>$"
NESTED_SHAPE = rf"^ARRAY<ARRAY<{_NUMBER}>>$"

# Error codes, in the order they are checked.
ERRORS = ["invalid_json", "missing_series", "invalid_series", "empty_series",
          "ragged_series", "invalid_prediction_length"]


def _with_json(df: DataFrame, body: Column, name: str) -> DataFrame:
    """Add the JSON value that makes up the whole text as a variant; null if there is none.

    The parser itself stops after the first value, so the body is put into an array, in
    front of its own checksum: text behind the value moves the checksum or cuts it off.
    Of repeated keys the last one counts.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.crc32(body).cast("string"), F.lit("]")))
    # The session decides on repeated keys at the time when a column is resolved.
    conf, setting = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    out = df.withColumn(name, inside)
    conf.set(setting, before)
    whole = F.try_variant_get(name, "$[1]", "bigint") == F.crc32(body)
    return out.withColumn(name, F.when(whole, F.variant_get(name, "$[0]", "variant")))


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``series array<array<double>>``, ``prediction_length int`` and
    ``error string`` (null for a valid request) to each row."""
    out = _with_json(df, F.col(body), "__v")
    v = F.col("__v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    sv = F.variant_get(v, "$.series", "variant")
    shape = F.schema_of_variant(sv)
    flat = F.when(shape.rlike(FLAT_SHAPE), F.try_variant_get(v, "$.series", "array<double>"))
    nested = F.when(shape.rlike(NESTED_SHAPE),
                    F.try_variant_get(v, "$.series", "array<array<double>>"))
    nested = F.when(~F.exists(nested, lambda s: s.isNull()), nested)
    series = F.when(is_object, F.coalesce(F.when(flat.isNotNull(), F.array(flat)), nested))

    pv = F.variant_get(v, "$.prediction_length", "variant")
    pl = (F.when(pv.isNull(), F.lit(DEFAULT_PREDICTION_LENGTH))
          .when(F.schema_of_variant(pv) == "BIGINT",
                F.try_variant_get(v, "$.prediction_length", "int")))
    out = (out.withColumn("series", series)
           .withColumn("prediction_length", F.when(is_object, pl))
           .withColumn("__has_series", is_object & sv.isNotNull())
           .withColumn("__has_pl", is_object & pv.isNotNull()))
    s = F.col("series")
    p = F.col("prediction_length")
    error = (F.when(~is_object, "invalid_json")
             .when(~F.col("__has_series"), "missing_series")
             .when(s.isNull(), "invalid_series")
             .when((F.size(s) == 0) | F.exists(s, lambda x: F.size(x) == 0), "empty_series")
             .when(F.exists(s, lambda x: F.size(x) != F.size(F.element_at(s, 1))), "ragged_series")
             .when(F.col("__has_pl") & (p.isNull() | (p < 1) | (p > MAX_PREDICTION_LENGTH)),
                   "invalid_prediction_length"))
    return out.withColumn("error", error).drop("__v", "__has_series", "__has_pl")


def valid_requests(parsed: DataFrame, *columns: Column | str, where: Column | None = None) -> DataFrame:
    """The columns of the valid requests, of those only the ones that also meet ``where``.

    One struct or none is unpacked for each row. A filter would move in front of the parser, which
    would then parse a body again for every mention of its parts.
    """
    valid = F.col("error").isNull() if where is None else F.col("error").isNull() & where
    return parsed.select(F.inline(F.when(valid, F.array(F.struct(*columns)))))


def normalized_series(series: Column) -> Column:
    """Round every value to float32 and fill nulls forward (leading nulls
    back-filled) within each series; all-null series stay null. Values beyond
    the range of float32 become its largest or smallest number, so that no
    forecast is infinite."""
    def in_range(x: Column) -> Column:
        return F.when(x > LARGEST_FLOAT, LARGEST_FLOAT).when(x < -LARGEST_FLOAT, -LARGEST_FLOAT).otherwise(x)

    as_float = F.transform(series, lambda s: F.transform(s, in_range).cast("array<float>").cast("array<double>"))
    return F.transform(as_float, forward_fill_array)


def tail(values: Column, length: int) -> Column:
    """The last ``length`` elements of an array (all when shorter)."""
    return F.slice(values, F.greatest(F.lit(1), F.size(values) - (length - 1)),
                   F.lit(length))


def forecast_batch(series: Column, horizon: Column, levels: list[float] | None = None,
                   season: int = 1, context_length: int = SERVING_CONTEXT) -> Column:
    """Training-free forecasts for every series of a batch, in batch order:
    ``struct(mean [series][step], quantiles [series][step][level])``."""
    levels = NINE_LEVELS if levels is None else levels
    per = F.transform(series, lambda s: naive_forecast(tail(s, context_length), season,
                                                       horizon, levels))
    return F.struct(F.transform(per, lambda f: f["mean"]).alias("mean"),
                    F.transform(per, lambda f: f["quantiles"]).alias("quantiles"))


def full_response(quantiles: Column, mean: Column) -> Column:
    """``{"forecast": [quantiles, mean]}``: the two parts differ in depth, so
    each is rendered by ``to_json`` and the texts are joined."""
    return F.concat(F.lit('{"forecast": ['), F.to_json(quantiles), F.lit(", "),
                    F.to_json(mean), F.lit("]}"))


def mean_response(mean: Column) -> Column:
    """``{"forecast": mean}`` with one list of point forecasts per series."""
    return F.concat(F.lit('{"forecast": '), F.to_json(mean), F.lit("}"))
