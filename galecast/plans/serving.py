"""Request scoring jobs: JSON forecast requests in, JSON responses out.

The service's per-request hooks (parse, validate, predict, format) become
one narrow projection over a table or stream of request bodies: no shuffle
apart from removing redelivered requests, and a bad body becomes an error
code on its row instead of a failed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.forecaster import NINE_LEVELS, let
from galecast.functions.linear import add_forecasts, fit_context, mean_abs, pack_model
from galecast.functions.requests import (forecast_batch, full_response, mean_response,
                                         normalized_series, parse_bodies, valid_requests)
from galecast.functions.timeparse import bucket_start
from galecast.operators.models import ModelNotFound, select_model
from galecast.operators.series import HOUR
from galecast.session import shared_folder
from galecast.sources import tables

BASE_MODEL = "base-10min"


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id: redeliveries repeat the whole row."""
    return tables.requests(spark, data_dir).dropDuplicates(["request_id"])


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_bodies(distinct_requests(spark, data_dir)).select(
        "request_id", "series", "prediction_length")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_bodies(distinct_requests(spark, data_dir)).select("request_id", "error")


def normalize_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = valid_requests(parse_bodies(distinct_requests(spark, data_dir)), "request_id", "prediction_length", "series")
    return ok.select("request_id", "prediction_length",
                     F.posexplode(normalized_series(F.col("series"))).alias("series_index", "v")
                     ).select("request_id", "series_index", "prediction_length",
                              F.col("v").cast("array<float>").alias("values"))


def score_parsed(parsed: DataFrame, mean_only: bool = False) -> DataFrame:
    """Forecast each valid request (training-free, season 1, nine levels)."""
    valid = F.col("error").isNull()
    fc = forecast_batch(normalized_series(F.col("series")), F.col("prediction_length"),
                        NINE_LEVELS, season=1)
    scored = parsed.withColumn("__fc", F.when(valid, fc))
    response = (mean_response(F.col("__fc.mean")) if mean_only
                else full_response(F.col("__fc.quantiles"), F.col("__fc.mean")))
    return scored.withColumn("response", F.when(valid, response))


def score_requests(requests: DataFrame, mean_only: bool = False,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Requests (``request_id``, ``body``) -> ``request_id, error, response`` and
    the columns to ``keep``."""
    return score_parsed(parse_bodies(requests), mean_only).select(
        "request_id", "error", "response", *keep)


def serve_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table and append the responses to a response table."""
    out = shared_folder(spark, "responses")
    score_requests(distinct_requests(spark, data_dir)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def serve_requests_mean_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_requests(distinct_requests(spark, data_dir), mean_only=True)


def request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the service logs per valid request, as columns."""
    scored = score_parsed(parse_bodies(distinct_requests(spark, data_dir)))
    first = F.element_at(F.col("__fc.quantiles"), 1)
    return valid_requests(
        scored,
        "request_id",
        F.size("series").alias("batch_size"),
        F.size(F.element_at("series", 1)).alias("series_length"),
        "prediction_length",
        F.slice(first, 1, 3).alias("first_steps"),
        F.octet_length("response").cast("bigint").alias("response_bytes"))


def request_errors_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = parse_bodies(distinct_requests(spark, data_dir))
    return checked.groupBy("client_id", "error").agg(F.count(F.lit(1)).alias("requests"))


def score_with_model(requests: DataFrame, model_rows: DataFrame,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Score requests with one stored linear model version.

    The model (steps x lags numbers) travels with the code of the tasks; a horizon beyond
    its stored steps is an ``invalid_prediction_length`` error.
    """
    model = pack_model(model_rows).first()
    parsed = parse_bodies(requests)
    too_long = F.col("error").isNull() & (F.col("prediction_length") > len(model["steps"]))
    parsed = parsed.withColumn("error", F.when(too_long, "invalid_prediction_length")
                               .otherwise(F.col("error")))
    valid = F.col("error").isNull()
    series = F.when(valid, normalized_series(F.col("series"))).alias("series")
    scored = add_forecasts(parsed.select("request_id", "error", "prediction_length", series, *keep), {"__fc": model})
    response = full_response(F.transform("__fc", lambda f: f["quantiles"]),
                             F.transform("__fc", lambda f: f["mean"]))
    return scored.select("request_id", "error", F.when(valid, response).alias("response"), *keep)


def score_requests_with_model(spark: SparkSession, data_dir: str,
                              model_id: str = BASE_MODEL) -> DataFrame:
    model = select_model(tables.stored_models(spark, data_dir), model_id).cache()
    return score_with_model(distinct_requests(spark, data_dir), model)


def request_latency(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Seconds to the first response per client and hour of sending.

    Takes distinct requests and the response log, in which a request may have several
    responses or none.
    """
    first = responses.groupBy("request_id").agg(F.min("responded_at").alias("responded_at"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("responded_at")) / 1e6
    answered = requests.join(first, "request_id", "left").select(
        "client_id", bucket_start("sent_at", HOUR).alias("hour"), seconds.alias("s"))
    return answered.groupBy("client_id", "hour").agg(
        F.count(F.lit(1)).alias("requests"), F.count("s").alias("answered"),
        F.avg("s").alias("mean_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY s)").alias("p95_seconds"),
        F.max("s").alias("max_seconds"))


def request_latency_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast the service answered each client, hour by hour, and what it left out."""
    return request_latency(distinct_requests(spark, data_dir).select(
        "request_id", "client_id", "sent_at"), tables.responses(spark, data_dir))


def answer_changes(requests: DataFrame, new_model: DataFrame, old_model: DataFrame) -> DataFrame:
    """How much answers would change between two stored model versions, per client.

    A change is the distance between the mean forecasts of one step, divided by the mean
    size of the series' recent values, so that large and small series count alike.
    """
    new, old = [pack_model(rows).first() for rows in (new_model, old_model)]
    # Filling leaves nulls only in series without any value.
    known = F.filter(normalized_series(F.col("series")), lambda s: F.element_at(s, 1).isNotNull())
    valid = valid_requests(parse_bodies(requests), "client_id", "prediction_length", known.alias("series"),
                           where=F.col("prediction_length") <= len(new["steps"]))
    both = add_forecasts(valid, {"new": new, "old": old})

    def changes(s: F.Column, i: F.Column) -> F.Column:
        return let(mean_abs(fit_context(s, new["lags"])), lambda scale: F.zip_with(
            F.get("new", i)["mean"], F.get("old", i)["mean"], lambda a, b: F.abs(a - b) / scale))

    per_request = both.select("client_id", F.flatten(F.transform("series", changes)).alias("c"))
    total = F.aggregate("c", F.lit(0.0), lambda a, x: a + x)
    sums = per_request.select("client_id", F.size("c").alias("points"), total.alias("total"),
                              F.array_max("c").alias("largest"))
    points = F.sum("points")
    return sums.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"), points.alias("points"),
        F.when(points > 0, F.sum("total") / points).alias("mean_change"),
        F.max("largest").alias("max_change"))


def replay_requests_by_version(spark: SparkSession, data_dir: str,
                               model_id: str = BASE_MODEL) -> DataFrame:
    """What switching to the newest model version would change for each client."""
    models = tables.stored_models(spark, data_dir).where(F.col("model_id") == model_id).cache()
    newest = [r["version"] for r in models.select("version").distinct()
              .orderBy(F.desc("version")).limit(2).collect()]
    if len(newest) < 2:
        raise ModelNotFound(f"comparing versions of {model_id!r} takes two stored ones")
    return answer_changes(distinct_requests(spark, data_dir),
                          *[models.where(F.col("version") == v) for v in newest])


# ------------------------------------------------------------------ DuckDB SQL
# Independent statement of ``validate_requests`` with DuckDB's JSON functions.

REQUEST_ERRORS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id,
                  CASE WHEN json_valid(body) THEN body END AS j
           FROM forecast_requests),
p AS (SELECT request_id, j,
             coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
             coalesce(list_contains(json_keys(j), 'series'), false) AS has_s,
             json_type(json_extract(j, '$.series')) AS st,
             list_transform(json_extract(j, '$.series[*]'), lambda x: json_type(x)) AS et,
             list_transform(json_extract(j, '$.series[*]'),
                            lambda x: list_transform(json_extract(x, '$[*]'), lambda y: json_type(y)))
                 AS it,
             coalesce(list_contains(json_keys(j), 'prediction_length'), false) AS has_p,
             json_type(json_extract(j, '$.prediction_length')) AS pt,
             json_extract_string(j, '$.prediction_length') AS pv
      FROM r),
c AS (SELECT *,
             st = 'ARRAY' AND len(list_filter(et, lambda t: t NOT IN
                 ('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE', 'NULL'))) = 0 AS flat_ok,
             st = 'ARRAY' AND len(et) > 0 AND len(list_filter(et, lambda t: t <> 'ARRAY')) = 0
                 AND len(list_filter(it, lambda xs: len(list_filter(xs, lambda t: t NOT IN
                     ('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE', 'NULL'))) > 0)) = 0
                 AS nested_ok
      FROM p)
SELECT request_id,
       CASE WHEN NOT is_obj THEN 'invalid_json'
            WHEN NOT has_s THEN 'missing_series'
            WHEN NOT (flat_ok OR nested_ok) THEN 'invalid_series'
            WHEN len(et) = 0 OR (nested_ok AND len(list_filter(it, lambda xs: len(xs) = 0)) > 0)
                THEN 'empty_series'
            WHEN nested_ok AND len(list_distinct(list_transform(it, lambda xs: len(xs)))) > 1
                THEN 'ragged_series'
            WHEN has_p AND (pt NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(pv AS BIGINT) IS NULL
                            OR TRY_CAST(pv AS BIGINT) < 1 OR TRY_CAST(pv AS BIGINT) > 1024)
                THEN 'invalid_prediction_length'
       END AS error
FROM c
"""

REQUEST_ERRORS_BY_CLIENT_SQL = f"""
SELECT f.client_id, v.error, count(*) AS requests
FROM ({REQUEST_ERRORS_SQL}) v
JOIN (SELECT DISTINCT ON (request_id) request_id, client_id FROM forecast_requests) f USING (request_id)
GROUP BY 1, 2
"""

# DuckDB statement of ``request_latency_by_client``.
REQUEST_LATENCY_SQL = """
WITH q AS (SELECT DISTINCT request_id, client_id, sent_at FROM forecast_requests),
a AS (SELECT request_id, min(responded_at) AS t FROM forecast_responses GROUP BY 1),
l AS (SELECT client_id, date_trunc('hour', sent_at) AS hour,
             date_diff('microsecond', sent_at, t) / 1e6 AS s
      FROM q LEFT JOIN a USING (request_id)),
r AS (SELECT *, count(s) OVER (PARTITION BY client_id, hour) AS n,
             count(s) OVER (PARTITION BY client_id, hour ORDER BY s) AS upto FROM l)
SELECT client_id, hour, count(*) AS requests, count(s) AS answered, avg(s) AS mean_seconds,
       min(s) FILTER (WHERE upto * 100 >= n * 95) AS p95_seconds, max(s) AS max_seconds
FROM r GROUP BY 1, 2
"""
