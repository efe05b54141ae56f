"""Reports on the request log: latency and changes between model versions."""

import datetime as dt
import json

import numpy as np
import pytest

from compare import assert_same, duckdb_frame
from galecast.operators.models import ModelNotFound
from galecast.plans import serving
from galecast.sources import tables

SENT = dt.datetime(2024, 3, 1, 9, 30)


def test_latency_takes_the_first_response(spark):
    # Made-up log: 20 requests answered after 1..20 s, one answered twice, one never.
    asked = [(f"r{i}", "c", SENT) for i in range(1, 21)] + [("none", "d", SENT)]
    answered = [(i, f"r{i}", SENT + dt.timedelta(seconds=i)) for i in range(1, 21)]
    answered += [(99, "r1", SENT + dt.timedelta(hours=2)), (100, "unknown", SENT)]
    got = sorted(map(tuple, serving.request_latency(
        spark.createDataFrame(asked, "request_id string, client_id string, sent_at timestamp_ntz"),
        spark.createDataFrame(answered, tables.RESPONSES)).collect()))
    hour = SENT.replace(minute=0)
    assert got == [("c", hour, 20, 20, 10.5, 19.0, 20.0), ("d", hour, 1, 0, None, None, None)]


def test_latency_matches_duckdb(spark, medium):
    got = serving.request_latency_by_client(spark, medium).toPandas()
    assert_same(got, duckdb_frame(medium, serving.REQUEST_LATENCY_SQL))


def model(spark, version, weights, intercept):
    rows = [("m", version, h, weights, intercept * h, [0.5], [0.0], "{}") for h in (1, 2)]
    return spark.createDataFrame(rows, tables.MODELS)


def test_replay_compares_mean_forecasts(spark):
    bodies = {"a": {"series": [[2, None, 4], [None, None, None]], "prediction_length": 2},
              "b": {"series": [10, 30], "prediction_length": 1},
              "long": {"series": [1], "prediction_length": 3}}
    requests = spark.createDataFrame(
        [(k, "long" if k == "long" else "c", SENT, json.dumps(v)) for k, v in bodies.items()],
        tables.REQUESTS)
    new, old = model(spark, 2, [0.0, 1.0], 0.0), model(spark, 1, [1.0, 0.0], 1.0)
    got = serving.answer_changes(requests, new, old).collect()

    def change(x, h):
        s = np.mean(np.abs(x))
        return abs(x[1] - (x[0] + s * h)) / s

    want = [change([2, 4], 1), change([2, 4], 2), change([10, 30], 1)]
    assert len(got) == 1 and (got[0]["client_id"], got[0]["requests"], got[0]["points"]) == ("c", 2, 3)
    assert got[0]["mean_change"] == pytest.approx(np.mean(want))
    assert got[0]["max_change"] == pytest.approx(max(want))


def test_replay_needs_two_versions(spark, small):
    with pytest.raises(ModelNotFound):
        serving.replay_requests_by_version(spark, small, "no-such-model")


def parses(df):
    """How often the plan of a query parses a body."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")


def test_statistics_parse_each_body_once(spark, small):
    assert parses(serving.request_stats(spark, small)) == 1
    assert parses(serving.normalize_request_batches(spark, small)) == 1


def test_replay_parses_each_body_once(spark, small):
    assert parses(serving.replay_requests_by_version(spark, small)) == 1
