import json
import random
import time

import pytest

from galecast.functions.requests import parse_bodies
from galecast.plans.serving import score_requests

BODIES = {
    "flat": '{"series": [10, 20, 30, 40, 50], "prediction_length": 3}',
    "flat_float": '{"series": [10.0, 20.0, 30.0, 40.0, 50.0], "prediction_length": 3}',
    "nested": '{"prediction_length": 3, "series": [[10.0, 20.0, 30.0, 40.0, 50.0]]}',
    "nested_int": '{\n  "series": [[10, 20, 30, 40, 50]],\n  "prediction_length": 3\n}',
    "batch": '{"series": [[1, 2], [5, 5]]}',
    "instances": '{"instances": [1, 2, 3, 4]}',
    "upper": '{"Series": [1, 2, 3]}',
    "bad": '{bad',
    "array": '[1, 2, 3]',
    "null_series": '{"series": null}',
    "text_series": '{"series": "x"}',
    "mixed": '{"series": [1, [2]]}',
    "non_number": '{"series": [1, "a"]}',
    "empty": '{"series": []}',
    "empty_inner": '{"series": [[]]}',
    "ragged": '{"series": [[1, 2], [3]]}',
    "gaps": '{"series": [1, null, 3], "model": "bäse"}',
    "pl_null": '{"series": [1, 2], "prediction_length": null}',
    "pl_zero": '{"series": [1, 2], "prediction_length": 0}',
    "pl_frac": '{"series": [1, 2], "prediction_length": 2.5}',
    "pl_big": '{"series": [1, 2], "prediction_length": 5000}',
    "pl_text": '{"series": [1, 2], "prediction_length": "12"}',
    "pl_max": '{"series": [1, 2], "prediction_length": 1024}',
}

ERRORS = {
    "flat": None, "flat_float": None, "nested": None, "nested_int": None, "batch": None,
    "instances": "missing_series", "upper": "missing_series", "bad": "invalid_json",
    "array": "invalid_json", "null_series": "invalid_series", "text_series": "invalid_series",
    "mixed": "invalid_series", "non_number": "invalid_series", "empty": "empty_series",
    "empty_inner": "empty_series", "ragged": "ragged_series", "gaps": None,
    "pl_null": "invalid_prediction_length", "pl_zero": "invalid_prediction_length",
    "pl_frac": "invalid_prediction_length", "pl_big": "invalid_prediction_length",
    "pl_text": "invalid_prediction_length", "pl_max": None,
}


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(list(BODIES.items()), "request_id string, body string")


def test_validation_codes(requests):
    got = {r["request_id"]: r["error"] for r in parse_bodies(requests).collect()}
    assert got == ERRORS


def test_parsed_shapes(requests):
    got = {r["request_id"]: (r["series"], r["prediction_length"])
           for r in parse_bodies(requests).collect()}
    assert got["flat"] == ([[10.0, 20.0, 30.0, 40.0, 50.0]], 3)
    assert got["batch"] == ([[1.0, 2.0], [5.0, 5.0]], 3)
    assert got["ragged"] == ([[1.0, 2.0], [3.0]], 3)
    assert got["mixed"][0] is None and got["pl_frac"][1] is None
    assert got["pl_zero"][1] == 0


def test_mean_responses(requests):
    got = {r["request_id"]: r for r in score_requests(requests, mean_only=True).collect()}
    for key in ("flat", "flat_float", "nested", "nested_int"):
        assert json.loads(got[key]["response"])["forecast"] == [pytest.approx([60, 70, 80])]
    assert json.loads(got["batch"]["response"])["forecast"] == [pytest.approx([3, 4, 5]),
                                                                pytest.approx([5, 5, 5])]
    # [1, null, 3] is filled to [1, 1, 3] before forecasting.
    assert json.loads(got["gaps"]["response"])["forecast"] == [pytest.approx([4, 5, 6])]
    assert got["bad"]["response"] is None and got["bad"]["error"] == "invalid_json"


def test_full_response_shape(requests):
    got = {r["request_id"]: r for r in score_requests(requests).collect()}
    quantiles, mean = json.loads(got["batch"]["response"])["forecast"]
    assert len(quantiles) == 2 and len(quantiles[0]) == 3 and len(quantiles[0][0]) == 9
    assert mean == [pytest.approx([3, 4, 5]), pytest.approx([5, 5, 5])]
    q, m = json.loads(got["pl_max"]["response"])["forecast"]
    assert len(m[0]) == 1024


def test_whole_text_must_be_one_object(spark):
    # Made-up bodies: text behind the object, repeated keys, brackets that do not match.
    bodies = {'{"series":[1,2]} x': "invalid_json", '{"series":[1,2]}]': "invalid_json", '{"series":[1,2]}}': "invalid_json",
              '{"series":[1,2]},{"a":1}': "invalid_json", '{"series":[1,2]},"a":1': "invalid_json", "": "invalid_json",
              ' {"series":[1,2]}\n': None, '{"series":[1,2],"note":"a","note":"b"}': None}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r["body"]: r["error"] for r in parse_bodies(df).collect()} == bodies


def test_long_series_with_gaps_and_values_beyond_float32(spark):
    """One null in a long series costs no more than one pass; huge values keep answers finite."""
    rng = random.Random(3)
    long = [None, *(rng.random() for _ in range(60000)), None, 5.0, None]
    bodies = [("long", json.dumps({"series": long})), ("huge", '{"series": [1e39, -1e300, 2.0]}')]
    df = spark.createDataFrame(bodies, "request_id string, body string")
    start = time.monotonic()
    found = {r["request_id"]: json.loads(r["response"]) for r in score_requests(df).collect()}
    assert time.monotonic() - start < 20
    quantiles, mean = found["huge"]["forecast"]
    assert all(isinstance(v, float) and abs(v) < 1e40 for v in [*mean[0], *sum(quantiles[0], [])])
    filled = list(long)
    for i, value in enumerate(long):
        filled[i] = value if value is not None else (filled[i - 1] if i else long[1])
    want = [r["response"] for r in score_requests(spark.createDataFrame(
        [("x", json.dumps({"series": filled}))], "request_id string, body string")).collect()]
    assert json.loads(want[0]) == found["long"]
