"""Physical plans: the shapes that matter at scale."""

import pytest

from galecast.plans import forecasting, preparation, serving
from galecast.plans.preparation import series_from


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_scoring_stays_in_the_jvm(spark, small):
    plan = plan_of(serving.score_requests(serving.distinct_requests(spark, small)))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # One shuffle: removing redelivered requests.
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_prunes_columns(spark, small):
    df = series_from(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<reading_id:bigint,turbine_id:string,ts_text:string," \
           "active_power:double" in text
    for unused in ("wind_speed", "rotor_rpm", "status", "reactive_power"):
        assert unused not in text


def test_context_trims_before_shuffle(spark, small):
    df = forecasting.hourly_power_interval(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan


@pytest.mark.parametrize("job", [forecasting.hourly_power_interval, forecasting.predict_quantiles,
                                 preparation.regularize_series, preparation.fill_gaps_ffill])
def test_telemetry_is_scanned_once(spark, small, job):
    assert plan_of(job(spark, small)).count("FileScan") == 1


def test_frequency_reads_a_stored_series(spark, small):
    # The series is materialised by one earlier job; the telemetry is not read again.
    assert "FileScan" not in plan_of(preparation.infer_frequency(spark, small))
