"""Each job against an independent DuckDB statement of its result."""

import os

import pytest

from compare import assert_same, duckdb_frame
from galecast.plans import exports, forecasting, monthly, preparation as prep, serving

CASES = [
    ("prepare_training_series", prep.prepare_training_series, prep.SERIES_SQL),
    ("dedupe_readings", prep.dedupe_readings, prep.DEDUPED_READINGS_SQL),
    ("quarantine_bad_readings", prep.quarantine_bad_readings, prep.QUARANTINED_READINGS_SQL),
    ("regularize_series", prep.regularize_series, prep.REGULAR_10MIN_SQL),
    ("infer_frequency", prep.infer_frequency, prep.FREQUENCY_SQL),
    ("fill_gaps_ffill", prep.fill_gaps_ffill, prep.FILLED_FORWARD_SQL),
    ("fill_gaps_zero", prep.fill_gaps_zero, prep.FILLED_ZERO_SQL),
    ("holdout_split", prep.holdout_split, prep.HOLDOUT_SPLIT_SQL),
    ("build_context", prep.build_context, prep.CONTEXT_512_SQL),
    ("series_profile", prep.series_profile, prep.SERIES_PROFILE_SQL),
    ("gap_report", prep.gap_report, prep.GAP_RUNS_SQL),
    ("data_completeness_daily", prep.data_completeness_daily, prep.DAILY_COMPLETENESS_SQL),
    ("late_readings_report", prep.late_readings_report, prep.LATE_READINGS_SQL),
    ("wall_clock_collisions", prep.wall_clock_collisions, prep.COLLISIONS_SQL),
    ("latest_monthly_energy", monthly.latest_monthly_energy, monthly.LATEST_REPORTS_SQL),
    ("monthly_gap_report", monthly.monthly_gap_report, monthly.MONTHLY_GAPS_SQL),
    ("monthly_energy_forecast", monthly.monthly_energy_forecast,
     monthly.MONTHLY_ENERGY_FORECAST_SQL),
    ("export_file_duplicates", exports.export_file_duplicates, exports.DUPLICATE_FILES_SQL),
    ("capacity_factor_daily", forecasting.capacity_factor_daily, forecasting.CAPACITY_FACTOR_SQL),
    ("hourly_power_interval", forecasting.hourly_power_interval, forecasting.HOURLY_INTERVAL_SQL),
    ("predict_quantiles", forecasting.predict_quantiles, forecasting.PREDICT_QUANTILES_SQL),
    ("predict_mean", forecasting.predict_mean, forecasting.PREDICT_MEAN_SQL),
    ("history_with_forecast", forecasting.history_with_forecast,
     forecasting.HISTORY_WITH_FORECAST_SQL),
    ("daily_energy_forecast", forecasting.daily_energy_forecast,
     forecasting.DAILY_ENERGY_FORECAST_SQL),
    ("site_hourly_forecast", forecasting.site_hourly_forecast,
     forecasting.SITE_HOURLY_FORECAST_SQL),
    ("detect_season", forecasting.detect_season, forecasting.SEASON_SQL),
    ("backtest_rmse", forecasting.backtest_rmse, forecasting.BACKTEST_RMSE_SQL),
    ("interval_coverage", forecasting.interval_coverage, forecasting.INTERVAL_COVERAGE_SQL),
    ("validate_requests", serving.validate_requests, serving.REQUEST_ERRORS_SQL),
    ("request_errors_by_client", serving.request_errors_by_client,
     serving.REQUEST_ERRORS_BY_CLIENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, medium, name, job, sql):
    assert_same(job(spark, medium).toPandas(), duckdb_frame(medium, sql))


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row copy of the tables")
    assert_same(job(spark, odd).toPandas(), duckdb_frame(odd, sql))
