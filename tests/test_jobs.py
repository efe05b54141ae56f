"""Every job runs on the odd-row tables and returns its documented columns."""

import os

import pytest

from galecast.plans import classifier, exports, forecasting, models, monthly, preparation, serving

JOBS = {
    preparation: {
        "build_padded_context": ["item_id", "last_timestamp", "values"],
        "scale_context": ["item_id", "scale", "scaled"],
        "training_windows": ["item_id", "origin", "past", "future"],
        "future_timestamps": ["item_id", "step", "position", "timestamp"],
        "approx_power_quantiles": ["item_id", "n", "p05", "p50", "p95"],
        "publish_series_dataset": ["item_id", "timestamp", "target", "month"],
        "upsert_series_corrections": ["item_id", "timestamp", "action", "old_target", "new_target"],
    },
    forecasting: {
        "hourly_power_interval": ["item_id", "step", "timestamp", "low", "median", "high"],
        "predict_quantiles": ["item_id", "step", "level", "value"],
        "predict_mean": ["item_id", "step", "mean"],
        "history_with_forecast": ["item_id", "timestamp", "kind", "actual", "low", "median", "high"],
        "site_hourly_forecast": ["site_id", "step", "timestamp", "low", "median", "high"],
        "daily_energy_forecast": ["item_id", "step", "day", "low", "median", "high"],
        "forecast_all_turbines": ["item_id", "step", "timestamp", "level", "value", "mean"],
        "prediction_interval": ["item_id", "step", "timestamp", "low", "median", "high"],
        "export_forecast_json": ["item_id", "body"],
        "build_request_bodies": ["request_id", "body"],
        "backtest_rmse": ["item_id", "n", "rmse"],
        "interval_coverage": ["item_id", "n", "inside", "coverage"],
        "rolling_origin_backtest": ["item_id", "origin", "n", "rmse"],
        "approx_interval_forecast": ["item_id", "step", "timestamp", "mean", "low", "median", "high"],
    },
    monthly: {
        "explore_forecast_chart": ["item_id", "idx", "month", "history", "low", "median", "high"],
        "monthly_energy_forecast": ["item_id", "step", "month", "level", "value", "mean"],
    },
    serving: {
        "parse_requests": ["request_id", "series", "prediction_length"],
        "validate_requests": ["request_id", "error"],
        "normalize_request_batches": ["request_id", "series_index", "prediction_length", "values"],
        "serve_requests_batch": ["request_id", "error", "response"],
        "serve_requests_mean_only": ["request_id", "error", "response"],
        "request_stats": ["request_id", "batch_size", "series_length", "prediction_length",
                          "first_steps", "response_bytes"],
        "request_errors_by_client": ["client_id", "error", "requests"],
        "score_requests_with_model": ["request_id", "error", "response"],
    },
    models: {
        "predict_from_stored_model": ["item_id", "step", "timestamp", "level", "value", "mean"],
        "load_latest_model": ["model_id", "version", "step", "weights", "intercept", "levels",
                              "offsets", "config"],
        "save_model_version": ["model_id", "version", "step", "weights", "intercept", "levels",
                               "offsets", "config"],
        "compare_model_versions": ["item_id", "version", "n", "rmse"],
    },
    exports: {
        "ingest_csv_exports": ["item_id", "timestamp", "active_power", "wind_ms", "gen_rpm",
                               "air_temp_c"],
        "predict_multivariate": ["item_id", "measure", "step", "timestamp", "level", "value", "mean"],
    },
    classifier: {
        "export_labelled_csv": ["sample_id", "line"],
        "load_labelled_csv": ["label"] + [f"feature{i}" for i in range(1, 7)],
    },
}
CASES = [(m, name, cols) for m, jobs in JOBS.items() for name, cols in jobs.items()]


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row copy of the tables")
    return path


@pytest.mark.parametrize("module,name,cols", CASES, ids=[c[1] for c in CASES])
def test_job_runs(spark, odd, module, name, cols):
    df = getattr(module, name)(spark, odd)
    assert df.columns == cols
    df.collect()


def test_model_load_rules(spark, odd):
    rows = models.load_latest_model(spark, odd).collect()
    assert {r["version"] for r in rows} == {2} and sorted(r["step"] for r in rows) == list(range(1, 25))
    from galecast.operators.models import ModelNotFound
    with pytest.raises(ModelNotFound):
        models.load_latest_model(spark, odd, "no-such-model")


def test_save_model_version_twice(spark, odd):
    rows = models.save_model_version(spark, odd).collect()
    assert sorted({(r["model_id"], r["version"]) for r in rows}) == [("copy-hourly", 1),
                                                                    ("copy-hourly", 2)]
    assert len(rows) == 48
