"""Job results against plain pandas and numpy computations on the prepared series."""

import json

import numpy as np
import pandas as pd
import pytest

from galecast.functions.forecaster import NINE_LEVELS
from galecast.operators.models import ModelTable
from galecast.plans import classifier, exports, forecasting, models, monthly, preparation, serving
from galecast.plans.preparation import series_from
from galecast.sources import tables
from galecast.sources.csv_exports import parse_exports
from test_forecaster import brute_force


@pytest.fixture(scope="module")
def series(spark, small):
    pdf = series_from(spark, small).toPandas().sort_values(["item_id", "timestamp"])
    return {item: g.set_index("timestamp")["target"].astype(float) for item, g in pdf.groupby("item_id")}


def filled(s, step, **kw):
    return s.resample(step, **kw).mean().ffill().bfill()


def own_step(s):
    gaps = pd.Series(s.index).diff().dropna().dt.total_seconds()
    counts = gaps.value_counts()
    return int(min(g for g in counts.index if counts[g] == counts.max()))


def close(got, want):
    """Equal numbers, a null or NaN on both sides included."""
    got = [np.nan if v is None else v for v in got]
    return np.allclose(got, want, rtol=1e-6, atol=1e-6, equal_nan=True)


def test_padded_context(spark, small, series):
    for r in preparation.build_padded_context(spark, small).collect():
        values = filled(series[r["item_id"]], "10min").to_numpy()[-512:]
        assert close(r["values"], np.concatenate([np.full(512 - len(values), np.nan), values]))


def test_forecasts_at_own_step(spark, small, series):
    """The forecast table, its interval and its JSON form hold the same numbers."""
    want = {}
    for item, s in series.items():
        step = own_step(s)
        values = filled(s, f"{step}s", origin=s.index[0])
        mean, q = brute_force(values.to_numpy()[-512:], 1, 24, NINE_LEVELS)
        want[item] = values.index[-1], step, mean, q
    rows = forecasting.forecast_all_turbines(spark, small).collect()
    assert len(rows) == len(want) * 24 * 9
    for r in rows:
        last, step, mean, q = want[r["item_id"]]
        assert r["timestamp"] == last + pd.Timedelta(seconds=step * r["step"])
        i = NINE_LEVELS.index(round(r["level"], 1))
        assert close([r["mean"], r["value"]], [mean[r["step"] - 1], q[r["step"] - 1][i]])
    for r in forecasting.prediction_interval(spark, small).collect():
        q = want[r["item_id"]][3][r["step"] - 1]
        assert close([r["low"], r["median"], r["high"]], [q[0], q[4], q[8]])
    for r in forecasting.export_forecast_json(spark, small).collect():
        quantiles, mean = json.loads(r["body"])["forecast"]
        assert np.allclose(mean[0], want[r["item_id"]][2]) and np.allclose(
            quantiles[0], want[r["item_id"]][3])
    for r in preparation.future_timestamps(spark, small).collect():
        s = series[r["item_id"]]
        assert r["position"] == len(s) - 1 + r["step"]
        assert r["timestamp"] == s.index[-1] + pd.Timedelta(seconds=r["step"] * want[r["item_id"]][1])


def test_request_bodies(spark, small, series):
    for r in forecasting.build_request_bodies(spark, small).collect():
        body = json.loads(r["body"])
        assert body["prediction_length"] == 24
        assert np.allclose(body["series"], filled(series[r["request_id"]], "1h").to_numpy()[-48:])


def test_rolling_backtest(spark, small, series):
    errors = {}
    for item, s in series.items():
        hours = s.resample("1h").mean()
        for origin in range(1, 8):
            if len(hours) <= 24 * origin:  # nothing before the held-out day
                errors[item, origin] = np.array([])
                continue
            history = hours.iloc[:-24 * origin].ffill().bfill().to_numpy()[-512:]
            actual = hours.iloc[len(hours) - 24 * origin:][:24].to_numpy()
            mean, _ = brute_force(history, 24, 24, [0.5])
            errors[item, origin] = (np.array(mean) - actual)[~np.isnan(actual)]
    for origin in range(1, 8):
        errors[None, origin] = np.concatenate([e for (i, o), e in errors.items() if o == origin])
    got = forecasting.rolling_origin_backtest(spark, small).collect()
    assert len(got) == len(errors)
    for r in got:
        e = errors[r["item_id"], r["origin"]]
        assert r["n"] == len(e) and close([r["rmse"]], [np.sqrt(np.mean(e ** 2)) if len(e) else np.nan])


def test_stored_model_forecast_and_comparison(spark, small, series):
    stored = models.tables.stored_models(spark, small).where("model_id = 'base-10min'").toPandas()
    versions = {v: g.sort_values("step") for v, g in stored.groupby("version")}

    def forecast(values, version):
        rows = versions[version]
        lags = len(rows["weights"].iloc[0])
        x = np.concatenate([np.full(max(0, lags - len(values)), values[0]), values[-lags:]])
        s = np.abs(x).mean() or 1.0
        return s * (np.stack(rows["weights"]) @ (x / s) + rows["intercept"].to_numpy()), s, rows

    for r in models.predict_from_stored_model(spark, small).collect():
        mean, s, rows = forecast(filled(series[r["item_id"]], "10min").to_numpy(), max(versions))
        step = rows.iloc[r["step"] - 1]
        offset = step["offsets"][list(step["levels"]).index(r["level"])]
        assert close([r["mean"], r["value"]], [mean[r["step"] - 1], mean[r["step"] - 1] + s * offset])
    for r in models.compare_model_versions(spark, small).where("item_id IS NOT NULL").collect():
        grid = series[r["item_id"]].resample("10min").mean()
        mean, _, _ = forecast(grid.iloc[:-24].ffill().bfill().to_numpy(), r["version"])
        e = (mean[:24] - grid.iloc[-24:].to_numpy())
        e = e[~np.isnan(e)]
        assert r["n"] == len(e) and close([r["rmse"]], [np.sqrt(np.mean(e ** 2))])


def test_approximate_quantiles_are_near_exact_ones(spark, small, series):
    for r in preparation.approx_power_quantiles(spark, small).collect():
        values = np.sort(series[r["item_id"]].dropna().to_numpy())
        assert r["n"] == len(values)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            below, above = (np.quantile(values, q - 0.01, method="lower"),
                            np.quantile(values, q + 0.01, method="higher"))
            assert below <= r[name] <= above


def test_published_months(spark, small, series):
    got = preparation.publish_series_dataset(spark, small).toPandas()
    assert len(got) == sum(map(len, series.values()))
    assert (got["timestamp"].dt.strftime("%Y-%m") == got["month"].astype(str)).all()
    for item, g in got.groupby("item_id"):
        assert close(g.sort_values("timestamp")["target"], series[item].to_numpy())


def test_corrections_against_two_plain_tables(spark, small):
    readings = preparation.tables.telemetry(spark, small)
    raw = preparation.S.keyed_readings(readings).toPandas().dropna(subset=["timestamp"])
    low, high = (f(readings.toPandas()["received_at"]) for f in (min, max))
    cut = (low + (high - low) / 2).floor("s")

    def table(rows):
        ordered = rows.sort_values(["received_at", "reading_id"])
        return ordered.drop_duplicates(["item_id", "timestamp"], keep="last").set_index(
            ["item_id", "timestamp"])

    first, merged = table(raw[raw["received_at"] < cut]), table(raw)
    late = merged[merged["received_at"] >= cut]
    got = preparation.upsert_series_corrections(spark, small).toPandas().set_index(
        ["item_id", "timestamp"]).sort_index()
    late = late.sort_index()
    assert got.index.equals(late.index)
    assert (got["action"] == np.where(late.index.isin(first.index), "update", "insert")).all()
    assert close(got["new_target"], late["target"]) and close(
        got["old_target"], first["target"].reindex(late.index))


def test_request_statistics_and_normalised_series(spark, small):
    parsed = {r["request_id"]: r for r in serving.parse_requests(spark, small).collect()}
    for r in serving.request_stats(spark, small).collect():
        p = parsed[r["request_id"]]
        assert (r["batch_size"], r["series_length"]) == (len(p["series"]), len(p["series"][0]))
        assert len(r["first_steps"]) == min(3, p["prediction_length"])
    for r in serving.normalize_request_batches(spark, small).collect():
        raw = pd.Series(parsed[r["request_id"]]["series"][r["series_index"]], dtype="float64")
        assert close(r["values"], raw.astype("float32").ffill().bfill().to_numpy())


def test_interval_from_whole_history(spark, small, series):
    """The mean is exact; each residual quantile lies within a hundredth of its rank."""
    rows = forecasting.approx_interval_forecast(spark, small).collect()
    assert len(rows) == len(series) * 24
    for r in rows:
        hourly = filled(series[r["item_id"]], "1h")
        y = hourly.to_numpy()
        season = 24 if len(y) > 24 else 1
        mean, _ = brute_force(y, 24, 24, [0.5])
        assert r["timestamp"] == hourly.index[-1] + pd.Timedelta(hours=r["step"])
        assert close([r["mean"]], [mean[r["step"] - 1]])
        residuals = np.sort(y[season:] - y[:-season])
        if not len(residuals):
            continue
        spread = np.sqrt((r["step"] - 1) // season + 1)
        for name, q in (("low", 0.1), ("median", 0.5), ("high", 0.9)):
            place, slack = q * (len(residuals) - 1), 0.01 * len(residuals) + 1
            least = residuals[max(0, int(np.ceil(place - slack)))]
            most = residuals[min(len(residuals) - 1, int(place + slack))]
            offset = (r[name] - r["mean"]) / spread + residuals.mean()
            assert least - 1e-6 <= offset <= most + 1e-6


def test_measures_of_csv_exports(spark, small):
    readings, _ = parse_exports(tables.csv_exports(spark, small))
    pdf = readings.toPandas().set_index("timestamp").sort_index()
    want = {}
    for item, own in pdf.groupby("item_id"):
        for measure in ("active_power", "wind_ms", "gen_rpm", "air_temp_c"):
            values = filled(own[measure].astype(float), "10min")
            want[item, measure] = values.index[-1], brute_force(values.to_numpy()[-512:], 144, 24, [0.1, 0.5, 0.9])
    rows = exports.predict_multivariate(spark, small).collect()
    assert len(rows) == len(want) * 24 * 3
    for r in rows:
        last, (mean, q) = want[r["item_id"], r["measure"]]
        assert r["timestamp"] == last + pd.Timedelta(minutes=10 * r["step"])
        assert close([r["mean"], r["value"]], [mean[r["step"] - 1], q[r["step"] - 1][[0.1, 0.5, 0.9].index(r["level"])]])


def test_monthly_chart(spark, small):
    reports = tables.monthly_energy(spark, small).toPandas()
    reports["energy_mwh"] = reports["energy_mwh"].astype(float)
    latest = reports.sort_values(["reported_on", "energy_mwh"], na_position="first").groupby(["turbine_id", "month"]).tail(1)
    rows = {(r["item_id"], r["idx"]): r for r in monthly.explore_forecast_chart(spark, small).collect()}
    count = 0
    for item, own in latest.groupby("turbine_id"):
        months = pd.PeriodIndex(own["month"].astype(str).str[:7], freq="M")
        y = pd.Series(own["energy_mwh"].to_numpy(), months).sort_index()
        y = y.reindex(pd.period_range(y.index[0], y.index[-1], freq="M")).ffill().bfill()
        _, q = brute_force(y.to_numpy()[-512:], 12, 12, [0.1, 0.5, 0.9])
        count += len(y) + 12
        for i in range(len(y) + 12):
            r = rows[item, i]
            assert r["month"] == str(y.index[0] + i)
            band = [r["low"], r["median"], r["high"]]
            assert (close([r["history"]], [y.iloc[i]]) and band == [None] * 3 if i < len(y)
                    else r["history"] is None and close(band, q[i - len(y)]))
    assert len(rows) == count


def test_forecaster_by_metric_and_baseline(spark, small, series, tmp_path):
    """Scores of the stored winners, and of repeating the last value, by numpy."""
    contexts, actual = {}, {}
    for item, s in series.items():
        regular = s.resample("10min").mean()
        train = regular[:-24].ffill().bfill()
        if train.notna().any():
            past = train.to_numpy()[-144:]
            contexts[item] = np.concatenate([np.full(144 - len(past), past[0]), past])
            actual[item] = regular[-24:].to_numpy()
    known = {item: ~np.isnan(y) for item, y in actual.items()}
    y = np.concatenate([actual[i][known[i]] for i in actual])

    def scores(forecast):
        """Of a function from a context to the mean and the nine quantiles of each step."""
        means, quantiles = zip(*(forecast(contexts[i]) for i in actual))
        mean = np.concatenate([m[known[i]] for i, m in zip(actual, means)])
        off = y[:, None] - np.concatenate([q[known[i]] for i, q in zip(actual, quantiles)])
        levels = np.array(NINE_LEVELS)
        loss = 2 * np.maximum(levels * off, (levels - 1) * off)
        return [np.sqrt(np.mean((mean - y) ** 2)), np.abs(mean - y).mean(), loss.sum() / (9 * np.abs(y).sum())]

    naive = scores(lambda x: (np.full(24, x[-1]), np.full((24, 9), x[-1])))
    got = {r["eval_metric"]: r for r in models.train_forecaster_by_metric(spark, small, str(tmp_path / "models")).collect()}
    table = ModelTable(spark, str(tmp_path / "models"))
    for i, metric in enumerate(("RMSE", "MAE", "WQL")):
        steps = sorted(table.load("fleet-10min", i + 1).collect(), key=lambda r: r["step"])
        assert json.loads(steps[0]["config"])["eval_metric"] == metric

        def stored(x, steps=steps):
            scale = np.abs(x).mean() or 1.0
            mean = np.array([scale * (np.dot(r["weights"], x / scale) + r["intercept"]) for r in steps])
            return mean, mean[:, None] + scale * np.array([r["offsets"] for r in steps])

        row = got[metric]
        assert row["n"] == len(y)
        assert close([row["rmse"], row["mae"], row["wql"], row["naive"]], [*scores(stored), naive[i]])
        name = metric.lower()
        assert row[name] == min(r[name] for r in got.values())
    with pytest.raises(ValueError):
        models.train_forecaster_by_metric(spark, small, metrics=("R2",))

    rows = {r["item_id"]: r for r in models.baseline_comparison(spark, small).collect()}
    assert set(rows) == {*series, None}
    assert rows[None]["n"] == len(y)
    assert close([rows[None]["rmse_model"], rows[None]["rmse_naive"]], [got["RMSE"]["rmse"], naive[0]])
    for item, own in actual.items():
        if known[item].any():
            assert close([rows[item]["rmse_naive"]], [np.sqrt(np.nanmean((own - contexts[item][-1]) ** 2))])


def test_classifier_evaluation(spark, small):
    samples = classifier.as_csv_features(tables.samples(spark, small).where("label is not null"))
    model = classifier.train(samples.where("sample_id % 5 <> 0"))
    scored = classifier.score(model, samples.where("sample_id % 5 = 0"), ["sample_id", "label"]).toPandas()
    label, p = scored["label"].to_numpy(), scored["probability"].to_numpy()
    good, bad = p[label == 1][:, None], p[label == 0][None, :]
    want = [len(p), label.sum(), (good > bad).mean() + (good == bad).mean() / 2, ((p > 0.5) == (label == 1)).mean(),
            -np.log(np.where(label == 1, p, 1 - p)).mean()]
    assert close(list(classifier.fault_classifier_evaluation(spark, small).first()), want)


def test_calibrated_interval(spark, small, series):
    """Margins from forecasts of the last seven days, each from the hours before it."""
    plain = {(r["item_id"], r["step"]): r for r in forecasting.hourly_power_interval(spark, small).collect()}
    found = forecasting.calibrated_power_interval(spark, small).collect()
    assert len(found) == len(plain)
    margins = {}
    for item, s in series.items():
        hours, scores = s.resample("h").mean(), []
        for origin in range(1, 8):
            history, held = hours[:-24 * origin], hours[len(hours) - 24 * origin:len(hours) - 24 * (origin - 1)]
            if len(hours) < 24 * origin or not history.notna().any():
                continue
            _, quantiles = brute_force(history.ffill().bfill().to_numpy()[-512:], 24, 24, [0.1, 0.5, 0.9])
            scores += [max(q[0] - y, y - q[2]) for q, y in zip(quantiles, held) if not np.isnan(y)]
        n = len(scores)
        margins[item] = (sorted(scores)[min(n, -(-4 * (n + 1) // 5)) - 1] if n else None, n)
    for r in found:
        margin, n = margins[r["item_id"]]
        p = plain[r["item_id"], r["step"]]
        assert r["n"] == n and r["timestamp"] == p["timestamp"]
        want = (margin, min(p["median"], p["low"] - margin), max(p["median"], p["high"] + margin)) if n else (None,) * 3
        assert close([r["median"], r["margin"], r["low"], r["high"]], [np.nan if v is None else v for v in (p["median"], *want)])
