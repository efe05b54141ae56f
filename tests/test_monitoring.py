"""Monitoring jobs against hand-computed rows and plainer computations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from galecast.plans import monitoring
from galecast.plans.forecasting import hourly_buckets, hourly_interval
from galecast.plans.preparation import series_from

START = dt.datetime(2024, 3, 1)
SERIES = "item_id string, timestamp timestamp_ntz, target double"


def at(hour, minute=0):
    return START + dt.timedelta(hours=hour, minutes=minute)


def test_day_ahead_equals_a_forecast_made_at_midnight(spark, small):
    series = series_from(spark, small).where("item_id IS NOT NULL").cache()
    got = monitoring.day_ahead(hourly_buckets(series)).cache()
    last = series.agg(F.max("timestamp")).first()[0].replace(hour=0, minute=0, second=0)
    for back in (0, 2):
        midnight = last - dt.timedelta(days=back)
        before = series.where(F.col("timestamp") < F.lit(midnight).cast("timestamp_ntz"))
        want = {(r["item_id"], r["timestamp"]): (r["low"], r["median"])
                for r in hourly_interval(before).collect()}
        rows = got.where(F.to_date("timestamp") == F.lit(midnight.date())).collect()
        same = [(r, want[r["item_id"], r["timestamp"]]) for r in rows
                if (r["item_id"], r["timestamp"]) in want]
        assert same
        for r, w in same:
            assert (r["low"], r["median"]) == pytest.approx(w)


def test_shortfall_run_crosses_midnight(spark):
    # Three days at 1000 kW, then 400 kW from 22:00 to 01:00.
    rows = [("A", at(h), 400.0 if 70 <= h <= 73 else 1000.0) for h in range(80)]
    events = monitoring.shortfalls(spark.createDataFrame(rows, SERIES)).collect()
    assert [(e["event_start"], e["event_end"], e["hours"]) for e in events] == [(at(70), at(73), 4)]
    # The second forecast repeats the short hours of the first day only at 22:00 and 23:00.
    assert events[0]["shortfall_mwh"] == pytest.approx(2.4, rel=0.05)


def test_curtailment_counts_shares_of_hours(spark):
    rows = [("A", at(h), 1000.0, "OK") for h in range(48)]
    rows += [("A", at(48), 1000.0, "OK"), ("A", at(48, 30), 400.0, " curtailed "),
             ("A", at(49), None, "CURTAILED"), ("B", at(5), 1.0, "Curtailed")]
    got = {r["item_id"]: r for r in
           monitoring.curtailment(spark.createDataFrame(rows, SERIES + ", status string")).collect()}
    assert got["A"]["day"] == dt.date(2024, 3, 3) and got["A"]["curtailed_hours"] == 1.5
    assert got["A"]["lost_mwh"] == pytest.approx(0.5 * 600 / 1000)
    assert got["B"]["curtailed_hours"] == 1 and got["B"]["lost_mwh"] is None


def test_power_curve_counts_each_turbine_once(spark):
    rows = [("A", at(0), 100.0, 7.5, "OK"), ("A", at(1), 200.0, 7.9, "ok "),
            ("B", at(0), 250.0, 7.6, "OK"), ("B", at(1), 999.0, 8.0, "STOP"),
            ("B", at(2), 999.0, float("nan"), "OK"), ("C", at(0), 5.0, 7.5, "OK")]
    series = spark.createDataFrame(rows, SERIES + ", wind_speed double, status string")
    turbines = spark.createDataFrame([("A", "M"), ("B", "M")], "turbine_id string, model_code string")
    got = sorted(map(tuple, monitoring.power_curves(series, turbines).collect()))
    assert got == [("A", "M", 7.5, 2, 150.0, 200.0, -50.0), ("B", "M", 7.5, 1, 250.0, 200.0, 50.0)]


def test_reconciled_forecasts_add_up(spark):
    items = spark.createDataFrame([("A", 1, 10.0), ("B", 1, 20.0), ("C", 1, None), ("D", 2, 1.0)],
                                  "item_id string, site_id bigint, forecast double")
    sites = spark.createDataFrame([(1, 36.0), (2, None)], "site_id bigint, top_down double")
    when = F.lit(START).cast("timestamp_ntz")
    got = monitoring.reconcile(items.withColumn("timestamp", when),
                               sites.withColumn("timestamp", when)).collect()
    assert {(r["item_id"], r["bottom_up"], r["reconciled"], r["site_reconciled"]) for r in got} == {
        ("A", 30.0, 12.0, 34.0), ("B", 30.0, 22.0, 34.0)}
