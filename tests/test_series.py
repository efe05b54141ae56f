import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from galecast.operators import series as S
from galecast.plans.preparation import quarantine, series_from
from galecast.sources.tables import TELEMETRY

NAN = float("nan")


def reading(rid, turbine, ts_text, power, received):
    return (rid, turbine, ts_text, power, None, None, None, None, None, None, None, None,
            "OK", received)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up telemetry with the awkward cases preparation must handle.
    rows = [
        reading(1, "wt-001 ", "2025-03-01 00:00:00+02:00", 10.0, ts("2025-03-01 00:01:00")),
        reading(1, "wt-001 ", "2025-03-01 00:00:00+02:00", 10.0, ts("2025-03-01 00:01:00")),  # repeat
        reading(2, "WT-001", "2025-03-01T00:10:00Z", NAN, ts("2025-03-01 00:11:00")),
        reading(3, "WT-001", "2025-03-01 00:20:00", 99999.0, ts("2025-03-01 00:21:00")),
        reading(4, "WT-001", "2025-13-01 00:30:00", 5.0, ts("2025-03-01 00:31:00")),          # month 13
        reading(5, "WT-001", "  ", 5.0, ts("2025-03-01 00:31:00")),
        reading(6, "WT-001", None, 5.0, ts("2025-03-01 00:31:00")),
        reading(7, "WT-001", "2025-03-01 00:40:00-05:00", 40.0, ts("2025-03-01 06:00:00")),
        reading(8, "WT-001", "2025-03-01 00:40:00+01:00", 41.0, ts("2025-03-09 00:00:00")),   # later wins
        reading(9, "WT-002", "2025-03-01 00:00:00", None, ts("2025-03-01 00:00:00")),
        reading(10, "WT-002", "2025-03-01 00:00:00", 3.0, ts("2025-03-01 00:00:00")),         # tie: id 10
        reading(11, "WT-002", "2025-03-01 00:25:00", -99999.0, ts("2025-03-01 00:30:00")),
    ]
    return spark.createDataFrame(rows, TELEMETRY)


def test_prepare_series(raw):
    got = {(r["item_id"], r["timestamp"]): r["target"] for r in S.prepare_series(raw).collect()}
    assert got == {
        ("WT-001", ts("2025-03-01 00:00:00")): 10.0,
        ("WT-001", ts("2025-03-01 00:10:00")): None,
        ("WT-001", ts("2025-03-01 00:20:00")): None,
        ("WT-001", ts("2025-03-01 00:40:00")): 41.0,
        ("WT-002", ts("2025-03-01 00:00:00")): 3.0,
        ("WT-002", ts("2025-03-01 00:25:00")): None,
    }


def test_quarantine_reasons(raw):
    got = {r["reading_id"]: r["reason"] for r in quarantine(raw).collect()}
    assert got == {2: "nan_power", 3: "sentinel_power", 4: "bad_time", 5: "bad_time",
                   6: "bad_time", 11: "sentinel_power"}


def test_regularize_and_fill(raw):
    reg = S.regularize(S.prepare_series(raw), 600)
    rows = sorted((r["item_id"], r["timestamp"], r["target"]) for r in reg.collect())
    assert [r[2] for r in rows if r[0] == "WT-001"] == [10.0, None, None, None, 41.0]
    assert [r[2] for r in rows if r[0] == "WT-002"] == [3.0, None, None]
    filled = sorted((r["item_id"], r["timestamp"], r["target"]) for r in S.fill_forward(reg).collect())
    assert [r[2] for r in filled if r[0] == "WT-001"] == [10.0, 10.0, 10.0, 10.0, 41.0]
    zero = sorted((r["item_id"], r["timestamp"], r["target"]) for r in S.fill_zero(reg).collect())
    assert [r[2] for r in zero if r[0] == "WT-002"] == [3.0, 0.0, 0.0]


def test_csv_fixture_gaps(spark):
    rows = [("T", ts("2020-01-01 00:00:00"), None), ("T", ts("2020-01-01 00:10:00"), 2.0),
            ("T", ts("2020-01-01 00:20:00"), None), ("T", ts("2020-01-01 00:40:00"), 5.0)]
    ser = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")
    reg = sorted(S.regularize(ser, 600).collect(), key=lambda r: r["timestamp"])
    assert [r["target"] for r in reg] == [None, 2.0, None, None, 5.0]
    fill = sorted(S.fill_forward(S.regularize(ser, 600)).collect(), key=lambda r: r["timestamp"])
    assert [r["target"] for r in fill] == [2.0, 2.0, 2.0, 2.0, 5.0]
    freq = S.infer_frequency(ser).first()
    assert (freq["n_points"], freq["step_seconds"], freq["irregular"]) == (4, 600, False)


def test_infer_frequency_across_chunks(spark):
    base = ts("2025-01-01 23:00:00")
    times = [base + dt.timedelta(minutes=m) for m in (0, 20, 40, 60, 80, 95, 115)]
    rows = [("A", t, 1.0) for t in times] + [("B", base, 1.0)]
    ser = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")
    got = {r["item_id"]: r for r in S.infer_frequency(ser).collect()}
    assert got["A"]["step_seconds"] == 1200 and got["A"]["irregular"] is True
    assert got["B"]["step_seconds"] is None and got["B"]["irregular"] is False
    gaps = sorted(r["gap"] for r in S.consecutive_gaps(ser, chunk_seconds=1800).collect())
    assert gaps == sorted([1200, 1200, 1200, 1200, 900, 1200])


def test_tail_context_equals_full_grid(spark):
    rng = np.random.default_rng(5)
    rows = []
    for item, n in (("A", 40), ("B", 7), ("C", 25), ("D", 3)):
        k = 0
        for _ in range(n):
            k += int(rng.integers(1, 4))
            v = None if rng.random() < 0.3 else float(rng.normal())
            rows.append((item, ts("2025-01-01 00:00:00") + dt.timedelta(minutes=10 * k), v))
    rows.append(("E", ts("2025-01-01 00:00:00"), None))
    rows.append(("E", ts("2025-01-01 01:00:00"), None))
    buckets = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")
    for c in (1, 5, 16, 512):
        full = S.last_values(S.fill_forward(S.insert_missing(buckets, 600)), c)
        tail = S.tail_context(buckets, c, 600)
        a = {r["item_id"]: (r["last_timestamp"], r["values"]) for r in full.collect()}
        b = {r["item_id"]: (r["last_timestamp"], r["values"]) for r in tail.collect()}
        assert a == b, c


def test_holdout_and_windows(spark):
    rows = [("A", ts("2025-01-01 00:00:00") + dt.timedelta(minutes=10 * i), float(i))
            for i in range(200)] + [("B", ts("2025-01-01 00:00:00"), 1.0)]
    reg = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")
    split = S.holdout_split(reg, 24)
    counts = {(r["item_id"], r["split"]): r["count"] for r in split.groupBy("item_id", "split").count().collect()}
    assert counts == {("A", "holdout"): 24, ("A", "train"): 176, ("B", "holdout"): 1}
    train = split.where("split = 'train'").drop("split")
    wins = sorted(S.training_windows(train, 144, 24, 6).collect(), key=lambda r: r["origin"])
    # ends t = 144, 150 with t + 24 <= 176
    assert [r["past"][-1] for r in wins] == [143.0, 149.0]
    assert wins[0]["past"] == [float(i) for i in range(144)]
    assert wins[1]["future"] == [float(i) for i in range(150, 174)]


def test_scale_context(spark):
    ctx = spark.createDataFrame([("A", ts("2025-01-01 00:00:00"), [2.0, -4.0, None]),
                                 ("B", ts("2025-01-01 00:00:00"), [0.0, 0.0]),
                                 ("C", ts("2025-01-01 00:00:00"), [None])],
                                "item_id string, last_timestamp timestamp_ntz, values array<double>")
    got = {r["item_id"]: (r["scale"], r["scaled"]) for r in S.scale_context(ctx).collect()}
    assert got["A"] == (3.0, [pytest.approx(2 / 3), pytest.approx(-4 / 3), None])
    assert got["B"] == (1.0, [0.0, 0.0])
    assert got["C"] == (1.0, [None])


def test_gap_runs(spark):
    base = ts("2025-01-01 00:00:00")
    vals = [1.0, None, None, 2.0, None, 3.0]
    rows = [("A", base + dt.timedelta(minutes=10 * i), v) for i, v in enumerate(vals)]
    reg = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")
    got = sorted((r["gap_start"], r["buckets"]) for r in S.gap_runs(reg, 600).collect())
    assert got == [(base + dt.timedelta(minutes=10), 2), (base + dt.timedelta(minutes=40), 1)]


def test_windows_keep_missing_values(spark):
    rows = [("a", dt.datetime(2025, 1, 1, i), None) for i in range(12)]
    df = spark.createDataFrame(rows, "item_id string, timestamp timestamp_ntz, target double")
    found = S.training_windows(df, lags=4, prediction_length=2, stride=3).collect()
    assert found and all(r["past"] == [None] * 4 and r["future"] == [None] * 2 for r in found)


@pytest.mark.parametrize("n", [5, 6, 7, 13, 14, 15, 40])
def test_windows_across_chunks(spark, n):
    start = ts("2025-01-01 00:00:00")
    times = [start + dt.timedelta(hours=i) for i in range(n)]
    df = spark.createDataFrame([("a", t, float(i)) for i, t in enumerate(times)],
                               "item_id string, timestamp timestamp_ntz, target double")
    found = S.training_windows(df, lags=4, prediction_length=2, stride=3, chunk=7).collect()
    want = [(times[t - 1], [float(i) for i in range(t - 4, t)], [float(t), float(t + 1)])
            for t in range(4, n - 1, 3)]
    assert sorted((r["origin"], r["past"], r["future"]) for r in found) == want


def test_gaps_are_found_without_a_join(spark, small):
    """The readings are not joined with the ends of their days, which would sort them once more."""
    gaps = S.consecutive_gaps(series_from(spark, small))
    assert "Join" not in gaps._jdf.queryExecution().executedPlan().toString()
