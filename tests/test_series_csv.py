import datetime as dt

import pytest

from galecast.operators import series as S
from galecast.plans.exports import series_from_file
from galecast.sources.series_csv import (assign_item_id, read_series_csv, select_series_columns,
                                         to_series_frame)

# Made-up turbine export: an offset, two kinds of missing value, one absent row.
TURBINE_CSV = (",ActivePower,Other\n"
               "2020-01-01 00:00:00+02:00,,1\n"
               "2020-01-01 00:10:00+02:00,2.0,1\n"
               "2020-01-01 00:20:00+02:00,NA,1\n"
               "2020-01-01 00:40:00+02:00,5.0,1\n")


def test_turbine_csv_to_filled_series(spark, tmp_path):
    path = tmp_path / "Turbine_Data.csv"
    path.write_text(TURBINE_CSV)
    raw = read_series_csv(spark, str(path))
    assert raw.columns[0] == "timestamp"
    series = to_series_frame(select_series_columns(assign_item_id(raw, "Turbine_1"),
                                                   "timestamp", "ActivePower"))
    rows = sorted(series.collect(), key=lambda r: r["timestamp"])
    assert rows[0]["timestamp"] == dt.datetime(2020, 1, 1, 0, 0)
    assert [r["target"] for r in rows] == [None, 2.0, None, 5.0]
    freq = S.infer_frequency(series).first()
    assert (freq["step_seconds"], freq["irregular"]) == (600, False)
    reg = sorted(S.regularize(series, 600).collect(), key=lambda r: r["timestamp"])
    assert [r["target"] for r in reg] == [None, 2.0, None, None, 5.0]
    filled = sorted(S.fill_forward(S.regularize(series, 600)).collect(), key=lambda r: r["timestamp"])
    assert [r["target"] for r in filled] == [2.0, 2.0, 2.0, 2.0, 5.0]


def test_evaluate_rmse(spark):
    from galecast.operators.forecast import evaluate_rmse
    t = dt.datetime(2025, 1, 1)
    fc = spark.createDataFrame([("A", t, 1.0), ("A", t + dt.timedelta(hours=1), 3.0),
                                ("B", t, 5.0)],
                               "item_id string, timestamp timestamp_ntz, mean double")
    act = spark.createDataFrame([("A", t, 2.0), ("A", t + dt.timedelta(hours=1), None),
                                 ("B", t + dt.timedelta(hours=5), 1.0)],
                                "item_id string, timestamp timestamp_ntz, target double")
    got = {r["item_id"]: (r["n"], r["rmse"]) for r in evaluate_rmse(fc, act).collect()}
    assert got == {"A": (1, 1.0), "B": (0, None), None: (1, 1.0)}


def test_column_order_does_not_matter(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Turbines,,ActivePower\n1,2025-03-01 00:10:00+02:00,7.25\n2,2025-03-01 00:00:00+02:00,NA\n")
    found = series_from_file(spark, str(tmp_path), "T", "ActivePower").orderBy("timestamp").collect()
    assert [(r["timestamp"].minute, r["target"]) for r in found] == [(0, None), (10, 7.25)]
    with pytest.raises(ValueError, match="Wind"):
        series_from_file(spark, str(tmp_path), "T", "Wind")
