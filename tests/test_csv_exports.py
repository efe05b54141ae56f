import datetime as dt
import json
import math

import pytest

from galecast.operators.models import ModelNotFound, ModelTable, select_model
from galecast.plans import exports
from galecast.sources import tables
from galecast.sources.csv_exports import parse_exports, read_export_files
from galecast.sources.tables import CSV_EXPORTS

# Made-up landed files: offsets, NA tokens, CRLF, a junk line, a repeated file.
FILE_A = (",ActivePower,Other\n"
          "2020-01-01 00:00:00+02:00,,1\n"
          "2020-01-01 00:10:00+02:00,2.0,1\n"
          "2020-01-01 00:20:00+02:00,NA,1\n"
          "### logger restart ###\n"
          "\n"
          "2020-01-01 00:40:00+02:00,5.0,1")
FILE_B = (",GenRpm,AirTempC,WindMs,ActivePower\r\n"
          "2020-01-01 00:40:00-05:00,900,n/a,NaN,7.5\r\n"
          "2020-01-01 00:50:00Z,null,3.5,4.0,8.0\r\n")


def test_parse_exports(spark):
    rows = [(1, "T1", "exports/site01/T1/w01.csv", dt.datetime(2020, 1, 2), FILE_A),
            (2, "T1", "exports/site01/T1/w02.csv", dt.datetime(2020, 1, 3), FILE_B),
            (3, "T1", "exports/site01/T1/w01.csv", dt.datetime(2020, 1, 4), FILE_A)]
    readings, quarantine = parse_exports(spark.createDataFrame(rows, CSV_EXPORTS))
    got = {r["timestamp"]: r.asDict() for r in readings.collect()}

    def t(minute):
        return dt.datetime(2020, 1, 1, 0, minute)

    assert sorted(got) == [t(0), t(10), t(20), t(40), t(50)]
    assert got[t(0)]["active_power"] is None
    assert got[t(10)]["active_power"] == 2.0
    assert got[t(20)]["active_power"] is None
    # File 3 only repeats file 1, so file 2 has the last word on 00:40.
    assert got[t(40)]["active_power"] == 7.5 and got[t(40)]["gen_rpm"] == 900
    assert got[t(50)] == {"item_id": "T1", "timestamp": t(50), "active_power": 8.0,
                          "wind_ms": 4.0, "gen_rpm": None, "air_temp_c": 3.5}
    bad = sorted((r["export_id"], r["line_number"], r["reason"]) for r in quarantine.collect())
    assert bad == [(1, 5, "field_count")]


def test_files_tell_turbine_and_export_by_their_names(spark, tmp_path):
    folder = tmp_path / "exports"
    for name, text in [("WT 1+a/20200102T000000.000000_1.csv", FILE_A),
                       ("WT 1+a/20200103T010203.500000_2.csv", FILE_B), ("WT 1+a/notes.csv", "x")]:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    got = {r["export_id"]: r for r in read_export_files(spark, str(folder)).collect()}
    assert sorted(got) == [1, 2] and {r["turbine_id"] for r in got.values()} == {"WT 1+a"}
    assert got[2]["exported_at"] == dt.datetime(2020, 1, 3, 1, 2, 3, 500000)
    assert (got[1]["body"], got[2]["body"]) == (FILE_A, FILE_B)


def test_fine_tuning_from_files(spark, small, tmp_path):
    """A fleet of one turbine with a daily pattern, in files with offsets and NA cells."""
    def line(i):
        t = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=10 * i)
        power = "NA" if i % 50 == 7 else f"{500 + 300 * math.sin(i * math.pi / 72):.3f}"
        return f"{t}+01:00,{power}"

    for export, span in ((1, range(0, 400)), (2, range(350, 700))):
        path = tmp_path / "exports" / "T1" / f"202002{export:02d}T000000.000000_{export}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([",ActivePower", *map(line, span), "broken"]))
    table = ModelTable(spark, str(tmp_path / "models"))
    with pytest.raises(ModelNotFound):
        exports.fine_tune_from_files(spark, str(tmp_path / "exports"), table, "base-10min",
                                     str(tmp_path / "none"))
    base = select_model(tables.stored_models(spark, small), "base-10min")
    version = table.save(base, "base-10min")
    out = str(tmp_path / "out")
    rows = exports.fine_tune_from_files(spark, str(tmp_path / "exports"), table, "base-10min",
                                        out, time_limit=0).collect()
    config = json.loads(rows[0]["config"])
    assert {r["version"] for r in rows} == {version + 1} and len(rows) == 24
    assert config["base_version"] == version and config["examples"] > 0
    assert config["holdout_rmse"] <= config["candidates"][0]["holdout_rmse"]
    assert len(config["candidates"]) == 2
    assert all(r["offsets"] == sorted(r["offsets"]) for r in rows)
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_training_from_a_plain_series_file(spark, tmp_path):
    path = tmp_path / "series.csv"
    path.write_text(",ActivePower\n2020-01-01 00:00:00+02:00,1.5\n2020-01-01 00:10:00+02:00,NA\n")
    got = exports.series_from_file(spark, str(path), "T1", "ActivePower").collect()
    assert sorted(map(tuple, got)) == [("T1", dt.datetime(2020, 1, 1), 1.5),
                                       ("T1", dt.datetime(2020, 1, 1, 0, 10), None)]
