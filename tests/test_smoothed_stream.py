"""Forecasts from the stream's state against a plain computation over all hours."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from galecast.functions.timeparse import bucket_start
from galecast.operators.series import prepare_series
from galecast.sources import tables
from galecast.streaming import smoothed
from test_streaming import split_table


def expected(spark, data, days):
    hours = (prepare_series(tables.telemetry(spark, data)).withColumn("hour", bucket_start("timestamp", 3600))
             .groupBy("item_id", "hour").agg(F.avg("target").alias("mean")).toPandas())
    out = {}
    for item, own in hours.groupby("item_id"):
        power, last = own.set_index("hour")["mean"].dropna().to_dict(), own["hour"].max()
        for step in range(1, 25):
            at = last + timedelta(hours=step)
            past = [(0.5 ** d, power[at - timedelta(days=d)]) for d in range(1, days + 1) if at - timedelta(days=d) in power]
            out[item, step] = at, sum(w * p for w, p in past) / sum(w for w, _ in past) if past else None
    return out


def test_state_gives_the_batch_result(spark, medium, tmp_path, monkeypatch):
    """Files arrive one by one, the last after a stop; most days leave the state on the way."""
    monkeypatch.setattr(smoothed, "DAYS", 6)
    data, out = tmp_path / "data", str(tmp_path / "out")
    folder, pieces = split_table(medium, "scada_readings", data)
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, folder / f"part-{i}.parquet")
    early = smoothed.smoothed_forecast_stream(spark, str(data), out, max_files=1).collect()
    pq.write_table(pieces[2], folder / "part-2.parquet")
    found = smoothed.smoothed_forecast_stream(spark, str(data), out, max_files=1).collect()
    want = expected(spark, medium, 6)
    assert {(r["item_id"], r["step"]): r["timestamp"] for r in found} == {k: v[0] for k, v in want.items()}
    for r in found:
        assert r["mean"] == (pytest.approx(want[r["item_id"], r["step"]][1]))
    assert {tuple(r) for r in early} != {tuple(r) for r in found}


def test_state_holds_only_what_a_forecast_needs(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(smoothed, "DAYS", 2)
    data, out = tmp_path / "data", tmp_path / "out"
    folder, pieces = split_table(small, "scada_readings", data)
    for i, piece in enumerate(pieces):
        pq.write_table(piece, folder / f"part-{i}.parquet")
    smoothed.smoothed_forecast_stream(spark, str(data), str(out), max_files=1)
    assert sorted(f.name for f in (out / "state").iterdir()) == ["1", "2"]
    hour = bucket_start("timestamp", 3600)
    readings = prepare_series(tables.telemetry(spark, small)).withColumn("hour", hour)
    latest = readings.groupBy("item_id").agg(F.max("hour").alias("latest"))
    want = readings.join(latest, "item_id").where(F.timestamp_diff("HOUR", F.col("hour"), F.col("latest")) < 48)
    keys = ["item_id", "timestamp", "target"]
    assert sorted(map(str, spark.read.parquet(str(out / "state/2")).select(keys).collect())) == sorted(
        map(str, want.select(keys).collect()))
