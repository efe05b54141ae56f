import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from galecast.functions.timeparse import bucket_start
from galecast.operators.models import select_model
from galecast.operators.series import prepare_series
from galecast.operators.upsert import SeriesStore
from galecast.plans.forecasting import hourly_interval
from galecast.plans.serving import score_requests, score_requests_with_model
from galecast.sources import tables
from galecast.streaming import jobs
from galecast.streaming.jobs import (hourly_power_stream, ingest_stream, latest_forecast_stream,
                                     request_counts_stream, serve_stream)


def split_table(src_dir, name, dest, parts=3):
    """Copy a table as several files, in row order; return the pieces."""
    t = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = dest / f"{name}.parquet"
    folder.mkdir(parents=True)
    size = -(-t.num_rows // parts)
    return folder, [t.slice(i * size, size) for i in range(parts)]


def nested_close(a, b):
    if isinstance(a, dict):
        return isinstance(b, dict) and a.keys() == b.keys() and all(
            nested_close(a[k], b[k]) for k in a)
    if isinstance(a, list):
        return isinstance(b, list) and len(a) == len(b) and all(map(nested_close, a, b))
    if a is None or b is None:
        return a is b
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_series_stream_survives_restart(spark, small, tmp_path):
    data = tmp_path / "data"
    folder, pieces = split_table(small, "scada_readings", data)
    pq.write_table(pieces[0], folder / "part-0.parquet")
    pq.write_table(pieces[1], folder / "part-1.parquet")
    out = str(tmp_path / "out")
    ingest_stream(spark, str(data), out, max_files=1)
    pq.write_table(pieces[2], folder / "part-2.parquet")      # arrives after a stop
    store = ingest_stream(spark, str(data), out, max_files=1)  # restart from the checkpoint
    want = prepare_series(tables.telemetry(spark, small))
    cols = ["item_id", "timestamp", "target"]
    assert rows(store.series(), cols) == rows(want, cols)
    again = ingest_stream(spark, str(data), out, max_files=1)  # nothing new: no change
    assert rows(again.series(), cols) == rows(want, cols)


def test_hourly_and_forecast_streams_match_batch(spark, small, tmp_path):
    data = tmp_path / "data"
    folder, pieces = split_table(small, "scada_readings", data)
    for i, p in enumerate(pieces):
        pq.write_table(p, folder / f"part-{i}.parquet")
    series = prepare_series(tables.telemetry(spark, small))
    hourly = hourly_power_stream(spark, str(data), str(tmp_path / "h"), max_files=1)
    want = (series.withColumn("hour", bucket_start("timestamp", 3600))
            .groupBy("item_id", "hour").agg(F.avg("target").alias("mean_power"),
                                             F.count(F.lit(1)).alias("points")))
    cols = ["item_id", "hour", "points"]
    assert rows(hourly, cols) == rows(want, cols)
    fc = latest_forecast_stream(spark, str(data), str(tmp_path / "f"), max_files=1)
    want_fc = hourly_interval(series)
    got = {(r["item_id"], r["step"]): (r["timestamp"], r["median"]) for r in fc.collect()}
    exp = {(r["item_id"], r["step"]): (r["timestamp"], r["median"]) for r in want_fc.collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0] and got[k][1] == pytest.approx(exp[k][1])


def test_request_streams_drop_redeliveries(spark, medium, tmp_path):
    data = tmp_path / "data"
    folder, pieces = split_table(medium, "forecast_requests", data)
    pq.write_table(pieces[0], folder / "part-0.parquet")
    out = str(tmp_path / "serve")
    serve_stream(spark, str(data), out, max_files=1)
    pq.write_table(pieces[1], folder / "part-1.parquet")
    pq.write_table(pieces[2], folder / "part-2.parquet")
    got = serve_stream(spark, str(data), out, max_files=1)
    want = score_requests(tables.requests(spark, medium).dropDuplicates(["request_id"]))
    assert got.count() == want.count() == got.select("request_id").distinct().count()
    a = {r["request_id"]: r for r in got.collect()}
    for r in want.collect():
        assert a[r["request_id"]]["error"] == r["error"]
        if r["response"] is not None:
            assert nested_close(json.loads(a[r["request_id"]]["response"]),
                                json.loads(r["response"]))
    counts = request_counts_stream(spark, str(data), str(tmp_path / "counts"), max_files=1)
    total = sum(r["requests"] for r in counts.collect())
    assert total == want.count()


class Stopped(Exception):
    """Stands for the loss of the job in the tests below."""


def stop_once(monkeypatch, owner, name, before):
    """Let the second call of ``owner.name`` fail, after ``before`` has run."""
    original, calls = getattr(owner, name), []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            before(original, *args)
            raise Stopped()
        return original(*args, **kwargs)
    monkeypatch.setattr(owner, name, failing)


@pytest.mark.parametrize("moment", ["before the merge", "midway through it", "after it"])
def test_hourly_stream_stopped_at_any_point(spark, small, tmp_path, monkeypatch, moment):
    folder, pieces = split_table(small, "scada_readings", tmp_path / "data")
    for i, p in enumerate(pieces):
        pq.write_table(p, folder / f"part-{i}.parquet")

    def half(merge, store, readings, batch_id):
        merge(store, readings.where("reading_id % 2 = 0"), batch_id)

    if moment == "after it":
        stop_once(monkeypatch, jobs, "update_hours", lambda *args: None)
    else:
        stop_once(monkeypatch, SeriesStore, "merge",
                  half if moment == "midway through it" else lambda *args: None)
    args = spark, str(tmp_path / "data"), str(tmp_path / "out")
    with pytest.raises(Exception, match="Stopped"):
        hourly_power_stream(*args, max_files=1)
    got = hourly_power_stream(*args, max_files=1)
    want = (prepare_series(tables.telemetry(spark, small))
            .groupBy("item_id", bucket_start("timestamp", 3600).alias("hour"))
            .agg(F.round(F.avg("target"), 6).alias("mean_power"), F.count("*").alias("points")))
    got = got.withColumn("mean_power", F.round("mean_power", 6))
    cols = ["item_id", "hour", "mean_power", "points"]
    assert set(map(tuple, got.select(cols).collect())) == set(map(tuple, want.select(cols).collect()))


def test_a_merge_leaves_other_batches_alone(spark, small, tmp_path):
    readings = tables.telemetry(spark, small)
    store = SeriesStore(spark, str(tmp_path / "series"))
    store.merge(readings.where("reading_id % 2 = 0"), 0)
    first = {p: p.stat().st_mtime_ns for p in (tmp_path / "series").rglob("*.parquet")}
    store.merge(readings.where("reading_id % 2 = 1"), 1)
    changes = rows(store.changes(1).where("action = 'insert'"), ["item_id", "timestamp"])
    store.merge(readings.where("reading_id % 2 = 1"), 1)
    assert rows(store.changes(1).where("action = 'insert'"), ["item_id", "timestamp"]) == changes
    assert all(p.stat().st_mtime_ns == t for p, t in first.items())


def test_late_requests_and_late_redeliveries(spark, medium, tmp_path):
    folder, pieces = split_table(medium, "forecast_requests", tmp_path / "data", parts=1)
    sample = pieces[0].slice(0, 3)
    sent = max(v for v in sample["sent_at"].to_pylist())

    def request(name, at):
        return {"request_id": name, "client_id": "c", "sent_at": at, "body": '{"series": [1, 2]}'}

    # Made-up requests: the second batch brings one ten days late and repeats an old one.
    old, new = request("old", sent - timedelta(days=10)), request("new", sent)
    late = request("late", sent - timedelta(days=10))
    for i, batch in enumerate([[old], [new], [late, old, late]]):
        pq.write_table(pa.Table.from_pylist(batch, schema=sample.schema), folder / f"part-{i}.parquet")
    data = str(tmp_path / "data")
    answers = serve_stream(spark, data, str(tmp_path / "serve"), max_files=1)
    assert rows(answers, ["request_id"]) == [("late",), ("new",), ("old",)]
    counts = request_counts_stream(spark, data, str(tmp_path / "counts"), max_files=1)
    assert sorted(r["requests"] for r in counts.collect()) == [1, 2]


def test_stream_answers_with_a_stored_model(spark, small, tmp_path):
    model = select_model(tables.stored_models(spark, small), "base-10min").cache()
    got = {r["request_id"]: r for r in
           serve_stream(spark, small, str(tmp_path / "serve"), model=model).collect()}
    want = score_requests_with_model(spark, small).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[r["request_id"]]["error"] == r["error"]
        assert got[r["request_id"]]["response"] == r["response"]


def test_answers_of_a_date_lie_in_one_file(spark, small, tmp_path):
    """However many tasks answer the requests."""
    def answer(new):
        return new.select("request_id", "sent_on").repartition(4)

    jobs.request_stream(spark, small, str(tmp_path), answer, "request_id string")
    dates = list((tmp_path / "log" / "batch_id=0").glob("sent_on=*"))
    assert dates and all(len(list(d.glob("*.parquet"))) == 1 for d in dates)


def test_telemetry_is_merged_without_a_cache(spark, small, tmp_path, monkeypatch):
    """A cached part of a file can be many times as large as the columns that a merge needs."""
    cached = []
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: cached.append(df) or df)
    ingest_stream(spark, small, str(tmp_path))
    assert not cached
