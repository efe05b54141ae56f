import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from galecast.functions.forecaster import (NINE_LEVELS, forward_fill_array, naive_forecast,
                                           seasonal_naive)
from galecast.operators import series as S
from galecast.plans.forecasting import own_step_context
from galecast.plans.preparation import series_from


def brute_force(y, m, h_max, levels):
    """Direct numpy statement of the training-free forecaster."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n <= m:
        m = 1
    if n == 1:
        return [y[0]] * h_max, [[y[0]] * len(levels) for _ in range(h_max)]
    r = y[m:] - y[:-m]
    d = r.mean()
    sr = np.sort(r)
    p = [np.interp(q * (len(r) - 1), np.arange(len(r)), sr) for q in levels]
    means, qs = [], []
    for h in range(1, h_max + 1):
        k = (h - 1) // m + 1
        mean = y[n - m + (h - 1) % m] + k * d
        means.append(mean)
        qs.append([mean + math.sqrt(k) * (pq - d) for pq in p])
    return means, qs


def run(spark, values, season, horizon, levels):
    df = spark.createDataFrame([(values,)], "values array<double>")
    row = seasonal_naive(df, "values", season, horizon, levels).first()
    return row["mean"], row["quantiles"]


def test_linear_ramp(spark):
    mean, _ = run(spark, [10.0, 20.0, 30.0, 40.0, 50.0], 1, 3, [0.5])
    assert mean == pytest.approx([60, 70, 80])


def test_single_value(spark):
    mean, q = run(spark, [7.0], 1, 2, [0.1, 0.9])
    assert mean == pytest.approx([7, 7])
    assert q == [pytest.approx([7, 7])] * 2


def test_season_two(spark):
    mean, q = run(spark, [1.0, 5.0, 2.0, 6.0, 3.0, 7.0], 2, 3, [0.1, 0.5, 0.9])
    assert mean == pytest.approx([4, 8, 5])
    for step in q:
        assert step == pytest.approx([step[1]] * 3)


def test_residual_quantiles(spark):
    mean, q = run(spark, [1.0, 3.0, 2.0, 6.0], 1, 2, [0.1, 0.5, 0.9])
    assert mean == pytest.approx([7.6667, 9.3333], abs=1e-4)
    assert q[0] == pytest.approx([5.6, 8.0, 9.6], abs=1e-4)
    assert q[1] == pytest.approx([6.4106, 9.8047, 12.0675], abs=1e-4)


def test_all_null_context_gives_nulls(spark):
    mean, q = run(spark, [None, None, None], 1, 2, [0.5])
    assert all(v is None for v in mean)
    assert all(v is None for step in q for v in step)


def test_matches_brute_force_and_laws(spark):
    rng = np.random.default_rng(3)
    cases = [(rng.normal(100, 30, n).round(2).tolist(), m) for n, m in
             [(2, 1), (5, 3), (30, 24), (60, 24), (200, 144), (300, 7)]]
    df = spark.createDataFrame([(i, v, m) for i, (v, m) in enumerate(cases)],
                               "id int, values array<double>, m int")
    fc = seasonal_naive(df, "values", F.col("m"), 24, NINE_LEVELS)
    scaled = seasonal_naive(df.withColumn("values", F.transform("values", lambda x: x * 3.5)),
                            "values", F.col("m"), 24, NINE_LEVELS)
    got = {r["id"]: r for r in fc.collect()}
    got3 = {r["id"]: r for r in scaled.collect()}
    for i, (values, m) in enumerate(cases):
        mean, qs = brute_force(values, m, 24, NINE_LEVELS)
        assert got[i]["mean"] == pytest.approx(mean, rel=1e-9, abs=1e-9)
        for a, b in zip(got[i]["quantiles"], qs):
            assert a == pytest.approx(b, rel=1e-9, abs=1e-9)
            assert all(x <= y + 1e-9 for x, y in zip(a, a[1:]))           # no crossing
        for a, b in zip(got3[i]["quantiles"], got[i]["quantiles"]):
            assert a == pytest.approx([3.5 * v for v in b], rel=1e-9)     # scale law


def test_naive_forecast_inside_transform(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [5.0, 5.0]],)], "s array<array<double>>")
    row = df.select(F.transform("s", lambda x: naive_forecast(x, 1, 3, [0.5])["mean"])
                    .alias("m")).first()
    assert row["m"] == [pytest.approx([3, 4, 5]), pytest.approx([5, 5, 5])]


def test_forward_fill_array(spark):
    df = spark.createDataFrame([([None, 2.0, None, None, 5.0],), ([None, None],), ([1.0],)],
                               "v array<double>")
    got = [r["f"] for r in df.select(forward_fill_array(F.col("v")).alias("f")).collect()]
    assert got == [[2.0, 2.0, 2.0, 2.0, 5.0], [None, None], [1.0]]


def test_levels_outside_unit_interval_rejected(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "values array<double>")
    with pytest.raises(ValueError):
        seasonal_naive(df, "values", 1, 2, [0.0, 0.5])


def test_own_step_context_spreads_one_item_over_tasks(spark, small):
    """Buckets are dealt by item and time, not by item alone."""
    context = own_step_context(series_from(spark, small))
    plan = context._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(item_id#\d+, timestamp#\d+", plan)


def test_context_of_a_long_series_needs_few_buckets(spark, monkeypatch):
    """Made-up series: gaps, unknown values before and inside the context, and a short one."""
    times = {"full": (range(3000), ()), "gap": ([*range(2000), *range(2900, 3000)], range(1990, 2950)),
             "late": (range(3000), range(2800)), "short": (range(7), (0, 3)), "none": (range(900), range(900)), "one": ([5], ())}
    rows = [(item, 60 * i + 7, None if i in empty else float(i % 101)) for item, (places, empty) in times.items() for i in places]
    series = spark.createDataFrame(rows, "item_id string, at long, target double").select(
        "item_id", F.timestamp_seconds("at").cast("timestamp_ntz").alias("timestamp"), "target")
    sizes, pack = [], S.tail_context

    def counted(buckets, *more):
        sizes.extend(r["count"] for r in buckets.groupBy("item_id").count().collect())
        return pack(buckets, *more)

    monkeypatch.setattr(S, "tail_context", counted)
    found = {r["item_id"]: (r["last_timestamp"], r["values"]) for r in own_step_context(series, 50).collect()}
    whole = series.withColumn("step", F.lit(60))
    assert found == {r["item_id"]: (r["last_timestamp"], r["values"]) for r in pack(whole, 50, "step").collect()}
    assert len(sizes) == len(times) and max(sizes) <= 52
