"""The training-free forecaster as array expressions.

Seasonal naive with drift and empirical residual quantiles. For a filled
context ``y[1..n]``, season ``m`` (``m = 1`` when ``n <= m``), step ``h`` and
level ``q``::

    r        = y[t] - y[t-m] for t in m+1..n          d = mean(r)
    k        = floor((h-1) / m) + 1
    mean[h]  = y[n - m + 1 + (h-1) mod m] + k * d
    value    = mean[h] + sqrt(k) * (P_q - d)

``P_q`` is sorted ``r`` at 0-based position ``q * (len(r) - 1)``, linearly
interpolated. With ``n = 1`` every output is ``y[1]``; an all-null context
gives nulls. Quantiles never cross because ``P_q`` grows with ``q``.

Everything is a Column expression over one array cell, so the same code
forecasts table rows, request batches and stream rows without Python. The
work per row is O(n log n) in the context length, which callers bound
(512 by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default quantile levels: 0.1, 0.2, ..., 0.9.
NINE_LEVELS = [round(0.1 * i, 1) for i in range(1, 10)]
INTERVAL_LEVELS = [0.1, 0.5, 0.9]


def _lit_levels(levels: list[float]) -> Column:
    if not levels:
        raise ValueError("at least one quantile level is required")
    for q in levels:
        if not 0.0 < q < 1.0:
            raise ValueError(f"quantile level {q} is not inside (0, 1)")
    return F.array(*[F.lit(float(q)) for q in levels])


def _as_col(v: int | Column) -> Column:
    return F.lit(v) if isinstance(v, int) else v


def let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable: ``body(x)`` with ``x = value``.

    Array lambdas cannot name intermediate results, so a one-element
    ``transform`` is used to evaluate each intermediate once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def naive_forecast(y: Column, season: int | Column, horizon: int | Column,
                   levels: list[float] | None = None) -> Column:
    """Forecast one context array: ``struct(mean array<double>, quantiles
    array<array<double>>)`` with ``horizon`` steps and one value per level.

    A pure Column expression, usable on a table column or inside
    ``transform`` over a batch of series.
    """
    levels = NINE_LEVELS if levels is None else levels
    # The context is bound once: it may be an expression (a slice of a
    # longer array) that must not be re-evaluated at every element access.
    return let(y, lambda bound: _naive_forecast(bound, season, horizon, levels))


def _naive_forecast(y: Column, season: int | Column, horizon: int | Column,
                    levels: list[float]) -> Column:
    lv = _lit_levels(levels)
    m0 = _as_col(season)
    steps = F.sequence(F.lit(1), _as_col(horizon))
    empty = F.array().cast("array<double>")

    def with_n(n):
        def with_m(m):
            # Residuals at lag m; empty when n <= m (sequence(2, 1) would count down).
            resid = F.when(n > m, F.transform(
                F.sequence(m + 1, n),
                lambda t: F.element_at(y, t) - F.element_at(y, t - m))).otherwise(empty)

            def with_r(r):
                ln = F.size(r)
                drift = F.when(ln > 0, F.aggregate(r, F.lit(0.0), lambda a, x: a + x) / ln) \
                    .otherwise(F.lit(0.0))

                def with_d(d):
                    def with_s(s):
                        def pct(q):
                            pos = q * (ln - 1)
                            lo = F.floor(pos).cast("int")
                            a = F.element_at(s, lo + 1)
                            b = F.element_at(s, F.ceil(pos).cast("int") + 1)
                            return a + (pos - lo) * (b - a)
                        # Per-level residual quantile; with no residual the band collapses.
                        p_q = F.when(ln > 0, F.transform(lv, pct)).otherwise(
                            F.transform(lv, lambda q: d))

                        def with_p(p):
                            def at(h):
                                k = F.floor((h - 1) / m) + 1
                                mean = F.element_at(y, n - m + 1 + F.pmod(h - 1, m)) + k * d
                                root_k = F.sqrt(k.cast("double"))
                                return F.struct(mean.alias("mean"), F.transform(
                                    p, lambda pq: mean + root_k * (pq - d)).alias("q"))

                            per_step = F.transform(steps, at)
                            return F.struct(F.transform(per_step, lambda e: e["mean"]).alias("mean"),
                                            F.transform(per_step, lambda e: e["q"]).alias("quantiles"))
                        return let(p_q, with_p)
                    return let(F.array_sort(r), with_s)
                return let(drift, with_d)
            return let(resid, with_r)
        return let(F.when(n > m0, m0).otherwise(F.lit(1)), with_m)

    null_result = F.lit(None).cast(
        "struct<mean:array<double>,quantiles:array<array<double>>>")
    return F.when(F.size(y) > 0, let(F.size(y), with_n)).otherwise(null_result)


def seasonal_naive(df: DataFrame, values: str, season: int | Column, horizon: int | Column,
                   levels: list[float] | None = None,
                   mean_col: str = "mean", quantiles_col: str = "quantiles") -> DataFrame:
    """Add ``mean`` (array of H) and ``quantiles`` (H arrays of len(levels))
    forecast from the context array column ``values``."""
    fc = "__forecast"
    out = df.withColumn(fc, naive_forecast(F.col(values), season, horizon, levels))
    return (out.withColumn(mean_col, F.col(fc + ".mean"))
            .withColumn(quantiles_col, F.col(fc + ".quantiles")).drop(fc))


def explode_forecast(df: DataFrame, keys: list[str], levels: list[float] | None = None,
                     mean_col: str = "mean", quantiles_col: str = "quantiles",
                     with_mean: bool = True) -> DataFrame:
    """One row per key, step and level: ``step``, ``level``, ``value`` (and ``mean``)."""
    levels = NINE_LEVELS if levels is None else levels
    lv = _lit_levels(levels)
    nq = len(levels)
    rows = F.flatten(F.transform(
        F.col(quantiles_col),
        lambda qs, i: F.transform(
            F.sequence(F.lit(0), F.lit(nq - 1)),
            lambda j: F.struct(
                (i + 1).alias("step"),
                F.element_at(lv, j + 1).alias("level"),
                F.element_at(qs, j + 1).alias("value"),
                F.element_at(F.col(mean_col), i + 1).alias("mean")))))
    out = df.select(*keys, F.inline(rows))
    if not with_mean:
        out = out.drop("mean")
    return out


def explode_interval(df: DataFrame, keys: list[str], levels: list[float],
                     mean_col: str = "mean", quantiles_col: str = "quantiles") -> DataFrame:
    """One row per key and step: ``step``, ``mean`` and ``low``/``median``/``high``.

    ``levels`` must be the three levels used for the forecast, in order
    (low, median, high).
    """
    rows = F.transform(
        F.col(quantiles_col),
        lambda qs, i: F.struct(
            (i + 1).alias("step"),
            F.element_at(F.col(mean_col), i + 1).alias("mean"),
            F.element_at(qs, 1).alias("low"),
            F.element_at(qs, 2).alias("median"),
            F.element_at(qs, 3).alias("high")))
    return df.select(*keys, F.inline(rows))


def forward_fill_array(values: Column) -> Column:
    """Fill nulls in an array with the nearest earlier value; leading nulls
    take the first non-null value. An all-null array stays all null.

    Each value is repeated up to the place of the next one, so the work grows
    with the length of the array only.
    """
    def fill(v: Column) -> Column:
        placed = F.transform(v, lambda x, i: F.struct(i.alias("at"), x.alias("x")))

        def repeat(known: Column) -> Column:
            later = F.transform(F.slice(known, 2, F.greatest(F.lit(0), F.size(known) - 1)), lambda p: p["at"])
            starts, ends = F.concat(F.array(F.lit(0)), later), F.concat(later, F.array(F.size(v)))
            lengths = F.zip_with(starts, ends, lambda a, b: b - a)
            return F.when(F.size(known) == 0, v).otherwise(
                F.flatten(F.zip_with(known, lengths, lambda p, n: F.array_repeat(p["x"], n))))

        return let(F.filter(placed, lambda p: p["x"].isNotNull()), repeat)

    doubles = values.cast("array<double>")
    # Only arrays that hold a null pay for the pass.
    return F.when(F.exists(values, lambda x: x.isNull()), let(doubles, fill)).otherwise(doubles)
