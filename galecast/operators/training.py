"""Fitting the shared linear forecaster.

One model for all series maps L mean-scaled lags plus an intercept to each
of H steps. Given a regular series table (one row per item and bucket, nulls
for gaps):

1. each item's last H buckets are held out before any filling; the rest is
   filled forward (leading gaps back-filled);
2. every complete window of L past and H next values is scaled by the mean
   absolute value of its past (1 when 0);
3. the executors sum X'X and X'Y over all windows (X = scaled past plus a
   constant 1, Y = scaled next values, each window weighted by its scale
   squared so the loss is the unscaled squared error) in one pass; only
   these (L+1) x (L+1+H) sums reach the driver, whatever the data size;
4. candidates W = (X'X + lam I)^-1 (X'Y + lam W0) shrink toward a prior W0
   ("repeat the last value", or a base model when fine-tuning). The prior
   itself is the first candidate; the one with the best holdout score (RMSE
   unless another metric is named) is kept. Candidates are tried until the time limit, the first always
   finishes;
5. per step, percentiles of the scaled training residuals become the
   stored offsets.
"""

from __future__ import annotations

import json
import math
import time
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from galecast.functions.forecaster import NINE_LEVELS
from galecast.functions.linear import linear_forecast
from galecast.operators import series as S
from galecast.session import cut_lineage, ship_package


# Lower is better for all of them.
METRICS = ("RMSE", "MAE", "WQL")


@dataclass
class FitResult:
    """A fitted model and how it was chosen."""
    model: DataFrame                    # model rows (model_id, version 0, step, ...)
    weights: np.ndarray                 # (L + 1) x H, intercept in the last row
    holdout_rmse: float | None
    candidates: list[dict] = field(default_factory=list)
    examples: int = 0
    scores: dict[str, float | None] = field(default_factory=dict)  # n and each of METRICS


class Candidate(NamedTuple):
    """A model that was tried and how it did on the holdout."""
    weights: np.ndarray
    lam: float | None
    offsets: list[list[float]] | None
    scores: dict[str, float | None]


# How strongly candidates shrink toward the prior, in the order in which they are tried.
SHRINKAGE = (1e-2, 1e-1, 1e-3, 1.0, 1e-4)


def split_and_fill(regular: DataFrame, horizon: int) -> tuple[DataFrame, DataFrame]:
    """(filled train rows, holdout rows with their step 1..H)."""
    w = Window.partitionBy("item_id").orderBy(F.col("timestamp").desc())
    ranked = regular.withColumn("__rn", F.row_number().over(w))
    train = S.fill_forward(ranked.where(F.col("__rn") > horizon).drop("__rn"))
    holdout = ranked.where(F.col("__rn") <= horizon).select(
        "item_id", "timestamp", (F.lit(horizon + 1) - F.col("__rn")).alias("step"),
        F.col("target").alias("actual"))
    return train, holdout


def chunk_windows(batch, columns: list[str], lags: int, horizon: int, chunk: int):
    """For each chunk, the complete windows that it owns: a matrix for each of ``columns``
    with a row of ``lags + horizon`` values per window."""
    from numpy.lib.stride_tricks import sliding_window_view
    arrays = [(c.offsets.to_numpy(), c.values.to_numpy(zero_copy_only=False).astype(np.float64))
              for c in map(batch.column, columns)]
    ks, ns, starts = (batch.column(c).to_numpy() for c in ("chunk", "n", "start"))
    width = lags + horizon
    for i in range(batch.num_rows):
        k, n, start = int(ks[i]), int(ns[i]), int(starts[i])
        lo = max(k * chunk + 1, lags)
        hi = min((k + 1) * chunk, n - horizon)
        values = [flat[offsets[i]:offsets[i + 1]] for offsets, flat in arrays]
        if lo > hi or len(values[0]) < width:
            continue
        # Row j of a view covers rows start+j .. start+j+L+H-1 of the series.
        yield [sliding_window_view(v, width)[lo - lags + 1 - start: hi - lags + 2 - start] for v in values]


def _chunk_windows(batch, lags: int, horizon: int, chunk: int):
    """Yield (past, future) matrices of the complete windows each chunk owns."""
    for block, in chunk_windows(batch, ["values"], lags, horizon, chunk):
        block = block[~np.isnan(block).any(axis=1)]
        if len(block):
            yield block[:, :lags], block[:, lags:]


def _scale(past: np.ndarray) -> np.ndarray:
    s = np.abs(past).mean(axis=1, keepdims=True)
    return np.where(s == 0, 1.0, s)


def _gram_partials(lags: int, horizon: int, chunk: int):
    p = lags + 1

    def run(batches):
        import pyarrow as pa
        xtx = np.zeros((p, p))
        xty = np.zeros((p, horizon))
        count = 0
        for batch in batches:
            for past, fut in _chunk_windows(batch, lags, horizon, chunk):
                s = _scale(past)
                # Rows are the scaled examples weighted by scale^2, so the fit
                # minimises the unscaled squared error that holdout RMSE measures:
                # (z, 1) * s = (past, s) and (future / s) * s = future.
                x = np.hstack([past, s])
                xtx += x.T @ x
                xty += x.T @ fut
                count += len(past)
        flat = np.concatenate([xtx.ravel(), xty.ravel(), [float(count)]])
        yield pa.RecordBatch.from_pydict({"part": [flat.tolist()]})
    return run


def summed_places(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of the tasks' values for each of ``size`` places; absent places are 0.

    ``parts`` has columns ``place`` and ``value``. The driver receives one number per place.
    """
    total = np.zeros(size)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    return total


def gram_sums(chunks: DataFrame, lags: int, horizon: int,
              chunk: int = S.CHUNK_ROWS) -> tuple[np.ndarray, np.ndarray, int]:
    """X'X, X'Y and the example count, summed on the executors.

    Each task forms its chunks' windows with numpy and reduces them to one
    vector; the vectors are summed position-wise by a grouped aggregate, so
    the driver receives (L+1)(L+1+H)+1 numbers.
    """
    p = lags + 1
    ship_package(chunks.sparkSession)
    schema = T.StructType([T.StructField("part", T.ArrayType(T.DoubleType()))])
    parts = chunks.mapInArrow(_gram_partials(lags, horizon, chunk), schema)
    vec = summed_places(parts.select(F.posexplode("part").alias("place", "value")), p * p + p * horizon + 1)
    xtx = vec[:p * p].reshape(p, p)
    xty = vec[p * p:p * p + p * horizon].reshape(p, horizon)
    return xtx, xty, int(round(vec[-1]))


def naive_prior(lags: int, horizon: int) -> np.ndarray:
    """'Repeat the last value': weight 1 on the newest lag, no intercept."""
    w0 = np.zeros((lags + 1, horizon))
    w0[lags - 1, :] = 1.0
    return w0


def prior_from_model(model_rows: list, lags: int, horizon: int) -> np.ndarray:
    w0 = np.zeros((lags + 1, horizon))
    for r in model_rows:
        h = int(r["step"]) - 1
        if 0 <= h < horizon:
            w0[:lags, h] = np.asarray(r["weights"], dtype=float)
            w0[lags, h] = float(r["intercept"])
    return w0


def solve(xtx: np.ndarray, xty: np.ndarray, w0: np.ndarray, lam: float) -> np.ndarray:
    p = xtx.shape[0]
    return np.linalg.solve(xtx + lam * np.eye(p), xty + lam * w0)


def _model_steps(w: np.ndarray, offsets: list[list[float]] | None, levels: list[float]):
    lags = w.shape[0] - 1
    rows = []
    for h in range(w.shape[1]):
        rows.append({"step": h + 1, "weights": [float(x) for x in w[:lags, h]],
                     "intercept": float(w[lags, h]),
                     "offsets": offsets[h] if offsets else [0.0] * len(levels)})
    return rows


def model_frame(spark, models: list[tuple[np.ndarray, list[list[float]] | None]], levels: list[float]) -> DataFrame:
    """Models (weights, offsets) as one row each of step structs (H x (L+1) numbers),
    broadcast to the rows they score."""
    rows = [(i, [(r["step"], r["weights"], r["intercept"], r["offsets"]) for r in _model_steps(w, offsets, levels)],
             w.shape[0] - 1) for i, (w, offsets) in enumerate(models)]
    return spark.createDataFrame(
        rows, "candidate int, steps array<struct<step:int,weights:array<double>,intercept:double,"
              "offsets:array<double>>>, lags int")


def holdout_frame(train: DataFrame, holdout: DataFrame, lags: int) -> DataFrame:
    """Per item: its last L filled train values and its held-out actuals by step."""
    ctx = S.last_values(train, lags).select("item_id", "values")
    actual = holdout.groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("step", "actual"))).alias("actual"))
    return ctx.join(actual, "item_id")


def _errors(frame: DataFrame, models: list, levels: list[float]) -> DataFrame:
    """Per model, item and step: forecast and actual (non-null actuals only).

    ``quantiles`` has a value for each level; without offsets all equal the mean."""
    model = F.broadcast(model_frame(frame.sparkSession, models, levels))
    fc = linear_forecast(F.col("values"), F.col("steps"), F.col("lags"))
    return (frame.crossJoin(model).select("candidate", "item_id", "actual", fc.alias("fc"))
            .select("candidate", "item_id", "actual", F.posexplode(F.arrays_zip("fc.mean", "fc.quantiles")).alias("i", "fc"))
            .select("candidate", "item_id", (F.col("i") + 1).alias("step"), "fc.mean", "fc.quantiles",
                    F.element_at("actual", F.col("i") + 1).alias("actual"))
            .where(F.col("actual").isNotNull()))


def holdout_errors(frame: DataFrame, w: np.ndarray, levels: list[float]) -> DataFrame:
    """Per item and step: a model's forecast and the actual value (non-null actuals only)."""
    return _errors(frame, [(w, None)], levels).drop("candidate")


def candidate_scores(frame: DataFrame, models: list, levels: list[float]) -> list[dict[str, float | None]]:
    """For each model (weights, offsets) the number of held-out values ``n`` and its score by each of ``METRICS``.

    All models are scored in one pass. All values are pooled; items without a training value are
    left out. WQL is the mean quantile loss over all levels, relative to the size of the actual values."""
    err = F.col("mean") - F.col("actual")
    off = F.transform("quantiles", lambda v: F.col("actual") - v)
    losses = F.zip_with(off, F.array(*map(F.lit, levels)), lambda e, q: 2 * F.greatest(q * e, (q - 1) * e))
    size = F.sum(F.abs("actual")) * len(levels)
    found = (_errors(frame, models, levels).where(F.col("mean").isNotNull()).groupBy("candidate")
             .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("RMSE"), F.avg(F.abs(err)).alias("MAE"),
                  (F.sum(F.aggregate(losses, F.lit(0.0), lambda a, x: a + x)) / F.nullif(size, F.lit(0.0))).alias("WQL"))
             .collect())
    scores = {r["candidate"]: {k: r[k] for k in ("n", *METRICS)} for r in found}
    return [scores.get(i, {"n": 0, **dict.fromkeys(METRICS)}) for i in range(len(models))]


def _residual_counts(models: list[np.ndarray], edges: np.ndarray, chunk: int):
    """Number of scaled residuals of each model and step between its neighbouring ``edges`` (K x H x M)."""
    lags, horizon = models[0].shape[0] - 1, models[0].shape[1]
    bins = edges.shape[2] + 1

    def run(batches):
        import pyarrow as pa
        counts = np.zeros((len(models), horizon, bins), np.int64)
        for batch in batches:
            for past, fut in _chunk_windows(batch, lags, horizon, chunk):
                s = _scale(past)
                x, scaled = np.hstack([past / s, np.ones((len(past), 1))]), fut / s
                for k, w in enumerate(models):
                    residuals = scaled - x @ w
                    for h in range(horizon):
                        counts[k, h] += np.bincount(np.searchsorted(edges[k, h], residuals[:, h], "right"), minlength=bins)
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts.ravel()[places])], ["place", "value"])
    return run


def residual_offsets(chunks: DataFrame, w: np.ndarray, levels: list[float],
                     chunk: int = S.CHUNK_ROWS) -> list[list[float]]:
    """Per step, the ``levels`` percentiles of scaled training residuals
    (non-decreasing by construction); zeros when there are no windows."""
    return offsets_of_models(chunks, [w], levels, chunk)[0]


def offsets_of_models(chunks: DataFrame, models: list[np.ndarray], levels: list[float],
                      chunk: int = S.CHUNK_ROWS) -> list[list[list[float]]]:
    """``residual_offsets`` of several models, which share each pass over the windows.

    Tasks only count residuals between edges: first between coarse ones of all sizes, then
    between fine ones around each percentile. The result is exact to about a millionth of its size."""
    horizon = models[0].shape[1]
    ship_package(chunks.sparkSession)
    edges = np.tile(np.sinh(np.linspace(-40, 40, 2048)) * 1e-4, (len(models), horizon, 1))
    found = np.zeros((len(models), horizon, len(levels)))
    for _ in range(2):
        bins = edges.shape[2] + 1
        parts = chunks.mapInArrow(_residual_counts(models, edges, chunk), "place long, value long")
        reached = summed_places(parts, len(models) * horizon * bins).reshape(-1, horizon, bins).cumsum(axis=2)
        if not reached[0, 0, -1]:
            return found.tolist()
        finer = np.empty((len(models), horizon, 256 * len(levels)))
        for k, h in np.ndindex(len(models), horizon):
            at = np.searchsorted(reached[k, h], np.ceil(np.array(levels) * reached[k, h, -1]))
            low, high = edges[k, h, np.maximum(at - 1, 0)], edges[k, h, np.minimum(at, bins - 2)]
            found[k, h] = (low + high) / 2
            finer[k, h] = np.sort(np.linspace(low, high, 256).ravel())
        edges = finer
    return found.tolist()


def fit_forecaster(regular: DataFrame, model_id: str, lags: int = 144, horizon: int = 24,
                   eval_metric: str = "RMSE", **options) -> FitResult:
    """Fit the shared linear forecaster on a regular series table.

    The candidate with the best ``eval_metric`` on the holdout is kept. Options are those
    of ``fit_by_metric``.
    """
    return fit_by_metric(regular, model_id, [eval_metric], lags, horizon, **options)[eval_metric]


def fit_by_metric(regular: DataFrame, model_id: str, metrics: list[str], lags: int = 144, horizon: int = 24,
                  prior: np.ndarray | None = None, levels: list[float] | None = None,
                  time_limit: float = 100.0, step_seconds: int = S.TEN_MINUTES,
                  extra_config: dict | None = None,
                  report_path: str | None = None) -> dict[str, FitResult]:
    """For each of ``metrics`` the best of the same candidates on the holdout.

    ``prior`` is the model to shrink toward ((L+1) x H, intercept last);
    "repeat the last value" when None. Returns the chosen models' rows with
    version 0 (the model table assigns the stored version). ``report_path`` gets the
    holdout RMSE of the first metric's model.
    """
    unknown = set(metrics) - set(METRICS)
    if unknown or not metrics:
        raise ValueError(f"evaluation metrics are {', '.join(METRICS)}, not {', '.join(sorted(unknown)) or 'none'}")
    start = time.monotonic()
    levels = NINE_LEVELS if levels is None else levels
    spark = regular.sparkSession
    w0 = naive_prior(lags, horizon) if prior is None else prior
    # The regular grid feeds the holdout, the holdout contexts and the chunks:
    # materialised once in the shared folder.
    regular = cut_lineage(regular)
    train, holdout = split_and_fill(regular, horizon)
    frame = holdout_frame(train, holdout, lags).cache()
    # Chunks hold the filled series once (plus small overlaps); windows are
    # formed inside each task and never materialised as rows. They feed the
    # Gram sums and the residuals, so they are kept, spilling to disk.
    windows = S.series_chunks(train, lags, horizon).persist(StorageLevel.MEMORY_AND_DISK)

    # The prior guards against a fit that does worse. One candidate is always fitted; the
    # time limit only stops further ones.
    xtx, xty, n_examples = gram_sums(windows, lags, horizon)
    base = max(np.trace(xtx) / xtx.shape[0], 1e-12)
    tried = [(w0, None)] + [(solve(xtx, xty, w0, alpha * base), alpha * base)
                            for alpha in (SHRINKAGE if n_examples else ())]
    offsets: list = []
    # Only a time limit needs one candidate after the other.
    together = len(tried) if math.isinf(time_limit) else 1
    for at in range(0, len(tried), together):
        if len(offsets) > 1 and time.monotonic() - start >= time_limit:
            break
        models = [w for w, _ in tried[at:at + together]]
        # Only the quantile loss needs the offsets of every candidate.
        offsets += offsets_of_models(windows, models, levels) if "WQL" in metrics else [None] * len(models)
    scores = candidate_scores(frame, [(w, o) for (w, _), o in zip(tried, offsets)], levels)
    candidates = [Candidate(w, lam, o, s) for (w, lam), o, s in zip(tried, offsets, scores)]

    fits = {}
    for metric in metrics:
        best = min(candidates, key=lambda c: math.inf if c.scores[metric] is None else c.scores[metric])
        offsets = best.offsets or residual_offsets(windows, best.weights, levels)
        tried = [{"lambda": c.lam, f"holdout_{metric.lower()}": c.scores[metric]} for c in candidates]
        config = {"lags": lags, "prediction_length": horizon, "levels": levels,
                  "scaling": "mean_abs", "step_seconds": step_seconds, "target": "ActivePower",
                  "eval_metric": metric, "lambda": best.lam, "holdout_rmse": best.scores["RMSE"],
                  "examples": n_examples, "candidates": tried, **(extra_config or {})}
        rows = [(model_id, 0, r["step"], r["weights"], r["intercept"], levels, r["offsets"],
                 json.dumps(config)) for r in _model_steps(best.weights, offsets, levels)]
        model = spark.createDataFrame(rows, "model_id string, version int, step int, "
                                            "weights array<double>, intercept double, "
                                            "levels array<double>, offsets array<double>, "
                                            "config string")
        fits[metric] = FitResult(model, best.weights, best.scores["RMSE"], tried, n_examples, best.scores)
    if report_path:
        # Holdout RMSE of the chosen model per series, and overall (item_id null).
        err = F.col("mean") - F.col("actual")
        (holdout_errors(frame, fits[metrics[0]].weights, levels).rollup("item_id")
         .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
         .write.parquet(report_path))
    frame.unpersist()
    windows.unpersist()
    return fits
