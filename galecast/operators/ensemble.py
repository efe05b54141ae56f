"""An ensemble of unlike forecasters, weighted by how they did on the holdout.

All members forecast from the same context: an item's last filled values. Their held-out
errors are summed into one matrix of products, from which greedy selection finds the
weights: starting from the best member, it adds again and again the member that lowers the
error of the average most. The driver only sees the matrix of products.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.functions.forecaster import naive_forecast
from galecast.functions.linear import linear_forecast
from galecast.operators import series as S
from galecast.operators.training import FitResult, holdout_frame, split_and_fill
from galecast.session import cut_lineage

CONTEXT = 512
ROUNDS = 200


def _last_value(values: Column, horizon: int) -> Column:
    return F.array_repeat(F.element_at(values, -1), horizon)


def _recent_mean(length: int) -> Callable[[Column, int], Column]:
    """The mean of the last values, at every step."""
    def forecast(values: Column, horizon: int) -> Column:
        recent = F.slice(values, F.greatest(F.lit(1), F.size(values) - length + 1), F.lit(length))
        return F.array_repeat(F.aggregate(recent, F.lit(0.0), lambda a, x: a + x) / F.size(recent), horizon)

    return forecast


def _days_mean(season: int, days: int) -> Callable[[Column, int], Column]:
    """For each step the mean of the values at the same time on the last days; the last value
    where there is none. The horizon must not exceed the season."""
    def forecast(values: Column, horizon: int) -> Column:
        def at(step: Column) -> Column:
            same_time = F.transform(F.sequence(F.lit(1), F.lit(days)),
                                    lambda day: F.get(values, F.size(values) - 1 + step - day * season))
            known = F.filter(same_time, lambda x: x.isNotNull())
            return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.size(known)) \
                .otherwise(F.element_at(values, -1))

        return F.transform(F.sequence(F.lit(1), F.lit(horizon)), at)

    return forecast


# Members that need no training, by name. A stored ensemble refers to these names.
MEMBERS: dict[str, Callable[[Column, int], Column]] = {
    "last_value": _last_value,
    "seasonal": lambda values, horizon: naive_forecast(values, 144, horizon)["mean"],
    "last_hour": _recent_mean(6),
    "last_day": _recent_mean(144),
    "three_days": _days_mean(144, 3),
}
# These and the linear model are always part of an ensemble; others join while time is left.
ALWAYS = ["last_value", "seasonal"]


def greedy_weights(products: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights (0 or more, sum 1) that lower the squared error of the members' average.

    ``products`` holds the summed products of the members' errors. The result is never worse
    than the best member.
    """
    times = np.zeros(len(products))
    best, least = times, np.inf
    for used in range(1, rounds + 1):
        tried = (times + np.eye(len(products))) / used
        errors = np.einsum("ki,ij,kj->k", tried, products, tried)
        chosen = int(np.argmin(errors))
        times[chosen] += 1
        if errors[chosen] < least:
            best, least = tried[chosen], errors[chosen]
    return best


def _error_products(forecasts: DataFrame, names: list[str]) -> tuple[int, np.ndarray]:
    """Number of held-out values, and the summed products of the members' errors on them."""
    rows = forecasts.select("actual", F.posexplode(F.arrays_zip(*names)).alias("i", "fc")).select(
        *[(F.col(f"fc.{n}") - F.element_at("actual", F.col("i") + 1)).alias(n) for n in names])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    found = rows.where(F.col(names[0]).isNotNull()).agg(
        F.count(F.lit(1)), *[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, found[1:]):
        products[i, j] = products[j, i] = value or 0.0
    return found[0], products


def fit_ensemble(regular: DataFrame, linear: FitResult, model_id: str, horizon: int = 24,
                 time_left: Callable[[], float] = lambda: float("inf")) -> tuple[DataFrame, list[tuple]]:
    """Weight the members on each item's last ``horizon`` rows; returns the model and a report.

    ``regular`` is the series table that ``linear`` was fitted on. Members beyond the
    constant ones and the linear model are added while ``time_left`` is positive. The report has a row
    ``(model, weight, n, rmse)`` for each member and for the ensemble.
    """
    train, holdout = split_and_fill(cut_lineage(regular), horizon)
    frame = holdout_frame(train, holdout, CONTEXT).where(F.element_at("values", -1).isNotNull())
    steps = linear.model.agg(F.sort_array(F.collect_list(F.struct("step", "weights", "intercept", "offsets"))).alias("steps"))
    by_line = linear_forecast(F.col("values"), F.col("steps"), F.lit(len(linear.weights) - 1))["mean"]
    forecasts = frame.crossJoin(F.broadcast(steps)).withColumn("linear", by_line).drop("steps")
    names = [*ALWAYS, "linear"]
    forecasts = cut_lineage(forecasts.withColumns({n: MEMBERS[n](F.col("values"), horizon) for n in ALWAYS}))
    for name in MEMBERS:
        if name not in names and time_left() > 0:
            forecasts = cut_lineage(forecasts.withColumn(name, MEMBERS[name](F.col("values"), horizon)))
            names.append(name)

    n, products = _error_products(forecasts, names)
    weights = greedy_weights(products)

    def rmse(w: np.ndarray) -> float | None:
        return float(max(w @ products @ w, 0.0) / n) ** 0.5 if n else None

    report = [(name, float(weights[i]), n, rmse(np.eye(len(names))[i])) for i, name in enumerate(names)]
    report.append(("ensemble", None, n, rmse(weights)))
    config = json.loads(linear.model.first()["config"])
    config |= {"kind": "ensemble", "context": CONTEXT, "members": dict(zip(names, weights.tolist())), "holdout_rmse": rmse(weights)}
    model = linear.model.withColumn("model_id", F.lit(model_id)).withColumn("config", F.lit(json.dumps(config)))
    return model, report


def _times(weight: float) -> Callable[[Column], Column]:
    return lambda x: weight * x


def ensemble_forecast(context: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Add ``mean``, the weighted sum of the stored members' forecasts, to each context.

    ``values`` holds an item's last filled values, as many as the model's ``context`` if there are.
    """
    steps = model_rows.agg(F.sort_array(F.collect_list(F.struct("step", "weights", "intercept", "offsets"))).alias("steps"))
    config = json.loads(model_rows.first()["config"])
    horizon = config["prediction_length"]
    values = F.col("values")
    total = F.array_repeat(F.lit(0.0), horizon)
    for name, weight in config["members"].items():
        if weight:
            part = (linear_forecast(values, F.col("steps"), F.lit(config["lags"]))["mean"] if name == "linear"
                    else MEMBERS[name](values, horizon))
            total = F.zip_with(total, F.transform(part, _times(weight)), lambda a, b: a + b)
    return context.crossJoin(F.broadcast(steps)).withColumn("mean", total).drop("steps")
