"""Boosted trees for a binary label that use missing values as they are.

Trees grow level by level. The executors sum the first and second derivatives of the logistic
loss of all rows, for each node and each interval of every feature's values; missing values have
a place of their own. The driver picks each node's split from these sums, whose number does not
depend on the rows, and sends missing values to the side that lowers the loss more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galecast.operators.training import summed_places
from galecast.session import cut_lineage, ship_package

# A split sends rows with ``feature <= cut`` to node 2i + 1, others to 2i + 2; a leaf has no feature.
TREES_SCHEMA = "tree int, node int, feature string, cut double, missing_left boolean, value double, gain double"
INTERVALS = 128
SHRINK = 1.0            # added to the second derivatives: keeps the values of small nodes low
LEAST_WEIGHT = 1.0      # least sum of second derivatives on each side of a split
LEAST_GAIN = 1e-6


def _is_missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c)


def cut_points(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Up to ``INTERVALS`` quantiles of each feature's known values, the largest value included."""
    shares = [i / INTERVALS for i in range(1, INTERVALS + 1)]
    found = rows.agg(*[F.percentile_approx(F.when(~_is_missing(f), F.col(f)), shares, 10000).alias(f) for f in features]).first()
    return [np.unique(np.array(found[f] or [], dtype=np.float64)) for f in features]


def _go_down(tree: dict[int, tuple], x: np.ndarray) -> np.ndarray:
    """Node that each row of ``x`` reaches; ``tree`` has (feature, cut, missing_left) by node."""
    node = np.zeros(len(x), np.int64)
    for i in sorted(tree):
        feature, cut, missing_left = tree[i]
        here = np.flatnonzero(node == i)
        values = x[here, feature]
        left = np.where(np.isnan(values), missing_left, values <= cut)
        node[here] = np.where(left, 2 * i + 1, 2 * i + 2)
    return node


def _derivatives(features: list[str], cuts: list[np.ndarray], done: list, tree: dict, level: int):
    """Sums of first and second derivatives and rows by node of the level, feature and interval."""
    first, nodes, width = 2 ** level - 1, 2 ** level, INTERVALS + 2

    def run(batches):
        total = np.zeros((3, nodes * len(features) * width))
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False).astype(np.float64) for f in features])
            y = batch.column("label").to_numpy(zero_copy_only=False)
            margin = np.zeros(len(x))
            for splits, values in done:
                margin += values[_go_down(splits, x)]
            p = 1 / (1 + np.exp(-margin))
            node = _go_down(tree, x) - first
            open_ = node >= 0                     # others have ended in a leaf higher up
            for f, known in enumerate(cuts):
                # Missing values come last; values above all cuts do not occur, but for rounding.
                place = np.where(np.isnan(x[:, f]), width - 1, np.searchsorted(known, x[:, f]))
                at = ((node * len(features) + f) * width + place)[open_]
                for i, weight in enumerate((p - y, p * (1 - p), np.ones(len(x)))):
                    total[i] += np.bincount(at, weight[open_], total.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    return run


def _score(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINK)


def best_split(sums: np.ndarray, cuts: list[np.ndarray]) -> tuple | None:
    """(gain, feature, cut, missing_left, left sums, right sums) of a node, or None.

    ``sums`` holds derivatives and rows (3) of each feature and interval."""
    best = None
    for f, known in enumerate(cuts):
        whole, missing = sums[:, f].sum(axis=1), sums[:, f, -1]
        below = sums[:, f, :-1].cumsum(axis=1)[:, :len(known)]
        for missing_left in (False, True):
            left = below + missing[:, None] if missing_left else below
            right = whole[:, None] - left
            gain = (_score(*left[:2]) + _score(*right[:2]) - _score(*whole[:2])) / 2
            usable = (np.minimum(left[1], right[1]) >= LEAST_WEIGHT) & (np.minimum(left[2], right[2]) > 0.5)
            gain = np.where(usable, gain, -np.inf)
            if len(gain) and gain.max() > (best[0] + 1e-12 if best else LEAST_GAIN):
                at = int(gain.argmax())
                best = float(gain[at]), f, float(known[at]), missing_left, left[:, at], right[:, at]
    return best


def fit_trees(labelled: DataFrame, features: list[str], rounds: int = 10, depth: int = 5, rate: float = 0.3) -> DataFrame:
    """Fit boosted trees on ``label`` (0 or 1); returns them in the layout of ``TREES_SCHEMA``.

    Null and NaN features are missing; no row is dropped and no value filled in.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = cut_lineage(labelled.select(F.col("label").cast("double").alias("label"), *[F.col(f).cast("double").alias(f) for f in features]))
    cuts = cut_points(rows, features)
    done, out = [], []
    for number in range(rounds):
        tree: dict[int, tuple] = {}
        values = np.zeros(2 ** (depth + 1) - 1)
        for level in range(depth):
            shape = (3, 2 ** level, len(features), INTERVALS + 2)
            parts = rows.mapInArrow(_derivatives(features, cuts, done, tree, level), "place long, value double")
            sums = summed_places(parts, int(np.prod(shape))).reshape(shape)
            for i in range(2 ** level):
                node = 2 ** level - 1 + i
                if node and (node - 1) // 2 not in tree:
                    continue
                if not node:
                    values[0] = -rate * sums[0, 0, 0].sum() / (sums[1, 0, 0].sum() + SHRINK)
                found = best_split(sums[:, i], cuts)
                if found:
                    gain, feature, cut, missing_left, *sides = found
                    tree[node] = feature, cut, missing_left
                    out.append((number, node, features[feature], cut, missing_left, None, gain))
                    for child, (g, h, _) in zip((2 * node + 1, 2 * node + 2), sides):
                        values[child] = -rate * g / (h + SHRINK)
            if not any(node >= 2 ** level - 1 for node in tree):
                break
        leaves = {0, *(c for node in tree for c in (2 * node + 1, 2 * node + 2))} - set(tree)
        out += [(number, node, None, None, None, float(values[node]), None) for node in sorted(leaves)]
        done.append((tree, values))
    return spark.createDataFrame(out, TREES_SCHEMA)


def tree_probability(trees: DataFrame) -> Column:
    """Probability of label 1 under stored trees, as an expression over the feature columns."""
    nodes = {(r["tree"], r["node"]): r for r in trees.collect()}          # at most rounds * 2 ** (depth + 1) rows

    def value(tree: int, node: int) -> Column:
        r = nodes[tree, node]
        if r["feature"] is None:
            return F.lit(r["value"])
        left = F.when(_is_missing(r["feature"]), F.lit(r["missing_left"])).otherwise(F.col(r["feature"]) <= r["cut"])
        return F.when(left, value(tree, 2 * node + 1)).otherwise(value(tree, 2 * node + 2))

    margin = sum((value(tree, 0) for tree in sorted({t for t, _ in nodes})), F.lit(0.0))
    return 1 / (1 + F.exp(-margin))


def feature_importance(trees: DataFrame, labelled: DataFrame, features: list[str]) -> DataFrame:
    """``feature, missing, splits, gain``: rows without the feature, its splits, and its share of all gain."""
    counts = labelled.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), _is_missing(f).cast("long").alias("missing")) for f in features])))
    used = trees.where(F.col("feature").isNotNull()).groupBy("feature").agg(F.count("*").alias("splits"), F.sum("gain").alias("gain"))
    names = labelled.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    total = F.sum("gain").over(Window.partitionBy(F.lit(0)))
    return (names.join(counts.groupBy("feature").agg(F.sum("missing").alias("missing")), "feature", "left")
            .join(used, "feature", "left")
            .select("feature", F.coalesce("missing", F.lit(0)).alias("missing"), F.coalesce("splits", F.lit(0)).alias("splits"),
                    F.coalesce(F.col("gain") / total, F.lit(0.0)).alias("gain")))
