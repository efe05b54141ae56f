"""Filling long gaps by smoothing over the whole series.

The smoothed values x of a series minimise the squared distances from the known targets plus
``stiffness`` times the squared steps from each x to the next: a local-level model, whose exact
solution runs once forward and once backward through the series (the Kalman smoother).

So that no task needs a whole series, it is cut into chunks. Each chunk first reduces to a
quadratic function of two numbers, the last x of the chunk before it and its own last x. These
few functions settle the last x of all chunks of a series; then each chunk is smoothed between
its two ends. The result does not depend on where the cuts are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.operators import series as S
from galecast.session import cut_lineage, ship_package

# Chunks that are worked on together, position by position.
TOGETHER = 64


def _blocks(batch: pa.RecordBatch):
    """Values of up to ``TOGETHER`` chunks at a time as a matrix: (rows, values, known, lengths)."""
    values = batch.column("values")
    for at in range(0, batch.num_rows, TOGETHER):
        lists = values.slice(at, TOGETHER).to_pylist()
        sizes = np.array([len(v) for v in lists])
        block = np.full((len(lists), sizes.max()), np.nan)
        for row, v in zip(block, lists):
            row[:len(v)] = np.array(v, dtype=np.float64)
        known = ~np.isnan(block)
        yield batch.slice(at, TOGETHER), np.where(known, block, 0.0), known.astype(np.float64), sizes


def _reduce(stiffness: float):
    """For each chunk the terms ``aa u^2 + 2 ab u v + bb v^2 - 2 a u - 2 b v`` of its least sum, where
    ``u`` is the last x before the chunk and ``v`` its own last one."""
    def run(batches):
        for batch in batches:
            for rows, y, known, sizes in _blocks(batch):
                first = (rows.column("chunk").to_numpy() > 0) * stiffness
                aa, ab, bb, a, b = first.copy(), -first, first.copy(), np.zeros(len(y)), np.zeros(len(y))
                for t in range(y.shape[1]):
                    if t:
                        own = t < sizes
                        rest = bb + stiffness
                        aa, a = np.where(own, aa - ab * ab / rest, aa), np.where(own, a - ab * b / rest, a)
                        ab, b, bb = (np.where(own, x * stiffness / rest, x) for x in (ab, b, bb))
                    bb, b = bb + known[:, t], b + y[:, t]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("item_id"), rows.column("chunk"), *map(pa.array, (aa, ab, bb, a, b))],
                    ["item_id", "chunk", "aa", "ab", "bb", "a", "b"])

    return run


def _ends(chunks: pd.DataFrame) -> pd.DataFrame:
    """Last x of every chunk of one series; null if the series has no known value."""
    chunks = chunks.sort_values("chunk")
    aa, ab, bb, a, b = (chunks[c].to_numpy() for c in ("aa", "ab", "bb", "a", "b"))
    diagonal, right = bb + np.append(aa[1:], 0.0), b + np.append(a[1:], 0.0)
    for k in range(1, len(bb)):
        share = ab[k] / diagonal[k - 1]
        diagonal[k] -= share * ab[k]
        right[k] -= share * right[k - 1]
    x = np.full(len(bb), np.nan)
    if diagonal[-1] > 1e-12:
        x[-1] = right[-1] / diagonal[-1]
        for k in range(len(bb) - 2, -1, -1):
            x[k] = (right[k] - ab[k + 1] * x[k + 1]) / diagonal[k]
    return pd.DataFrame({"item_id": chunks["item_id"], "chunk": chunks["chunk"], "before": np.append(np.nan, x[:-1]), "last": x})


def _smooth(stiffness: float):
    """All x of each chunk between its two ends."""
    def run(batches):
        for batch in batches:
            for rows, y, known, sizes in _blocks(batch):
                before, last = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("before", "last"))
                first = (rows.column("chunk").to_numpy() > 0) * stiffness
                weight, total = np.empty_like(y), np.empty_like(y)
                w, s = first, first * np.nan_to_num(before)
                for t in range(y.shape[1]):
                    if t:
                        w, s = (x * stiffness / (w + stiffness) for x in (w, s))
                    w, s = w + known[:, t], s + y[:, t]
                    weight[:, t], total[:, t] = w, s
                x = np.empty_like(y)
                for t in range(y.shape[1] - 1, -1, -1):
                    later = x[:, t + 1] if t + 1 < y.shape[1] else last
                    x[:, t] = np.where(t == sizes - 1, last, (total[:, t] + stiffness * later) / (weight[:, t] + stiffness))
                lists = [row[:size].tolist() for row, size in zip(x, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("item_id", "timestamp", "values")), pa.array(lists, pa.list_(pa.float64()))],
                    ["item_id", "timestamp", "target", "smooth"])

    return run


def fill_smoothed(regular: DataFrame, stiffness: float = 3.0, chunk: int = S.CHUNK_ROWS) -> DataFrame:
    """Fill the null targets of a regular series table from the values around them.

    Inside a gap the filled values lie on a straight line between levels that rest on the readings
    before and after it; at the ends of a series they are constant. ``filled`` marks them. A series without any
    value stays null.
    """
    ship_package(regular.sparkSession)
    chunks = cut_lineage(S.series_chunks(regular, lags=1, horizon=0, chunk=chunk, extra=["timestamp"])
                         .select("item_id", "chunk", "values", "timestamp"))
    terms = chunks.mapInArrow(_reduce(stiffness), "item_id string, chunk long, aa double, ab double, bb double, a double, b double")
    ends = terms.groupBy("item_id").applyInPandas(_ends, "item_id string, chunk long, before double, last double")
    smooth = chunks.join(ends, ["item_id", "chunk"]).mapInArrow(
        _smooth(stiffness), "item_id string, timestamp array<timestamp_ntz>, target array<double>, smooth array<double>")
    rows = smooth.select("item_id", F.inline(F.arrays_zip("timestamp", "target", "smooth")))
    estimate = F.when(~F.isnan("smooth"), F.col("smooth"))
    return rows.select("item_id", "timestamp", F.coalesce("target", estimate).alias("target"),
                       (F.col("target").isNull() & estimate.isNotNull()).alias("filled"))
