"""Whitening of embedding vectors through their distinct values.

Vectors are put on an integer grid, where many become identical. Each distinct vector is
kept once, with the number of rows that have it as its weight: the covariance is a sum of
weighted products of distinct vectors, each of them is whitened once, and the rows take
the result from there. On the grid all sums are exact, so results do not depend on how
the rows are spread over tasks.

A task first numbers the distinct vectors that it reads. Rows find their result by this
number, so a vector that very many rows share never gathers them in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.llm.texts import keep_table, offsets_of
from galecast.session import ship_package

# A task forgets the vectors it has numbered when they exceed this size.
NUMBERED_BYTES = 64 << 20
# Entries on the grid lie within this bound, so that sums over many rows stay exact.
GRID_BOUND = 2.0 ** 31 - 1
# Directions with a smaller share of the total variance are rounding errors.
NO_VARIANCE = 1e-12


def on_grid(vector: str, scale: float, shift: int) -> Column:
    """``floor(scale * entry) + shift`` of every entry, as long.

    Null for a vector that is null or holds a null, NaN or infinite entry. Entries beyond
    the 32-bit range are moved to its end.
    """
    def place(c: Column) -> Column:
        moved = F.floor(c * scale).cast("double") + shift
        return F.greatest(F.lit(-GRID_BOUND), F.least(F.lit(GRID_BOUND), moved)).cast("long")

    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(entries, place))


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Rows of a list column, all of the same length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets_of(np.full(len(matrix), matrix.shape[1])), pa.array(matrix.ravel()))


def _number_vectors(dimensions: int):
    """Number the distinct vectors that a task reads.

    Gives a row for each input row, with its key and the number of its vector, and one for
    each distinct vector, with its number, itself and how many rows have it.
    """
    names = ["key", "number", "x", "copies"]
    at_once = max(1, NUMBERED_BYTES // (8 * dimensions))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        numbers, copies = {}, []
        key_type = None

        def distinct() -> pa.RecordBatch:
            x = np.frombuffer(b"".join(numbers), np.int64).reshape(-1, dimensions)
            return pa.RecordBatch.from_arrays([
                pa.nulls(len(x), key_type), pa.array(np.arange(first, first + len(x))), _lists(x),
                pa.array(copies, pa.int64())], names)

        for batch in batches:
            key_type = batch.column(0).type
            own = []
            for vector in _matrix(batch.column(1)):
                place = numbers.setdefault(vector.tobytes(), len(copies))
                if place == len(copies):
                    copies.append(0)
                copies[place] += 1
                own.append(first + place)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(own, pa.int64()), pa.nulls(len(own), pa.list_(pa.int64())),
                pa.nulls(len(own), pa.int64())], names)
            if len(copies) > at_once:
                yield distinct()
                first += len(copies)
                numbers, copies = {}, []
        if numbers:
            yield distinct()

    return run


def _weighted_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of weights, then the weighted sum of each dimension; exact integers."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            weight = batch.column(1).to_numpy()[:, None]
            total = total + (np.hstack([np.ones_like(weight), _matrix(batch.column(0))]) * weight).sum(axis=0)
    total = np.atleast_1d(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["place", "value"])


def _weighted_products(centre: np.ndarray):
    """Weighted products of the vectors' differences from ``centre``, summed over a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if batch.num_rows:
                apart = (_matrix(batch.column(0)) - centre).astype(np.float64)
                total += (apart * batch.column(1).to_numpy()[:, None]).T @ apart
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    return run


def _totals(parts: DataFrame, size: int) -> list:
    """Sums of the tasks' values for each of ``size`` places."""
    found = {row["place"]: row["value"] for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect()}
    return [found.get(place, 0) for place in range(size)]


def _covariance(vectors: DataFrame, centre: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """Covariance of weighted vectors around their mean ``centre + rest``."""
    products = vectors.mapInArrow(_weighted_products(centre), "place long, value double")
    return np.array(_totals(products, len(centre) ** 2)).reshape(len(centre), -1) / n - np.outer(rest, rest)


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and, as columns, their unit eigenvectors.

    Directions without variance are left out, so there may be fewer than ``components``.
    """
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > NO_VARIANCE * max(np.trace(covariance), 1.0)]
    return values[order], axes[:, order]


def _whiten(n: int, centre: np.ndarray, rest: np.ndarray, axes: np.ndarray):
    """Each vector's exact distance from the mean ``centre + rest / n`` and its place on ``axes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _matrix(batch.column(0)) - centre
                rough = ((apart * float(n) - rest) ** 2).sum(axis=1)
                exact = ((apart * n - rest) ** 2).sum(axis=1)     # wraps around only where rough is too large
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], pa.array(exact, mask=rough > 2.0 ** 63 * (1 - 1e-9)),
                     _lists((apart - rest / n) @ axes)],
                    ["weight", "numbers", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "x", components: int = 8,
           count_copies: bool = True) -> DataFrame:
    """Place each row on the first principal axes, scaled to unit variance.

    ``vector`` is an array of long, as ``on_grid`` makes it. The mean and the covariance (its
    divisor is ``n``) are those of all ``n`` rows or, with ``count_copies=False``, those of the
    ``n`` distinct vectors. Returns for each row:

    * ``key`` and ``n``;
    * ``deviation``: the exact sum over dimensions of ``(n * x - sum of x) ** 2``, null if it
      exceeds a long;
    * ``whitened``: an array with the value on each axis, by falling variance;
    * ``explained``: an array with each axis' share of the total variance;
    * ``identity_error``: the largest absolute entry of the whitened values' covariance minus
      the identity.

    Repeated rows and repeated or null keys are kept; other columns are dropped. Rows are left
    out whose vector is null, empty or of another length than most (the greatest of equally
    frequent lengths counts). Axes without variance are left out, so ``whitened`` is empty if
    all vectors are equal. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    key_type = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("x"))
    lengths = rows.filter(F.size("x") > 0).groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = usual["length"] if usual else 1

    numbered = keep_table(rows.filter(F.size("x") == dimensions).mapInArrow(
        _number_vectors(dimensions), f"key {key_type}, number long, x array<long>, copies long"), "numbered-vectors")
    distinct = keep_table(
        numbered.filter("copies is not null").groupBy("x")
        .agg(F.sum("copies").alias("copies"), F.collect_list("number").alias("numbers"))
        .select("x", (F.col("copies") if count_copies else F.lit(1).cast("long")).alias("weight"), "numbers"),
        "distinct-vectors")

    weighted = distinct.select("x", "weight")
    n, *sums = map(int, _totals(weighted.mapInArrow(_weighted_sums, "place long, value long")
                                .withColumn("value", F.col("value").cast("decimal(38,0)")), dimensions + 1))
    divisor = max(n, 1)
    centre = np.array([s // divisor for s in sums])
    rest = np.array([s % divisor for s in sums])
    covariance = _covariance(weighted, centre, rest / divisor, divisor)
    variances, axes = principal_axes(covariance, components)

    whitened = keep_table(distinct.mapInArrow(
        _whiten(n, centre, rest, axes / np.sqrt(variances)),
        "weight long, numbers array<long>, deviation long, whitened array<double>"), "whitened-vectors")
    error = None
    if len(variances):
        zero = np.zeros(len(variances))
        left = _covariance(whitened.select("whitened", "weight"), zero, zero, n) - np.eye(len(variances))
        error = float(np.abs(left).max())

    found = whitened.select(F.explode("numbers").alias("number"), "deviation", "whitened")
    shares = F.array(*[F.lit(float(v)) for v in variances / max(np.trace(covariance), 1e-300)]).cast("array<double>")
    return (numbered.filter("copies is null").select("key", "number").join(found, "number")
            .select(F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    shares.alias("explained"), F.lit(error).cast("double").alias("identity_error")))
