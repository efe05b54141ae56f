"""Quality rules: counts for fixed rules, and texts unlike the others of their kind.

``statistics`` counts words, symbols and repeats of a text and describes its looks by a
short vector. ``mark_outliers`` fits, for each language and source, the minimum covariance
determinant estimate of these vectors: centre and covariance of the most compact three
quarters of the texts, so that junk does not shape them. Texts far from the centre by
Mahalanobis distance are outliers.

Starting from medians and quartiles, each step measures all distances, keeps the closest
texts and estimates again, until the determinants settle. Rows are reduced to sums for each
class of distance before any of them is sent on, so a source may hold most of the corpus.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from galecast.llm.texts import joined, keep_table, slices, texts_of
from galecast.session import cut_lineage, ship_package

SPACE = bytes([*range(0x09, 0x0E), 0x20])
CONTINUATION = bytes(range(0x80, 0xC0))     # bytes of a code point after its first
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(0x41, 0x5B))
PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in SYMBOLS)
WINDOW = 8

# Share of a group's texts that the estimate rests on.
INSIDE = 0.75
# Looks vary more in short texts: by 1 + SHORT / words.
SHORT = 1000
# Least standard deviation of a long text's statistic, where nearly all texts agree.
LEAST_SPREAD = 0.02
# Small groups lean on the spread within all groups, as if it were that of so many of their texts.
BORROWED = 20
# Classes of distance: so many for each doubling.
CLASSES = 16
STEPS = 20
# Log determinants that move by less have settled.
STEADY = 0.01
# Rows of one group are joined with their estimate in so many parts.
PARTS = 32

LOOKS = ["word length", "symbols", "capitals", "punctuation"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = pa.struct([*((name, pa.int64()) for name in COUNTS), ("looks", pa.list_(pa.float64()))])


def _repeat_words(split: list[list[bytes]]) -> list[int]:
    """For each text, its words in windows of ``WINDOW`` words that it has twice or more.

    Windows get one number for equal words: first single words, then pairs, then pairs of
    pairs. Words of different texts have different numbers.
    """
    sizes = np.array([len(words) for words in split])
    ends = np.cumsum(sizes)
    names = np.empty(int(ends[-1]), np.int64)
    first = 0
    for words, end in zip(split, ends):
        numbers = {word: first + i for i, word in enumerate(dict.fromkeys(words))}
        names[end - len(words):end] = [numbers[word] for word in words]
        first += len(numbers)
    size = 1
    while size < WINDOW and len(names) > size:
        pairs = names[:-size] * (len(names) + first) + names[size:]
        names, times = np.unique(pairs, return_inverse=True, return_counts=True)[1:]
        size *= 2
    if size < WINDOW or not len(names):
        return [0] * len(split)
    start = np.arange(len(names))
    inside = start + WINDOW <= ends[np.minimum(np.searchsorted(ends, start, "right"), len(ends) - 1)]
    # A window over the end of a text has words of the next one, so it equals none inside.
    repeated = np.flatnonzero(inside & (times[names] > 1))
    covered = np.zeros(int(ends[-1]) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW, -1)
    total = np.append(0, np.cumsum(np.cumsum(covered)[:-1] > 0))
    return (total[ends] - total[ends - sizes]).tolist()


def _describe(texts: list[bytes]) -> list[tuple]:
    split = [text.split() for text in texts]
    rows = []
    for text, words, repeats in zip(texts, split, _repeat_words(split)):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        chars = len(text.translate(None, SPACE + CONTINUATION))
        symbols, *others = (len(text) - len(text.translate(None, kind)) for kind in (SYMBOLS, CAPITALS, PUNCTUATION))
        looks = [math.log(max(chars, 1) / len(words)),
                 *(math.sqrt(n / max(chars, 1)) for n in (symbols, *others))] if words else None
        rows.append((len(words), chars, symbols, len(lines) - len(set(lines)), repeats, looks))
    return rows


def statistics(spark: SparkSession):
    """Function from a text column to its counts and looks, as a struct.

    Words are separated by ASCII white space. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that
    equal an earlier one, and ``n_repeat_words`` the words in windows of eight words that
    stand twice or more in the text, the first included. ``looks`` has a number for each of
    ``LOOKS``; it is null for a text without words. A null text counts as empty.
    """
    ship_package(spark)

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS) + ", looks array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            rows = _describe(texts_of(texts, *part))
            parts.append(pa.array([dict(zip(RESULT.names, row)) for row in rows], RESULT))
        return joined(parts, RESULT)

    return describe


def chi_square(dimensions: int, level: float) -> float:
    """Quantile of squared distances of normal vectors (Wilson and Hilferty's approximation)."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + NormalDist().inv_cdf(level) * math.sqrt(part)) ** 3


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance; that of a short text is held against a greater spread."""
    apart = [F.col("vector")[i] - F.col("centre")[i] for i in range(size)]
    total = F.lit(0.0)
    for i in range(size):
        for j in range(size):
            total = total + apart[i] * apart[j] * F.col("precision")[i * size + j]
    return F.greatest(total * F.col("weight"), F.lit(0.0))


def _estimate(size: int, shared: np.ndarray):
    """New estimate of a group from the sums of its classes of distance.

    ``shared`` is the covariance within all groups.
    """
    rows, columns = np.triu_indices(size)

    def run(key: tuple, classes: pd.DataFrame) -> pd.DataFrame:
        classes = classes.sort_values("class")
        reached = classes["n"].cumsum().to_numpy()
        last = int(np.searchsorted(reached, math.ceil(INSIDE * reached[-1])))
        middle = int(np.searchsorted(reached, math.ceil(reached[-1] / 2)))
        sums = np.array(classes["sums"].tolist())[:last + 1].sum(axis=0)
        n, moved = reached[last], sums[1:size + 1] / sums[0]
        scatter = np.zeros((size, size))
        scatter[rows, columns] = scatter[columns, rows] = sums[size + 1:]
        scatter = scatter - sums[0] * np.outer(moved, moved)
        covariance = (scatter + BORROWED * shared) / (n + BORROWED) + LEAST_SPREAD ** 2 * np.eye(size)
        return pd.DataFrame({
            "group": [key[0]], "centre": [classes["centre"].iloc[0] + moved],
            "precision": [np.linalg.inv(covariance).ravel()], "spread": [np.linalg.slogdet(covariance)[1]],
            "before": [classes["spread"].iloc[0]], "inside": [int(n)], "scatter": [scatter.ravel()],
            "middle": [2.0 ** ((classes["class"].iloc[middle] + 0.5) / CLASSES)]})

    return run


def _start(rows: DataFrame, size: int) -> DataFrame:
    """Medians and quartiles of each statistic as a first estimate of each group."""
    found = rows.groupBy("group").agg(*[
        F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)])
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(LEAST_SPREAD)) for i in range(size)]
    return found.select("group", F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("centre"), F.array(*[
        1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size)]).alias("precision"),
        F.lit(float("inf")).alias("spread"))


def _with_estimates(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    parts = estimates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.join(parts, ["group", "part"], "left")


def mark_outliers(rows: DataFrame, groups: list[str], vector: str = "looks", words: str = "n_words",
                  level: float = 1 - 1e-7) -> DataFrame:
    """Add ``distance`` and ``outlier`` to each row, in place of columns of these names.

    ``distance`` is the squared Mahalanobis distance of ``vector`` from the centre of the rows
    with the same values in ``groups``, scaled so that it is chi-square distributed for normal
    vectors. Outliers exceed its quantile ``level``. Nulls in ``groups`` are a value like any
    other. Both columns are null where the vector is. Repeated rows count as often as
    they stand there. Small groups borrow their spread from all others, so a single text
    is never an outlier.
    """
    ship_package(rows.sparkSession)
    names = [name for name in rows.columns if name not in ("distance", "outlier")]
    rows = keep_table(rows.select(
        F.struct(*names).alias("row"), F.to_json(F.struct(*groups)).alias("group"),
        F.col(vector).alias("vector"), (F.col(words) / (F.col(words) + SHORT)).alias("weight"),
        (F.monotonically_increasing_id() % PARTS).cast("int").alias("part")), "text-looks")
    given = rows.filter("vector is not null").select("group", "vector", "weight", "part")
    size = given.agg(F.max(F.size("vector"))).first()[0] or 1

    apart = [F.col("vector")[i] - F.col("centre")[i] for i in range(size)]
    terms = [F.lit(1.0), *apart, *(apart[i] * apart[j] for i in range(size) for j in range(i, size))]
    level_of = F.floor(CLASSES * F.log2(F.greatest(_distance(size), F.lit(1e-6)))).alias("class")
    estimates, shared = cut_lineage(_start(given, size)), np.zeros((size, size))
    for _ in range(STEPS):
        classes = _with_estimates(given, estimates).groupBy("group", level_of).agg(
            F.count("*").alias("n"), F.first("centre").alias("centre"), F.first("spread").alias("spread"),
            F.array(*[F.sum(F.col("weight") * term) for term in terms]).alias("sums"))
        estimates = cut_lineage(classes.groupBy("group").applyInPandas(
            _estimate(size, shared), "group string, centre array<double>, precision array<double>, spread double,"
                                     " before double, inside long, scatter array<double>, middle double"))
        total = estimates.agg(F.max(F.abs(F.col("before") - F.col("spread"))), F.sum("inside"),
                              *[F.sum(F.col("scatter")[i]) for i in range(size * size)]).first()
        if total[1] is None:
            break
        shared = np.array(total[2:]).reshape(size, size) / total[1]
        if total[0] < STEADY:
            break

    distance = F.when(F.col("vector").isNotNull(), _distance(size) / F.col("middle") * chi_square(size, 0.5))
    return (_with_estimates(rows, estimates).withColumn("distance", distance)
            .select("row.*", "distance", (F.col("distance") > chi_square(size, level)).alias("outlier")))
