"""Text quality by pairwise ranking.

A linear score is learnt from preferences: in each pair a text labelled good should
score above one labelled bad, and the Bradley-Terry model gives the chance of that as
the logistic function of the difference. The rejected share follows the labels: scores
are cut at the quantile that equals the share of bad texts.
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from galecast.llm.texts import joined, slices, texts_of
from galecast.session import cut_lineage, ship_package

# The model is fitted on at most so many labelled texts of each class.
LABELLED_SAMPLE = 10_000
# Score of a text that lies at the cut; lower scores are rejected.
CUT_SCORE = 0.3

FEATURES = ("length", "upper case", "digits", "symbols", "symbol words", "marked words", "repeated words",
            "distinct words", "word length", "repeated lines")
_KIND = np.zeros(256, np.int64)  # 0 other, 1 upper case, 2 lower case, 3 digit, 4 symbol
for _range, _kind in (((65, 91), 1), ((97, 123), 2), ((48, 58), 3), ((33, 48), 4), ((58, 65), 4), ((91, 97), 4), ((123, 127), 4)):
    _KIND[slice(*_range)] = _kind
_PLAIN_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:'\"-?()", np.uint8))
_MARK_TAILS = tuple(bytes([b]) for b in range(33, 127) if _KIND[b] == 4 and not _PLAIN_MARKS[b])


def _features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(_KIND, weights=counts * ~_PLAIN_MARKS, minlength=5)
    lines = text.split(b"\n")
    n = len(words)
    shares = (kinds[1] / max(1, kinds[1] + kinds[2]), kinds[3] / len(text), kinds[4] / len(text),
              sum(len(w) == 1 and w in _MARK_TAILS for w in words) / n, sum(w.endswith(_MARK_TAILS) for w in words) / n,
              sum(map(eq, words, words[1:])) / n,
              sum(len(set(words[i:i + 200])) for i in range(0, n, 200)) / n)
    return [min(1.0, math.log1p(n) / 10), *(math.sqrt(s) for s in shares), min(1.0, len(text) / n / 20),
            math.sqrt(1 - len(set(lines)) / len(lines))]


def features(spark: SparkSession):
    """Function from a text column to its numbers for ``FEATURES``, each from 0 to 1.

    Null and empty texts have zeros only.
    """
    ship_package(spark)
    kind = pa.list_(pa.float64())

    @arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return joined([pa.array([_features(t) for t in texts_of(texts, start, stop)], kind)
                       for start, stop in slices(texts)], kind)

    return measure


def _dot(values: Column, weights: list[float]) -> Column:
    return sum((values[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def fit_ranking(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights of the features and the cut, from ``id, label, features``; label 1 is good.

    At most ``LABELLED_SAMPLE`` texts of each label, picked by a hash of their id, form
    the pairs; the cut is taken over all labelled rows. Rows with another or no label are
    left out. Without both labels there is no preference: all weights and the cut are 0.
    """
    labelled = labelled.filter(F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return [0.0] * len(FEATURES), 0.0
    sides = []
    for label in (1, 0):
        order = (F.xxhash64("id"), F.col("id"))
        sample = labelled.filter(F.col("label") == label).orderBy(*order).limit(LABELLED_SAMPLE)
        sides.append(sample.select((F.row_number().over(Window.orderBy(*order)) - 1).alias(f"place{label}"),
                                   F.col("features").alias(f"features{label}")))
    good, bad = (min(LABELLED_SAMPLE, counts[label]) for label in (1, 0))
    pairs = (labelled.sparkSession.range(2 * max(good, bad))
             .select("id", (F.col("id") % good).alias("place1"), ((F.col("id") + F.floor(F.col("id") / good)) % bad).alias("place0"))
             .join(sides[0], "place1").join(sides[1], "place0"))
    # Half the pairs are turned round, since the fit needs both outcomes.
    won = F.col("id") % 2
    pairs = pairs.select(won.cast("double").alias("label"), array_to_vector(
        F.zip_with("features1", "features0", lambda a, b: (a - b) * (2 * won - 1))).alias("features"))
    model = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50).fit(cut_lineage(pairs))
    weights = [float(w) for w in model.coefficients]
    # Halfway over the gap that a clear separation leaves around the quantile.
    share = counts[0] / (counts[0] + counts[1])
    around = [0.97 * share, 1 - 0.97 * (1 - share)]
    low, high = labelled.agg(F.percentile_approx(_dot(F.col("features"), weights), around, 10_000)).first()[0]
    return weights, (low + high) / 2


def score(values: Column, weights: list[float], cut: float) -> Column:
    """Score from 0 to 1 of a row of features; ``CUT_SCORE`` at the cut."""
    return 1 / (1 + F.exp(F.lit(cut - math.log(CUT_SCORE / (1 - CUT_SCORE))) - _dot(values, weights)))


def rank_texts(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
               also: tuple[str, ...] = ()) -> DataFrame:
    """``key, score, accepted`` of each text; ``labels`` has ``key`` and ``label``.

    Only the text enters the score. The columns named in ``also`` follow, others are dropped.
    """
    measured = cut_lineage(texts.select(F.col(key).alias("id"), *also, features(texts.sparkSession)(text).alias("features")))
    known = labels.select(F.col(key).alias("id"), "label")
    weights, cut = fit_ranking(measured.join(known, "id"))
    # A score at the cut itself counts as accepted whatever the rounding.
    scored = F.round(score(F.col("features"), weights, cut), 12)
    return measured.select(F.col("id").alias(key), scored.alias("score"), (scored >= CUT_SCORE).alias("accepted"), *also)
