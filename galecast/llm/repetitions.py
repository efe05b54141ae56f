"""Runs of periodic words: stretches that repeat the same few words again and again.

The texts of a slice are laid out as one sequence of word numbers, with a number of its
own after each text. How far the words from two places agree is answered in a few steps:
two places are at most ``COVER`` words away from places that both stand at sampled
positions, and only the suffixes at sampled positions are sorted. Up to there words are
compared one by one; from there the answer is a minimum over the sorted suffixes' common
prefixes.

For each period p the words at a grid of places are compared with those p words later. The
grid is as wide as the shortest run of this period allows, so all grids together have
about n log n places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from galecast.llm.texts import joined, slices, texts_of
from galecast.session import ship_package

# A difference cover: each difference modulo COVER is one of two of these residues.
COVER = 31
RESIDUES = [0, 1, 3, 8, 12, 18]
# Grid places that are looked at together.
PLACES_AT_ONCE = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def _steps_to_samples() -> np.ndarray:
    """For two residues, how many words on both places are sampled."""
    steps = np.full((COVER, COVER), COVER, np.int64)
    for step in range(COVER - 1, -1, -1):
        at = (np.array(RESIDUES) - step) % COVER
        steps[np.ix_(at, at)] = step
    return steps


STEPS = _steps_to_samples()


class CommonExtensions:
    """How many words agree from two places of ``words`` on.

    Each text must end with a word that stands nowhere else, so that no agreement runs
    past its end.
    """

    def __init__(self, words: np.ndarray):
        # Unique words behind the end spare all later steps a check of the bounds.
        self.words = np.concatenate([words, np.arange(COVER) + words.max(initial=0) + 1]).astype(np.int32)
        self.n = len(words)

    @cached_property
    def _samples(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Order of each sampled suffix by its position, and minima of their common prefixes."""
        at = np.flatnonzero(np.isin(np.arange(self.n) % COVER, RESIDUES))
        number = np.full(self.n + COVER, len(at))
        number[at] = np.arange(len(at))
        windows = np.lib.stride_tricks.sliding_window_view(self.words.astype(">u4"), COVER)[at]
        first = np.ascontiguousarray(windows).view(f"S{4 * COVER}").ravel()
        order = np.unique(first, return_inverse=True)[1]

        # Orders by the first COVER words, twice as many, and so on until all differ.
        orders, nexts, reach = [], [], COVER
        while True:
            orders.append(np.append(order, -1))
            if order.max(initial=-1) + 1 == len(at):
                break
            nexts.append(np.append(number[np.minimum(at + reach, self.n)], len(at)))
            later = orders[-1][nexts[-1][:-1]] + 1
            order = np.unique(order * (len(at) + 1) + later, return_inverse=True)[1]
            reach *= 2

        suffixes = np.argsort(order)
        a, b = suffixes[:-1], suffixes[1:]
        prefix = np.zeros(len(a), np.int64)
        for known, following in zip(orders[-2::-1], nexts[::-1]):
            reach //= 2
            same = known[a] == known[b]
            prefix += reach * same
            a, b = np.where(same, following[a], a), np.where(same, following[b], b)
        prefix += self._compare(at[suffixes[:-1]] + prefix, at[suffixes[1:]] + prefix, np.full(len(prefix), COVER))

        minima = [prefix]
        while 2 << len(minima) - 1 <= len(prefix):
            half = 1 << len(minima) - 1
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return number, order, minima

    def _compare(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Words that agree, found by comparing up to ``limit`` of them."""
        found = np.zeros(len(i), np.int64)
        active = np.flatnonzero(limit > 0)
        step = 0
        while len(active):
            active = active[self.words[i[active] + step] == self.words[j[active] + step]]
            step += 1
            found[active] = step
            active = active[limit[active] > step]
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words that agree from places ``i`` and ``j`` on; these must differ."""
        steps = STEPS[i % COVER, j % COVER]
        found = self._compare(i, j, steps)
        far = np.flatnonzero(found == steps)
        if len(far):
            number, order, minima = self._samples
            a, b = order[number[i[far] + steps[far]]], order[number[j[far] + steps[far]]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            agree = np.empty(len(far), np.int64)
            for size in np.unique(level):
                own = level == size
                agree[own] = np.minimum(minima[size][low[own]], minima[size][high[own] - (1 << int(size))])
            found[far] += agree
        return found


def _grid(starts: np.ndarray, sizes: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Places to compare with those ``period`` words later: (place, period, first word, width).

    A run of length n holds n - period such places in a row, and the grid is as wide as
    that number is for the shortest run of the period.
    """
    periods = np.where(sizes >= least, sizes // times, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum(least, times * period) - period
    places = -((period - sizes[text]) // width)
    ends = np.cumsum(places)
    at = 0
    while at < len(text):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PLACES_AT_ONCE, "right")))
        own = np.repeat(np.arange(at, stop), places[at:stop])
        step = np.arange(len(own)) - np.repeat(ends[at:stop] - places[at:stop] - (ends[at - 1] if at else 0), places[at:stop])
        first = starts[text[own]]
        yield first + step * width[own], period[own], first, width[own]
        at = stop


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least: int = 24,
              times: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of every run, by first word and end.

    ``words`` holds one text after the other, each followed by a word that stands nowhere
    else; ``starts`` and ``sizes`` tell where they are.
    """
    agree = CommonExtensions(words)
    found = []
    for place, period, first, width in _grid(starts, sizes, least, times):
        same = np.flatnonzero(agree.words[place] == agree.words[place + period])
        place, period, first, width = place[same], period[same], first[same], width[same]
        ahead = agree(place, place + period)
        # The rest of the shortest run must lie before the place.
        back = np.maximum(0, width - ahead)
        fits = np.flatnonzero(place - back >= first)
        place, period, first, width, ahead, back = (x[fits] for x in (place, period, first, width, ahead, back))
        whole = agree(place - back, place - back + period) >= back
        place, period, first, width, ahead, back = (x[whole] for x in (place, period, first, width, ahead, back))
        # How far the run goes back, by bisection; the place before on the grid finds what goes further.
        far = np.minimum(width, place - first)
        while (open_ := back < far).any():
            middle = (back + far + 1) // 2
            holds = agree(place - middle, place - middle + period) >= middle
            back, far = np.where(open_ & holds, middle, back), np.where(open_ & ~holds, middle - 1, far)
        found.append(np.stack([place - back, place + period + ahead, period])[:, back < width])
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A stretch also has the multiples of its smallest period.
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    return start[smallest], end[smallest], period[smallest]


def _collapse(texts: list[bytes], least: int, times: int) -> pa.Array:
    """``RESULT`` for each text of a slice."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split])
    starts = np.cumsum(sizes + 1) - sizes - 1
    numbers = defaultdict(count().__next__)
    words = np.empty(int((sizes + 1).sum()), np.int32)
    for start, own in zip(starts, split):
        words[start:start + len(own)] = [numbers[word] for word in own]
    words[starts + sizes] = len(numbers) + np.arange(len(texts))

    start, end, period = find_runs(words, starts, sizes, least, times)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats) == 0
    text_of = np.searchsorted(starts, start, "right") - 1
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))

    rows = []
    for k, own in enumerate(split):
        runs = [{"start": int(start[r] - starts[k]), "length": int(end[r] - start[r]), "period": int(period[r])}
                for r in range(bounds[k], bounds[k + 1])]
        if runs:
            own = [own[i] for i in np.flatnonzero(kept[starts[k]:starts[k] + len(own)])]
        rows.append({"n_words": int(sizes[k]), "runs": sorted(runs, key=lambda r: (r["start"], r["period"])),
                     "collapsed": b" ".join(own).decode()})
    return pa.array(rows, RESULT)


def finder(spark: SparkSession, least: int = 24, times: int = 3):
    """Function from a text column to its periodic runs, as a struct.

    Words are separated by ASCII white space. A run is a stretch of words with a smallest
    period that can't be extended to either side; only runs of at least ``least`` words and
    ``times`` periods count (``times`` is 2 or more). ``runs`` lists ``start`` (words from 0), ``length`` and
    ``period`` by start, then period. ``collapsed`` is the text with one space between words
    and with only the first period of each run. A null text counts as empty, without runs.
    """
    ship_package(spark)

    @arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        return joined([_collapse(texts_of(texts, *part), least, times) for part in slices(texts)], RESULT)

    return find


def report(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of runs of each text, its run with most repeats, and digests of the rest.

    ``start, length, period`` and ``exponent_milli`` (1000 * length / period, rounded down) tell
    of the run with the greatest length / period; of equal ones the first counts, then that with
    the smallest period. They are null for a text without runs. ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text. Repeated rows
    and keys are kept; other columns are dropped.
    """
    found = texts.select(F.col(key), finder(texts.sparkSession)(text).alias("found"))

    def line(run: Column) -> Column:
        return F.concat(run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","),
                        run["period"].cast("string"), F.lit("\n"))

    by_repeats = F.transform("found.runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))
    return (found.withColumn("most", F.array_min(by_repeats)).select(
        key, F.size("found.runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("found.runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256")))
