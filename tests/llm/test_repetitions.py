"""Runs of periodic words against a search over all periods and places."""

import random

import pytest

from galecast.llm import repetitions


def runs_of(words, least, times):
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(least, times * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_text(rng):
    """Words of a small alphabet with some repeated stretches."""
    letters, words = rng.choice(["a", "ab", "abc", "abcdefghijklmnop"]), []
    size = rng.choice([0, 1, 30, 100, 400])
    while len(words) < size:
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 14))]
        words += (unit * rng.choice([1, 1, 5, 9]))[:rng.randint(1, 90)]
    return words


@pytest.mark.parametrize("least, times", [(24, 3), (4, 2), (10, 3), (1, 2)])
def test_made_up_texts(monkeypatch, least, times):
    monkeypatch.setattr(repetitions, "PLACES_AT_ONCE", 50)
    rng = random.Random(least)
    for _ in range(40):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 6))]
        found = repetitions._collapse([" ".join(words).encode() for words in texts], least, times).to_pylist()
        for words, row in zip(texts, found):
            want = runs_of(words, least, times)
            assert [tuple(run.values()) for run in row["runs"]] == want
            assert (row["n_words"], row["collapsed"]) == (len(words), collapsed(words, want))


def test_odd_rows(spark):
    # Made-up texts: null, empty, blank, one long run, runs in the middle, tabs between words.
    texts = [None, "", " \n\t ", "é " * 30000, "x " + "a b c " * 9 + "y", "x " + "a b c " * 9 + "y", "one\ttwo\x0bthree", "a " * 23, "a " * 24]
    df = spark.createDataFrame([(i % 7, text, "other") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = [tuple(r)[1:6] for r in repetitions.report(df.coalesce(1)).collect()]
    none, abc = (0, None, None, None, None), (1, 1, 27, 3, 9000)
    assert rows == [none, none, none, (1, 0, 30000, 1, 30000000), abc, abc, none, none, (1, 0, 24, 1, 24000)]
    assert repetitions.report(df.limit(0)).collect() == []
