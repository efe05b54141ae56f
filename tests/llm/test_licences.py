"""Licence notices against a plain search, and expressions by hand."""

import os
import re

import pytest

from galecast.llm import jobs, licences, texts


def plain(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    at = [(i, label) for phrase, label in licences.BASE_PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in at]
    return (len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    given = {r["doc_id"]: r["text"] for r in texts.read_texts(spark, folder).collect()}
    found = jobs.licence_notices(spark, folder).collect()
    assert len(found) == len(given) and any(r["n_base"] for r in found)
    for r in found:
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain(given[r["doc_id"]])
        assert 0 <= r["score"] <= 1 and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_odd_texts(spark):
    # Made-up notices: overlapping phrases, tags, broken expressions.
    rows = ["MIT-license MIT license, Apache License", None, "", "emit license", "mit licenses",
            "GNU Lesser General Public License", "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause */\nMIT",
            "SPDX-License-Identifier: MIT OR", "under CC BY-NC 4.0.", "é" * 99999 + " mit license"]
    df = spark.createDataFrame(list(enumerate(rows)), "k long, text string")
    found = {r["k"]: r["x"] for r in df.select("k", licences.scanner(spark)("text").alias("x")).collect()}
    for k, text in enumerate(rows):
        assert tuple(found[k])[:5] == plain(text)
    assert [found[k]["labels"] for k in (0, 1, 3, 5, 6, 7, 8)] == ["apache,mit", "", "", "gpl,lgpl", "bsd,gpl,mit", "", "cc-by-nc"]
    assert [found[k]["score"] for k in (0, 1, 5, 6)] == [1.0, 0.0, 0.4, 1.0]


# Made-up lines with prose or code after the tag.
@pytest.mark.parametrize("line, labels", [
    ("MIT Copyright 2020 X", "mit"), ("MIT */ package x;", "mit"), ("(MIT OR GPL-2.0-only) AND BSD-3-Clause import os", "bsd,gpl,mit"),
    ("MIT and see the file", "mit"), ("Apache-2.0. More (in short) here", "apache"), ("MIT OR zlib --> <p>", "mit,zlib"),
    ('"MIT" OR "ISC", x', "isc,mit"), ("MIT) x", "mit"), ("(MIT x", ""), ("goes first in a file", ""), ("MIT", "mit"), ("MIT.", "mit")])
def test_text_after_a_tag(line, labels):
    phrases, tags = licences._automaton([" no such phrase "]), licences._automaton(licences.TAGS)
    assert licences._scan(f"/* SPDX-License-Identifier: {line}".encode(), phrases, tags)[5] == labels


@pytest.mark.parametrize("expression, labels, freedom", [
    ("MIT", {"mit"}, 1.0), ("GPL-3.0-only WITH Classpath-exception-2.0", {"gpl"}, 0.6), ("mit and gpl-2.0 or isc", {"mit", "gpl", "isc"}, 1.0),
    ("mit and (gpl-2.0 or lgpl-2.1)", {"mit", "gpl", "lgpl"}, 0.6), ("odd-1.0", {"odd-1.0"}, 0.1)])
def test_expressions(expression, labels, freedom):
    found = licences.evaluate(expression)
    assert found[0] == labels and found[1] == pytest.approx(freedom)


@pytest.mark.parametrize("expression", ["", "and", "mit gpl", "(mit", "mit)", "mit or", "()"])
def test_malformed_expressions(expression):
    assert licences.evaluate(expression) is None


# Opening words of the licences' own notices.
@pytest.mark.parametrize("notice, labels", [
    ("Permission to use, copy, modify, and/or distribute this software for any purpose", "isc"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("Distributed under the Boost Software License, Version 1.0.", "bsl"), ("the Eclipse Public License v2.0", "epl"),
    ("Creative Commons Attribution-ShareAlike 4.0 International", "cc-by-sa"), ("Creative Commons Attribution 4.0", "cc-by"),
    ("under the terms of the GNU Affero General Public License", "agpl,gpl")])
def test_notices(spark, notice, labels):
    found = spark.createDataFrame([(notice,)], "text string").select(licences.scanner(spark)("text").alias("x")).first()["x"]
    assert found["labels"] == labels and found["score"] > 0
