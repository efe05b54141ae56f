"""Licence notices in texts: phrases and identifier tags, found in one pass each.

Aho-Corasick automata look for notice phrases in the words of a text, and for
identifier tags in the text itself. The expression behind a tag is parsed with the
shunting-yard algorithm and evaluated.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from galecast.llm.texts import PLAIN_WORDS, joined, slices, texts_of
from galecast.session import ship_package

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "boost software license": "bsl",
    "zlib license": "zlib",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "artistic license": "artistic",
    "european union public licence": "eupl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "all rights reserved": "reserved",
}
TAGS = ("spdx-license-identifier:", "license-expression:")

# How freely text under a licence may be used again, from 0 (not at all) to 1.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "bsl": 1.0, "zlib": 1.0, "apache": 1.0,
    "cc-by": 0.9, "artistic": 0.8, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "eupl": 0.5, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.1
EXCEPTION = 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"\(|\)|[a-z0-9.+:\-]+")
# In running text, punctuation after an identifier is not part of it.
NEXT_TOKEN = re.compile(r"[\s\"'`]*(\(|\)|[A-Za-z0-9](?:[A-Za-z0-9.+:\-]*[A-Za-z0-9+])?)")

RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _automaton(patterns) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern in patterns:
        automaton.add_word(pattern, pattern)
    automaton.make_automaton()
    return automaton


def family(identifier: str) -> str:
    """Licence family of an identifier such as ``gpl-2.0-only``; itself if unknown."""
    known = [name for name in FREEDOM if identifier == name or identifier.startswith(name + "-")]
    return max(known, key=len, default=identifier)


def postfix(expression: str) -> list[str] | None:
    """Tokens of an and/or/with expression in postfix order; None if it is malformed."""
    out, stack, operand_next = [], [], True
    for match in TOKEN.finditer(expression.lower()):
        token = match[0]
        if token == "(" or token not in PRECEDENCE and token != ")":
            if not operand_next:
                return None
            if token == "(":
                stack.append(token)
            else:
                out.append(token)
                operand_next = False
            continue
        if operand_next:
            return None
        if token == ")":
            while stack and stack[-1] != "(":
                out.append(stack.pop())
            if not stack:
                return None
            stack.pop()
            continue
        while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= PRECEDENCE[token]:
            out.append(stack.pop())
        stack.append(token)
        operand_next = True
    return None if operand_next or "(" in stack else out + stack[::-1]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licence families that an expression names, and how freely it lets text be used.

    ``or`` leaves the choice, so the freer side counts; with ``and`` both bind, so the
    stricter one does; an exception after ``with`` loosens its licence a little.
    """
    order = postfix(expression)
    if order is None:
        return None
    stack: list[tuple[set[str], float]] = []
    for token in order:
        if token not in PRECEDENCE:
            stack.append(({family(token)}, FREEDOM.get(family(token), UNKNOWN)))
            continue
        (right, free), (left, freedom) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, min(1.0, freedom + EXCEPTION)))
        else:
            stack.append((left | right, max(freedom, free) if token == "or" else min(freedom, free)))
    return stack[0]


def leading_expression(text: str) -> str:
    """The longest valid expression at the start of ``text`` that other text follows.

    It ends before the first token that cannot continue it. A word in lower case is an
    identifier only if it is a known one or follows an operator in upper case. Empty if
    there is no such expression, or if the text breaks off within one.
    """
    at = end = depth = 0
    before = ""
    while match := NEXT_TOKEN.match(text, at):
        token = match[1]
        operator, operand_next = token.lower() in PRECEDENCE, before == "(" or before.lower() in ("", *PRECEDENCE)
        if operand_next == (operator or token == ")") or token == ")" and not depth:
            break
        if operand_next and token.isalpha() and token.islower() and family(token) not in FREEDOM and not before.isupper():
            break
        depth += (token == "(") - (token == ")")
        at, before = match.end(), token
        if not depth and not operator:
            end = at
    return text[:end] if at == end or text[at:].strip() else ""


def _scan(text: bytes, phrases: ahocorasick.Automaton, tags: ahocorasick.Automaton) -> tuple:
    words = text.translate(PLAIN_WORDS).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    found = [(end - len(pattern) + 1, pattern[1:-1]) for end, pattern in phrases.iter(line)]
    base = [at for at, phrase in found if phrase in BASE_PHRASES]
    base_labels = {BASE_PHRASES[phrase] for _, phrase in found if phrase in BASE_PHRASES}
    longest: dict[int, str] = {}
    for at, phrase in found:
        if phrase in NOTICES:
            longest[at] = max(phrase, longest.get(at, ""), key=len)
    labels = {NOTICES[phrase] for phrase in longest.values()}
    freedom = [FREEDOM[label] for label in base_labels | labels]
    given, lower = text.decode("latin-1"), text.lower().decode("latin-1")
    for end, _ in tags.iter(lower):
        stop = lower.find("\n", end)
        rest = given[end + 1:stop if stop >= 0 else None].rstrip("\r */>-.,;")
        terms = evaluate(rest) or evaluate(leading_expression(rest))
        if terms:
            labels |= terms[0]
            freedom.append(terms[1])
    first = last = None
    if base:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        first, last = (int(np.searchsorted(spaces, at)) for at in (min(base), max(base)))
    return (len(words), len(base), first, last, ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels | labels)), min(freedom, default=0.0))


def scanner(spark: SparkSession):
    """Function from a text column to the licence notices it holds, as a struct.

    ``n_words`` counts runs of letters and digits; ``n_base`` counts all places of the
    base phrases, ``first_word`` and ``last_word`` are their smallest and largest first
    word, counted from 0, or null. ``labels`` has those of notices and tags too.
    ``score`` tells how freely the text may be used under all that was found: the
    strictest of its terms, or 0 if there are none. A null text counts as empty.
    """
    ship_package(spark)

    @arrow_udf("n_words long, n_base long, first_word long, last_word long,"
               " base_labels string, labels string, score double")
    def scan(texts: pa.Array) -> pa.Array:
        phrases, tags = _automaton(f" {p} " for p in [*BASE_PHRASES, *NOTICES]), _automaton(TAGS)
        parts = []
        for start, stop in slices(texts):
            rows = [_scan(text, phrases, tags) for text in texts_of(texts, start, stop)]
            parts.append(pa.array([dict(zip(RESULT.names, row)) for row in rows], RESULT))
        return joined(parts, RESULT)

    return scan
