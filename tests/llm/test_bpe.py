"""Byte-level BPE against the tiktoken library, and exact round trips."""

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from galecast.llm import bpe, texts

RANKS = "byte_bpe_multi_50k.tiktoken"

# Made-up texts with unusual white space, scripts, control characters and lengths.
ODD = ["", " ", "  ", "a", " a", "a ", "a  ", "a   b", "a \n b", "a\n \n b", "\n \n\n  b \t c", "it's we'll 'S",
       "x\x1cy, \x1c z", "héllo Wörld 12٣½", "日本語のテキスト。 中文", "🙂🙂 👩‍👩‍👧", "<|endoftext|> a", "a  b　 c",
       "   x", "ab" * 3000, "a" * 5000 + " " * 700, "....," * 300, "\0\0 \0", "The the THE " * 500]


@pytest.fixture(scope="module")
def library():
    lines = texts.tokenizer_file(RANKS).split()
    ranks = {base64.b64decode(t): int(r) for t, r in zip(lines[::2], lines[1::2])}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(5)
    alphabet = "aeth  \n\t 'sé1.,-日🙂\x1d"
    rows = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(3000)] + [None]
    rank_file = texts.tokenizer_file(RANKS)
    df = spark.createDataFrame(list(enumerate(rows)), "k long, text string").withColumn("ids_", F.lit(1))
    found = df.withColumn("ids", bpe.encoder(spark, rank_file)("text"))
    found = found.withColumn("data", bpe.decoder(spark, rank_file)("ids")).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row["k"]]
        if text is None:
            assert row["ids"] is None and row["data"] is None
        else:
            assert row["ids"] == library.encode_ordinary(text), repr(text[:80])
            assert bytes(row["data"]) == text.encode()


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(bpe.encoder(spark, texts.tokenizer_file(RANKS))("text")).count() == 0


def test_unknown_ids_are_an_error(spark):
    df = spark.createDataFrame([([10**6],)], "ids array<int>")
    with pytest.raises(Exception, match="token ids must lie between"):
        df.select(bpe.decoder(spark, texts.tokenizer_file(RANKS))("ids")).collect()


def test_documents_round_trip(spark, data_root, library):
    from galecast.llm import jobs
    folder = os.path.join(data_root, "sf0.001")
    import hashlib
    given = {r["doc_id"]: r["text"] or "" for r in texts.read_texts(spark, folder).collect()}
    found = jobs.encode_and_decode_documents(spark, folder).collect()
    assert len(found) == len(given)
    for row in found:
        ids = library.encode_ordinary(given[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(given[row["doc_id"]].encode()).hexdigest()
