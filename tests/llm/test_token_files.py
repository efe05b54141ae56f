"""Token files: exact round trips against ids of the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from galecast.llm import jobs, texts, token_files


@pytest.mark.parametrize("count, kinds", [(1, 1), (63, 9), (5000, 3), (60_000, 50_000)])
def test_blocks_round_trip(count, kinds):
    rng = random.Random(count)
    ids = np.array([min(rng.randrange(kinds), rng.randrange(kinds)) for _ in range(count)])
    lanes, words, ends = token_files.encode_block(ids, 50_257)
    assert (token_files.decode_block(count, 50_257, lanes, words, ends) == ids).all()
    if kinds == 3:
        assert len(words) * 16 < 4 * count


def test_chances_are_worked_out_ever_less_often(monkeypatch):
    refresh, calls = token_files._Models._refresh, []
    monkeypatch.setattr(token_files._Models, "_refresh", lambda self: (calls.append(1), refresh(self)))
    ids = np.random.default_rng(1).zipf(1.3, 1 << 20) % 50_257
    lanes, words, ends = token_files.encode_block(ids, 50_257)
    assert len(calls) < len(ids) / lanes / 5
    assert (token_files.decode_block(len(ids), 50_257, lanes, words, ends) == ids).all()


def check(found, rows, model):
    start = 0
    found = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows)
    for key, text in sorted(rows):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        r = found[key]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_documents(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    model = Tokenizer.from_str(texts.tokenizer_file("byte_bpe_50k.json").decode())
    model.encode_special_tokens = True
    check(jobs.documents_as_token_files(spark, folder).collect(), [tuple(r) for r in texts.read_texts(spark, folder).collect()], model)


def test_texts_under_one_key_have_an_order(spark, tmp_path):
    # Made-up texts.
    rows = [(1, "b b b"), (1, "a"), (1, None), (0, "c"), (1, "b b b")]
    tokenizer = texts.tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path / "x"), tokenizer)
    found = token_files.read_token_files(spark, str(tmp_path / "x"), tokenizer).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], len(r["ids"]) // 4) for r in found] == [(0, 0, 2), (1, 2, 1), (1, 3, 2), (1, 5, 4), (1, 9, 4)]


def test_odd_texts(spark, tmp_path):
    # Made-up texts: null, empty, a special token as plain text, a long one.
    rows = [(3, None), (1, ""), (2, "<|endoftext|> a \n  b"), (7, "ab " * 50_000), (5, "é"), (9, "é")]
    tokenizer = texts.tokenizer_file("byte_bpe_50k.json")
    model = Tokenizer.from_str(tokenizer.decode())
    model.encode_special_tokens = True
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1))
    for name, table, own in (("some", df, rows), ("none", df.limit(0), [])):
        path = str(tmp_path / name)
        token_files.write_token_files(table, path, tokenizer)
        found = token_files.read_token_files(spark, path, tokenizer)
        check(found.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")).collect(), own, model)
