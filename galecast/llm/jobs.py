"""Corpus jobs: each applies one operator to the whole tables of a data folder.

A job takes ``(spark, data_dir)``, where the folder holds ``documents.parquet``,
``benchmark.parquet``, ``labels.parquet`` and ``conversations.parquet``, and
returns one row for each document unless it says otherwise.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm import (bpe, chat, decontamination, licences, naming, outliers, passages, pseudonyms, quality, simhash,
                          token_files, whitening)
from galecast.llm.texts import read_texts, tokenizer_file
from galecast.session import shared_folder
from galecast.sources.tables import table_path


def encode_and_decode_documents(spark: SparkSession, data_dir: str,
                                tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``ids_sha256`` covers the decimal ids joined by commas; ``decoded_sha256``
    covers the decoded bytes. A null text counts as empty.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = read_texts(spark, data_dir).select("doc_id", bpe.encoder(spark, ranks)("text").alias("ids"))
    decoded = encoded.withColumn("data", bpe.decoder(spark, ranks)("ids"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document over 3-word shingles, and its group at 3 or fewer bits.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest doc_id
    of the group.
    """
    found = simhash.near_duplicates(read_texts(spark, data_dir), shingle_words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, notices and identifier tags of every document."""
    found = licences.scanner(spark)("text")
    return read_texts(spark, data_dir).select("doc_id", found.alias("found")).select("doc_id", "found.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a 10-word phrase of a benchmark item.

    ``items_sha256`` covers the ids of the items found, sorted as text and joined by
    commas.
    """
    found = decontamination.contamination(
        read_texts(spark, data_dir), read_texts(spark, data_dir, "benchmark", "item_id"), size=10)
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), "contaminated")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those with the same text, and whether it stays."""
    return naming.exact_duplicates(read_texts(spark, data_dir))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants, ready for chat training."""
    return chat.perspectives(spark.read.parquet(table_path(data_dir, "conversations")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones.

    One in five documents, by the CRC-32 of its id, is held out: its label is never used.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    found = quality.rank_texts(read_texts(spark, data_dir), labels.select("doc_id", F.col("quality").alias("label")))
    return found.select("doc_id", held_out.alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted"))


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    Runs that shall agree on the pseudonyms need the same ``key``, which is a secret. Without
    one, a new key is drawn that nobody keeps.
    """
    new = pseudonyms.pseudonymise(F.col("text"), key or secrets.token_hex(32))
    return read_texts(spark, data_dir).select("doc_id", new.alias("new")).select("doc_id", "new.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20-word windows that stand earlier."""
    found = passages.remove_repeated_passages(read_texts(spark, data_dir), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_as_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as blocks of token ids, read them back, and list each one.

    ``start`` is the number of ids before the document; id 0 ends each one.
    """
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(read_texts(spark, data_dir), path, tokenizer, end_id=0)
    found = token_files.read_token_files(spark, path, tokenizer)
    return found.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the first eight principal axes, one row for each axis.

    Entries are put on a grid of 1/1024. Embeddings that are null or hold a null, NaN or
    infinite entry are left out.
    """
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    grid = table.select("vec_id", whitening.on_grid("embedding", scale=1024, shift=100000).alias("x"))
    found = whitening.whiten(grid.filter("x is not null"), components=8)
    axes = F.arrays_zip("whitened", "explained")
    return (found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(axes).alias("place", "axis"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "axis.whitened", "axis.explained",
                    "identity_error"))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the quality rules.

    A document fails if it has fewer than 20 words, if more than 30% of them stand in
    repeated windows, or if it looks unlike other documents of its language and source.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    counts = docs.select("doc_id", "lang", "source", outliers.statistics(spark)("text").alias("found"))
    found = outliers.mark_outliers(counts.select("doc_id", "lang", "source", "found.*"), ["lang", "source"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (found.withColumn("base_failed", failed)
            .select("doc_id", *outliers.COUNTS, "base_failed",
                    (~F.col("base_failed") & ~F.coalesce("outlier", F.lit(True))).alias("kept"), "distance"))
