"""Prepares a text corpus for language-model training, stage by stage.

Documents of low quality go, then exact and near copies, then documents that hold
benchmark phrases; the rest is turned into token ids. ``run`` applies all stages to the
documents of a data folder and writes the result of each to the shared store.

Every stage decides on rows, not on ids: of a document that was delivered twice one row is
left, different texts under one id are judged each for itself, and documents without an id
are treated like all others. For this a stage first stores its documents with a number for
each row: numbers given anew at each reading would change with the cluster's size. The tables
behind a stage's decisions are removed once these are stored. The decisions reach the texts as
one bit for each row, so no text is shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm import bpe, decontamination, naming, quality, simhash
from galecast.llm.texts import keep_table, read_texts, settled, tokenizer_file
from galecast.sources.tables import table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """Store ``docs`` with a number for each row in ``row``, and read them from there."""
    return keep_table(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def _marked(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` with ``marked``: whether their number is among those of ``rows``."""
    bits = (rows.groupBy(F.bitmap_bucket_number("row").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("bits")))
    place = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return (docs.withColumn("bucket", F.bitmap_bucket_number("row")).join(F.broadcast(bits), "bucket", "left")
            .withColumn("marked", marked).drop("bucket", "bits"))


def _only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return _marked(docs, rows).filter("marked").drop("row", "marked")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the ranking learnt from ``labels`` accepts."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    docs = _numbered(docs)
    ranked = settled(spark, lambda: quality.rank_texts(docs, labels, also=("row",)).filter("accepted").select("row"))
    return _only(docs, ranked)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of those with the same text: that with the largest id."""
    docs = _numbered(docs)
    places = docs.select(F.struct("doc_id", "row").alias("place"), "text")
    kept = settled(spark, lambda: naming.exact_duplicates(places, key="place").filter("kept").select("place.row"))
    return _only(docs, kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of close fingerprints: that with the smallest id, if any has one."""
    docs = _numbered(docs)
    groups = settled(spark, lambda: simhash.near_duplicates(docs, key="row", shingle_words=3, radius=3))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = docs.select("row", "doc_id").join(groups, "row").groupBy("component").agg(first.alias("first"))
    return _only(docs, kept.select("first.row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a 10-word phrase of a benchmark item."""
    docs = _numbered(docs)
    items = read_texts(spark, data_dir, "benchmark", "item_id")
    found = settled(spark, lambda: decontamination.contamination(docs, items, key="row", size=10)
                    .filter("contaminated").select("row"))
    return _marked(docs, found).filter("not marked").drop("row", "marked")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document in place of its text.

    ``exact`` tells whether the ids decode to the very text.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encoded.withColumn("ids", bpe.encoder(spark, ranks)("text"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                          (bpe.decoder(spark, ranks)("ids") == F.col("text").cast("binary")).alias("exact"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark phrases", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
