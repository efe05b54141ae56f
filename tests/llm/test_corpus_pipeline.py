"""The corpus pipeline: what each stage keeps."""

import os
import re

from pyspark.sql import functions as F

import corpus_pipeline
from galecast.llm.texts import keep_table


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = keep_table(stage(spark, docs, folder), name.replace(" ", "-"))
        sizes.append(docs.count())
        if name != "token ids":
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > sizes[4] == sizes[5] > 0.5 * sizes[0]
    assert docs.filter("not exact").count() == 0


def test_odd_rows(spark, data_root):
    # Made-up documents: nulls, empty texts and copies.
    folder = os.path.join(data_root, "sf0.001")
    rows = [(1, None, None), (2, "", "en"), (3, "One two three", None), (4, "one two three", "en")]
    docs = spark.createDataFrame([(k, t, lang, "s", len(t or "")) for k, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    for some in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            some = keep_table(stage(spark, some, folder), "odd")
        some.collect()


def test_repeated_rows_and_missing_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    given = spark.read.parquet(f"{folder}/documents.parquet")

    def left(docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = keep_table(stage(spark, docs, folder), name.replace(" ", "-"))
        return sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())

    # Some documents come twice, and some of those that stay lose their id.
    before = left(given)
    (twice, _), *_, (unnamed, text) = before
    changed = given.withColumn("doc_id", F.when(F.col("doc_id") != unnamed, F.col("doc_id")))
    after = left(keep_table(changed.union(changed.filter(F.col("doc_id") <= twice + 50)), "changed"))
    assert len(set(after)) == len(after) and (0, text) in after
    assert len({t for _, t in after} & {t for _, t in before}) > 0.9 * len(before)


def test_other_splits(spark, data_root):
    """A cluster that grows or shrinks splits the files anew; the same documents must stay."""
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").repartition(3)
    docs = keep_table(docs, "documents")
    setting = "spark.sql.files.minPartitionNum"
    for _, stage in corpus_pipeline.STAGES[:-1]:
        texts = []
        for parts in ("1", "7"):
            left = stage(spark, docs, folder)
            spark.conf.set(setting, parts)
            texts.append(sorted((r["doc_id"], r["text"] or "") for r in left.collect()))
            spark.conf.unset(setting)
        assert texts[0] == texts[1] != []


def test_decisions_do_not_shuffle_the_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the decisions were too many to be sent to all tasks
    try:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            plan = stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
            # The outermost join is that of the texts with the decisions.
            assert re.search(r"\w+Join", plan).group() == "BroadcastHashJoin"
    finally:
        spark.conf.set(setting, before)
