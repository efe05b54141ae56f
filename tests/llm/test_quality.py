"""Quality scores: accuracy on labels that the fit never saw."""

import os

from pyspark.sql import functions as F

from galecast.llm import jobs, quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = jobs.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.join(labels, "doc_id").filter("held_out").select("score", "predicted", "quality").collect()
    assert len(rows) > 500
    for label, least in ((0, 0.95), (1, 0.98)):
        own = [r["predicted"] == label for r in rows if r["quality"] == label]
        assert sum(own) / len(own) >= least, (label, len(own), sum(own))
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_odd_tables(spark):
    # Made-up texts and labels.
    df = spark.createDataFrame([(1, None), (2, ""), (3, "!!!"), (4, "word " * 50000), (4, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (9, 1)], "doc_id long, label int")
    for known in (labels, labels.limit(0), labels.filter("label = 1")):
        rows = quality.rank_texts(df.withColumn("label", F.lit(1)), known).collect()
        assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["accepted"] for r in rows)
    assert quality.rank_texts(df.limit(0), labels).count() == 0
