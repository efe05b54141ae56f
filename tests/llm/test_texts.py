"""Working tables of the text operators."""

from pyspark.sql import functions as F

from galecast.llm import texts
from galecast.sources.storage import exists


def test_settled_result_outlives_its_working_tables(spark):
    paths = []

    def work():
        kept = texts.keep_table(spark.range(10), "working")
        paths.append(kept.inputFiles()[0].rsplit("/", 1)[0])
        return kept.filter(F.col("id") > 6)

    before = texts.keep_table(spark.range(3), "before")
    assert sorted(r["id"] for r in texts.settled(spark, work).collect()) == [7, 8, 9]
    assert not exists(spark, paths[0]) and before.count() == 3
