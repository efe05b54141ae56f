"""A series store that keeps each merged batch and resolves keys on read.

A merge writes the batch's winning messages to a folder of their own,
partitioned by day, and touches nothing else:

    <root>/batch_id=7/day=2024-03-01/...

Merging the same batch again overwrites that folder with the same rows, so a
job may stop at any point and replay its last batch. Readers take, per
``(item_id, timestamp)``, the message received last (ties to the larger
``reading_id``), whatever order the batches came in; readers of a few days open
only those days' folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.operators.series import keyed_readings
from galecast.sources.storage import exists, list_subfolders

KEYS = ["item_id", "timestamp"]
STORED = ("item_id string, timestamp timestamp_ntz, target double, received_at timestamp_ntz, "
          "reading_id bigint, batch_id bigint, day date")


def winners(rows: DataFrame) -> DataFrame:
    """Per series key, the message received last."""
    last = F.max(F.struct("received_at", "reading_id", "target")).alias("w")
    return rows.groupBy(*KEYS).agg(last).select(*KEYS, "w.target", "w.received_at", "w.reading_id")


class SeriesStore:
    """Series table at ``root``, merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merge(self, readings: DataFrame, batch_id: int) -> None:
        """Add a batch of telemetry; the same ``batch_id`` replaces its earlier attempt."""
        keyed = keyed_readings(readings).where(F.col("timestamp").isNotNull())
        (winners(keyed).withColumn("day", F.to_date("timestamp"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/batch_id={batch_id}"))

    def rows(self, days: list[str] | None = None) -> DataFrame:
        """Stored messages of all batches, or only those of some days."""
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], STORED)
        stored = self.spark.read.schema(STORED).parquet(self.root)
        return stored if days is None else stored.where(F.col("day").isin(
            [F.lit(d).cast("date") for d in days]))

    def days_of(self, batch_id: int) -> list[str]:
        """Days a batch holds readings for, from its folder names."""
        folders = list_subfolders(self.spark, f"{self.root}/batch_id={batch_id}")
        return [name[4:] for name in folders if name.startswith("day=")]

    def series(self, days: list[str] | None = None) -> DataFrame:
        return winners(self.rows(days)).select("item_id", "timestamp", "target")

    def changes(self, batch_id: int) -> DataFrame:
        """Keys that a batch inserted or updated over the batches before it."""
        rows = self.rows(self.days_of(batch_id))
        new = F.col("batch_id") == batch_id
        order = F.struct("received_at", "reading_id", "target")
        both = (rows.where(F.col("batch_id") <= batch_id).groupBy(*KEYS)
                .agg(F.max(F.when(new, order)).alias("new"), F.max(F.when(~new, order)).alias("old")))

        def rank(side: str) -> F.Column:
            return F.struct(f"{side}.received_at", f"{side}.reading_id")

        won = F.col("new").isNotNull() & (F.col("old").isNull() | (rank("new") > rank("old")))
        return both.where(won).select(
            *KEYS, F.when(F.col("old").isNull(), "insert").otherwise("update").alias("action"),
            F.col("old.target").alias("old_target"), F.col("new.target").alias("new_target"))
