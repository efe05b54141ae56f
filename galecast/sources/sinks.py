"""Writing result tables to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_keyed(df: DataFrame, path: str, keys: list[str], mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet clustered by ``keys`` and return the stored table.

    Range partitioning on all key columns splits even a very large single
    item over several files, and sorting within files keeps each key's rows
    together so later scans can skip by min/max statistics.
    """
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode(mode).parquet(path))
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
