"""Helpers shared by the text operators: table access, Arrow columns and words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.session import shared_folder
from galecast.sources.storage import remove
from galecast.sources.tables import table_path

# Python code holds the texts of one slice at a time, so its memory depends on
# this many bytes and on the longest single text, not on the Arrow batch.
SLICE_BYTES = 4 << 20

# One byte for each byte of UTF-8 text: A-Z in lower case, a space for every
# ASCII character that is neither a letter nor a digit, all else unchanged.
PLAIN_WORDS = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A
    else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80
    else 0x20
    for byte in range(256))


def read_texts(spark: SparkSession, data_dir: str, name: str = "documents",
               key: str = "doc_id") -> DataFrame:
    """Key and text of a table; a null text is read as an empty one."""
    table = spark.read.parquet(table_path(data_dir, name))
    return table.select(key, F.coalesce("text", F.lit("")).alias("text"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file; the driver reads it and tasks get the bytes."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sizes(column: pa.Array) -> np.ndarray:
    """Length of each string, binary or list value; 0 for null."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    return np.diff(offsets)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes, or a single longer row."""
    ends = np.cumsum(sizes(column), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def texts_of(column: pa.Array, start: int, stop: int) -> list[bytes]:
    """UTF-8 bytes of rows ``start`` to ``stop``; null counts as empty."""
    part = column.slice(start, stop - start).cast(pa.binary())
    return [value or b"" for value in part.to_pylist()]


def values_of(column: pa.Array) -> list:
    """Strings or binary values of a column as Python objects, faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` of every start and length, joined into one array."""
    if not len(lengths):
        return values[:0]
    ends = np.cumsum(lengths, dtype=np.int64)
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Arrow offsets of consecutive values with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)


def joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


# Tables written by ``keep_table`` since each open call of ``settled``.
_WRITTEN: list[list[str]] = []


def settled(spark: SparkSession, work: Callable[[], DataFrame]) -> DataFrame:
    """Store the table that ``work`` returns, then remove those that it kept on the way."""
    written: list[str] = []
    _WRITTEN.append(written)
    try:
        found = work()
    finally:
        _WRITTEN.pop()
    result = keep_table(found, "settled")
    for path in written:
        remove(spark, path)
    return result


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared store and read it back from there.

    Later steps read only the columns they need, and the loss of an executor does not
    bring back the work behind them.
    """
    path = shared_folder(df.sparkSession, name)
    if _WRITTEN:
        _WRITTEN[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
