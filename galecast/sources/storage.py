"""Listing folders on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def has_files(spark: SparkSession, path: str, ending: str) -> bool:
    """Whether the folder holds a file whose name ends so."""
    p, fs = _fs(spark, path)
    return fs.exists(p) and any(s.getPath().getName().endswith(ending) for s in fs.listStatus(p))


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file that must not exist yet; False if another writer was first.

    Stores create new files atomically; Hadoop's local file system does not, so local files are
    created by the operating system.
    """
    p, fs = _fs(spark, path)
    if fs.getUri().getScheme() == "file":
        local = p.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            os.close(os.open(local, os.O_CREAT | os.O_EXCL | os.O_WRONLY))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder with its files. Only for folders that the caller made itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
