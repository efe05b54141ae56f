"""The model table: stored linear forecasters, one row per model, version and step.

Layout on storage: Parquet partitioned by ``model_id`` and ``version``, so
loading one version reads one folder (partition pruning). Saving always
appends a new version above the highest stored; stored versions are
never rewritten. A writer first claims its version number by creating a file
under ``_claims``, which only one of several writers can, and a version is one
Parquet file, which appears as a whole.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.sources.storage import claim, has_files, list_subfolders
from galecast.sources.tables import MODELS, conform

MODEL_COLUMNS = [f.name for f in MODELS.fields]


class ModelNotFound(LookupError):
    """Raised when a model id or version is not stored."""


def latest_version(models: DataFrame, model_id: str) -> int:
    """Highest stored version of ``model_id``; raises ``ModelNotFound``."""
    row = models.where(F.col("model_id") == model_id).agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise ModelNotFound(f"no stored model with id {model_id!r}")
    return int(row["v"])


def select_model(models: DataFrame, model_id: str, version: int | None = None) -> DataFrame:
    """Rows of one model version (the highest when ``version`` is None).

    Raises ``ModelNotFound`` for an unknown id or version instead of
    returning no rows.
    """
    v = latest_version(models, model_id) if version is None else int(version)
    rows = models.where((F.col("model_id") == model_id) & (F.col("version") == v))
    if rows.limit(1).count() == 0:
        raise ModelNotFound(f"model {model_id!r} has no version {v}")
    return rows.select(*MODEL_COLUMNS)


def _folder(model_id: str) -> str:
    """Folder name of a model id, with special characters escaped as Spark does."""
    return "model_id=" + re.sub(r"""["#%'*/:=?\\{}\[\]^\x00-\x1f\x7f]""", lambda m: f"%{ord(m[0]):02X}", model_id)


class ModelTable:
    """A model table rooted at ``root`` (partitioned by model_id, version)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self, model_id: str) -> list[int]:
        """Numbers of the versions that are stored as a whole."""
        folder = f"{self.root}/{_folder(model_id)}"
        return sorted(int(n.split("=", 1)[1]) for n in list_subfolders(self.spark, folder)
                      if n.startswith("version=") and has_files(self.spark, f"{folder}/{n}", ".parquet"))

    def _next_version(self, model_id: str) -> int:
        """Claim the first number above all stored versions that no other writer has."""
        version = max(self.versions(model_id), default=0) + 1
        while not claim(self.spark, f"{self.root}/_claims/{_folder(model_id)}/version={version}"):
            version += 1
        return version

    def frame(self) -> DataFrame:
        """All stored rows (empty with the model schema when nothing is stored)."""
        if not any(n.startswith("model_id=") for n in list_subfolders(self.spark, self.root)):
            return self.spark.createDataFrame([], MODELS)
        return conform(self.spark.read.parquet(self.root), MODELS, "model table")

    def save(self, rows: DataFrame, model_id: str | None = None) -> int:
        """Store ``rows`` as the next version of their model id; return it.

        ``rows`` is one model (one row per step) in the model layout; its
        own ``version`` column is ignored. Several jobs may save at the same
        time; each gets a version of its own. A number whose job fails stays unused.
        """
        if model_id is None:
            ids = [r[0] for r in rows.select("model_id").distinct().collect()]
            if len(ids) != 1:
                raise ValueError("save one model id at a time")
            model_id = ids[0]
        version = self._next_version(model_id)
        columns = [c for c in MODEL_COLUMNS if c not in ("model_id", "version")]
        (rows.select(*columns).coalesce(1).write.mode("append")
         .parquet(f"{self.root}/{_folder(model_id)}/version={version}"))
        return version

    def save_all(self, rows: DataFrame) -> DataFrame:
        """Store many models at once, each as the next version of its id; return ``rows`` with ``version``.

        The driver handles only the model ids.
        """
        ids = [r[0] for r in rows.select("model_id").distinct().collect()]
        with ThreadPoolExecutor(16) as pool:
            versions = list(zip(ids, pool.map(self._next_version, ids)))
        known = self.spark.createDataFrame(versions, "model_id string, version int")
        numbered = rows.drop("version").join(known, "model_id")
        # All rows of a model are in one task, so that its version is one file.
        (numbered.select(*MODEL_COLUMNS).repartition("model_id").write.mode("append")
         .partitionBy("model_id", "version").parquet(self.root))
        return numbered

    def load(self, model_id: str, version: int | None = None) -> DataFrame:
        """One stored version (the highest by default); raises when missing."""
        stored = self.versions(model_id)
        if not stored:
            raise ModelNotFound(f"no stored model with id {model_id!r}")
        v = stored[-1] if version is None else int(version)
        if v not in stored:
            raise ModelNotFound(f"model {model_id!r} has no version {v}")
        rows = self.spark.read.parquet(f"{self.root}/{_folder(model_id)}/version={v}")
        return conform(rows.withColumn("model_id", F.lit(model_id))
                       .withColumn("version", F.lit(v)), MODELS, "model table")
