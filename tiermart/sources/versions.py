"""A published table on plain Parquet: immutable versions plus a publish log.

Each candidate is written to its own folder ``versions/<run_id>/<attempt>``, so
no write ever touches what readers see. Publishing creates the pointer file
``published/<run_id>.json`` exclusively; readers take the pointer with the
greatest run id. A run id can therefore be published once, a failed audit leaves
only an unreferenced folder, and a reader never sees a half-written version.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiermart.sources.storage import create_exclusive, list_file_names, read_text


class Publication(NamedTuple):
    """A published version: its place in the sequence, the run that made it and its folder."""

    number: int
    run_id: str
    path: str


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def stage(self, df: DataFrame, run_id: str) -> str:
        """Write ``df`` as a new, unpublished version of ``run_id``; return its folder."""
        path = f"{self.folder}/versions/{run_id}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def publish(self, run_id: str, path: str, after: int = 0) -> bool:
        """Point readers at ``path``, as the publication that follows number ``after``.

        False if another run has published since then.
        """
        record = json.dumps({"run_id": run_id, "path": path}).encode("utf-8")
        return create_exclusive(self.spark, f"{self.folder}/published/{after + 1:012d}.json", record)

    def current(self) -> Publication | None:
        """The latest publication, which readers see."""
        names = [n for n in list_file_names(self.spark, f"{self.folder}/published") if n.endswith(".json")]
        if not names:
            return None
        record = json.loads(read_text(self.spark, f"{self.folder}/published/{max(names)}"))
        return Publication(int(max(names)[: -len(".json")]), record["run_id"], record["path"])

    def read_published(self, schema: StructType) -> DataFrame:
        """The published version, or an empty frame of ``schema`` when nothing is published."""
        current = self.current()
        if current is None:
            return self.spark.createDataFrame([], schema)
        return self.read_version(current.path)


def _version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the new current version of the table at ``path``; nothing is deleted.

    The rows go to a fresh folder ``<path>/versions/<id>``; a pointer file created
    exclusively under ``<path>/current`` then makes it the table's current version.
    Version ids sort by time, so the greatest pointer names the current version.
    """
    spark = df.sparkSession
    vid = _version_id()
    folder = f"{path.rstrip('/')}/versions/{vid}"
    df.write.mode("errorifexists").parquet(folder)
    record = json.dumps({"path": folder}).encode("utf-8")
    if not create_exclusive(spark, f"{path.rstrip('/')}/current/{vid}.json", record):
        raise RuntimeError(f"version {vid} of {path} was published twice")
    return folder


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version of a table written by ``replace_table``."""
    names = [n for n in list_file_names(spark, f"{path.rstrip('/')}/current") if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, f"{path.rstrip('/')}/current/{max(names)}"))["path"]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by ``replace_table``."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no version of {path} has been written")
    return spark.read.parquet(folder)
