"""Tables that a stream writes batch by batch, each of them once."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tiermart.sources.storage import create_exclusive, list_file_names, read_text


class BatchFolder:
    """A folder of tables by kind and batch, each committed by a record created exclusively.

    A replayed batch finds the records of what it already committed and reuses them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _committed(self, kind: str, before: int) -> list[int]:
        names = list_file_names(self.spark, f"{self.folder}/{kind}")
        stems = [n[: -len(".json")] for n in names if n.endswith(".json")]
        return sorted(int(x) for x in stems if x.isdigit() and int(x) < before)

    def _path(self, kind: str, batch_id: int) -> str:
        return json.loads(read_text(self.spark, f"{self.folder}/{kind}/{batch_id}.json"))["path"]

    def _write_once(self, kind: str, batch_id: int, df: DataFrame) -> str:
        """The committed folder of ``kind`` for this batch, writing ``df`` if there is none yet."""
        if batch_id in self._committed(kind, batch_id + 1):
            return self._path(kind, batch_id)
        path = f"{self.folder}/{kind}-data/{batch_id}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        record = json.dumps({"path": path}).encode("utf-8")
        if create_exclusive(self.spark, f"{self.folder}/{kind}/{batch_id}.json", record):
            return path
        return self._path(kind, batch_id)
