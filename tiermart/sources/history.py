"""The run history: one ``(run_id, metadata)`` row per recorded run, append-only.

The store is a folder. Rows recorded through :meth:`RunHistory.append` are
single-line JSON files ``commits/<run_id>.json`` created exclusively, so a run id
can be recorded once even when two runs race for it: this is the history's
primary key. Earlier rows may come from read-only seed tables (for example an
existing ``run_metadata`` extract); they are read, never rewritten.

:meth:`RunHistory.compact` folds the commit files into one Parquet file per year. A
manifest, created exclusively, names the live file of each year and lists the commit files
that these hold. Readers take the latest manifest and add the commits it does not list, so
they see the same runs before, during and after the job. Commit files are never removed.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.functions.records import RUN_ID_PATTERN, decode_metrics
from tiermart.sources.schemas import RUN_HISTORY
from tiermart.sources.storage import create_exclusive, list_file_names, path_exists, read_text
from tiermart.sources.tables import read_checked


class DuplicateRunError(ValueError):
    """The run id is already in the history."""


class RunRejectedError(ValueError):
    """The run id is not later than every recorded run."""


class RunHistory:
    def __init__(self, spark: SparkSession, folder: str, seeds: Sequence[str] = ()):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.seeds = list(seeds)

    @property
    def commits(self) -> str:
        return f"{self.folder}/commits"

    def create(self) -> "RunHistory":
        """Make the empty store (idempotent): an empty commit folder with a marker."""
        create_exclusive(self.spark, f"{self.folder}/_history", b"run history\n")
        return self

    def read(self) -> DataFrame:
        """Every recorded row, seeds first, in no guaranteed order."""
        frames = []
        for seed in self.seeds:
            frames.append(read_checked(self.spark, seed, RUN_HISTORY))
        manifest = self._manifest()
        if manifest is not None:
            frames.append(self.spark.read.schema(RUN_HISTORY).parquet(*manifest["years"].values()))
        commits = self._unfolded(manifest)
        if commits:
            frames.append(self._read_commits(commits))
        if not frames:
            return self.spark.createDataFrame([], RUN_HISTORY)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def _manifest(self) -> dict | None:
        """The latest manifest: its number, each year's file, and the tables that list the folded commit files."""
        names = [n for n in list_file_names(self.spark, f"{self.folder}/manifests") if n.endswith(".json")]
        return json.loads(read_text(self.spark, f"{self.folder}/manifests/{max(names)}")) if names else None

    def _unfolded(self, manifest: dict | None) -> list[str]:
        """The commit files that the manifest does not list; all of them, as one folder, without a manifest."""
        if not path_exists(self.spark, self.commits):
            return []
        if manifest is None:
            return [self.commits]
        files = self._commit_files().join(self.spark.read.parquet(*manifest["folded"]), "path", "left_anti")
        return [r["path"] for r in files.collect()]

    def _commit_files(self) -> DataFrame:
        # Without its content, this source only lists the files.
        return self.spark.read.format("binaryFile").load(self.commits).select("path")

    def _read_commits(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN_HISTORY).json(paths).filter(F.col("run_id").isNotNull())

    def compact(self) -> bool:
        """Fold the commit files into one Parquet file per year; False if there was nothing to fold.

        Only years with new runs are written again. Until the manifest is in place, readers
        see none of the new files; a job that stops before that leaves files nobody refers to,
        and so does one that another job overtakes.
        """
        manifest = self._manifest() or {"number": 0, "years": {}, "folded": []}
        # The listing is written down first: a run appended from now on belongs to the next job.
        job = f"{self.folder}/compacted/{uuid.uuid4().hex}"
        files = self._commit_files() if path_exists(self.spark, self.commits) else None
        if files is not None and manifest["folded"]:
            files = files.join(self.spark.read.parquet(*manifest["folded"]), "path", "left_anti")
        paths = [] if files is None else [r["path"] for r in files.collect()]
        if not paths:
            return False
        self.spark.createDataFrame([(p,) for p in paths], "path string").write.parquet(f"{job}/folded")
        year = F.substring("run_id", 1, 4)
        rows = self._read_commits(paths)
        touched = [r[0] for r in rows.select(year).distinct().collect()]
        kept = [manifest["years"][y] for y in touched if y in manifest["years"]]
        if kept:
            rows = rows.unionByName(self.spark.read.schema(RUN_HISTORY).parquet(*kept))
        # All runs of a year meet in one task, so each year gets one file.
        rows.withColumn("year", year).repartition("year").write.partitionBy("year").parquet(f"{job}/runs")
        years = manifest["years"] | {y: f"{job}/runs/year={y}" for y in touched}
        record = {"number": manifest["number"] + 1, "years": years, "folded": [*manifest["folded"], f"{job}/folded"]}
        return create_exclusive(self.spark, f"{self.folder}/manifests/{record['number']:012d}.json", json.dumps(record).encode("utf-8"))

    def latest_run_id(self) -> str | None:
        return self.read().agg(F.max("run_id")).first()[0]

    def contains(self, run_id: str) -> bool:
        return self.read().filter(F.col("run_id") == run_id).limit(1).count() > 0

    def append(self, run_id: str, metadata: str | None, *, require_latest: bool = False) -> None:
        """Record one run; the run id must be new (and, if asked, later than all others)."""
        if not isinstance(run_id, str) or not re.match(RUN_ID_PATTERN, run_id):
            raise ValueError(f"run id {run_id!r} is not yyyy-MM-dd-HH-mm")
        if require_latest:
            latest = self.latest_run_id()
            if latest is not None and run_id <= latest:
                raise RunRejectedError(f"run id {run_id} is not later than the latest run {latest}")
        if self.contains(run_id):
            raise DuplicateRunError(f"run id {run_id} is already recorded")
        line = json.dumps({"run_id": run_id, "metadata": metadata}) + "\n"
        if not create_exclusive(self.spark, f"{self.commits}/{run_id}.json", line.encode("utf-8")):
            raise DuplicateRunError(f"run id {run_id} is already recorded")


def append_metrics(history: RunHistory, run_id: str, metrics: dict[str, float | int | None]) -> None:
    """Record a metric set as a JSON object; null metrics are kept as JSON null."""
    history.append(run_id, json.dumps(metrics))


def latest_run_metrics(history: DataFrame) -> DataFrame:
    """Decoded metrics of the row with the greatest run id; none if it holds no JSON object.

    The greatest id is found with an aggregate (no sort), then joined back.
    """
    latest = history.agg(F.max("run_id").alias("run_id"))
    row = history.join(latest, "run_id", "left_semi")
    return decode_metrics(row)


def run_metrics_by_id(history: DataFrame, run_id: str) -> DataFrame:
    """Decoded metrics of the run with exactly this id."""
    return decode_metrics(history.filter(F.col("run_id") == F.lit(run_id)))
