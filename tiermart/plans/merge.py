"""Upserting extracts into current-state tables, run by run, restartable.

The merge (latest version per key wins) is a maximum, so it is associative,
commutative and idempotent, and the target is kept merge-on-read:

- each run reads the extract's files that no earlier run has committed, whatever
  dates their rows carry, and writes their per-key winners as one delta;
- a commit record, numbered in the order of the commits, names the delta and the
  table of files it came from. A file that is replaced in place counts as new;
- the current state is the merge of the latest snapshot with the deltas committed
  after it. Once there are `COMPACT_AFTER` of them they are folded into a new snapshot.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiermart.model import bronze, gold
from tiermart.operators.latest import latest_versions, latest_versions_matchable
from tiermart.plans.model import Model
from tiermart.sources.storage import create_exclusive, cut_lineage, list_file_names, new_run_folder, read_text
from tiermart.sources.tables import Sources

#: Deltas that a read merges at most, before they are folded into a snapshot.
COMPACT_AFTER = 8

Merge = Callable[[DataFrame], DataFrame]
_FILE = "__file"


def source_file() -> F.Column:
    """What tells one state of a source file from another: its path, size and time."""
    return F.struct(*[F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")])


class UpsertTarget:
    """A current-state table kept as a compacted snapshot plus the deltas committed after it.

    ``keys`` identify a row's current version and ``version`` orders versions. With
    ``matchable`` set, rows with a null key part cannot be matched and are kept
    once each instead.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], version: str, matchable: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.version = version
        self.matchable = matchable

    def merge(self, rows: DataFrame) -> DataFrame:
        if self.matchable:
            return latest_versions_matchable(rows, self.keys, self.version)
        return latest_versions(rows, self.keys, self.version)

    def _records(self, kind: str) -> dict[int, dict]:
        names = list_file_names(self.spark, f"{self.folder}/{kind}")
        out = {}
        for n in names:
            if n.endswith(".json"):
                out[int(n[: -len(".json")])] = json.loads(read_text(self.spark, f"{self.folder}/{kind}/{n}"))
        return out

    def committed(self) -> list[int]:
        return sorted(self._records("commits"))

    def _record(self, kind: str, number: int, path: str, schema: StructType, files: str | None = None) -> bool:
        record = json.dumps({"path": path, "schema": schema.jsonValue(), "files": files}).encode("utf-8")
        return create_exclusive(self.spark, f"{self.folder}/{kind}/{number}.json", record)

    def files_read(self) -> DataFrame | None:
        """The source files of all committed deltas."""
        paths = [r["files"] for r in self._records("commits").values() if r["files"]]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, rows: DataFrame, files: DataFrame | None = None) -> int:
        """Write the winners of `rows` as a delta and commit it under the next free number."""
        run = f"{self.folder}/deltas/{uuid.uuid4().hex}"
        winners = self.merge(rows)
        winners.write.parquet(f"{run}/rows")
        if files is not None:
            files.write.parquet(f"{run}/files")
        number = max(self.committed(), default=0) + 1
        while not self._record("commits", number, f"{run}/rows", winners.schema, f"{run}/files" if files is not None else None):
            number += 1
        return number

    def current(self) -> DataFrame | None:
        """The snapshot and the deltas committed after it, read in one scan and merged."""
        snapshots = self._records("snapshots")
        base_batch = max(snapshots) if snapshots else None
        records = [snapshots[base_batch]] if snapshots else []
        records += [r for b, r in sorted(self._records("commits").items()) if base_batch is None or b > base_batch]
        if not records:
            return None
        schema = StructType.fromJson(records[0]["schema"])
        rows = self.spark.read.schema(schema).parquet(*[r["path"] for r in records])
        return rows if len(records) == 1 and snapshots else self.merge(rows)

    def pending(self) -> int:
        snapshots = self._records("snapshots")
        base = max(snapshots) if snapshots else None
        return sum(1 for b in self.committed() if base is None or b > base)

    def compact(self) -> None:
        """Fold the committed deltas into a new snapshot labelled with the last commit."""
        done = self.committed()
        if done and self.pending() > 0:
            path = f"{self.folder}/snapshots-data/{uuid.uuid4().hex}"
            state = self.current()
            state.write.parquet(path)
            self._record("snapshots", done[-1], path, state.schema)


def merge_extract(extract: DataFrame, target: UpsertTarget) -> DataFrame:
    """Upsert the files of ``extract`` that ``target`` has not read yet; returns the current state.

    A stop before the commit record leaves the target as it was, and the next run reads
    the same files again.
    """
    tagged = extract.withColumn(_FILE, source_file())
    files = tagged.select(f"{_FILE}.*").distinct()
    known = target.files_read()
    new = files if known is None else files.join(known, files.columns, "left_anti")
    new = cut_lineage(new)
    if not new.isEmpty():
        rows = tagged.join(new.select(F.struct(*new.columns).alias(_FILE)), _FILE, "left_semi").drop(_FILE)
        target.commit(rows, new)
    if target.pending() >= COMPACT_AFTER:
        target.compact()
    current = target.current()
    return current if current is not None else target.merge(extract)


def latest_orders(orders: DataFrame) -> DataFrame:
    """Current order state: one row per order key, the latest ingested version."""
    return latest_versions(orders, ["order_key"], "ingested_at")


def latest_lines(lines: DataFrame) -> DataFrame:
    """Current line state per (order_key, linenumber); unnumbered lines kept once each."""
    return latest_versions_matchable(lines, ["order_key", "linenumber"], "ingested_at")


def order_upsert_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the order extract into a current-state orders table."""
    orders = bronze.bronze_orders(Sources(spark, root)["purchase_orders"])
    target = UpsertTarget(spark, folder or new_run_folder(spark, "orders-current"), ["order_key"], "ingested_at")
    return merge_extract(orders, target)


def line_upsert_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the line-item extract into a current-state line table."""
    lines = bronze.bronze_lineitem(Sources(spark, root)["order_lines"])
    target = UpsertTarget(
        spark, folder or new_run_folder(spark, "lines-current"), ["order_key", "linenumber"], "ingested_at", True
    )
    return merge_extract(lines, target)


def outreach_mart_current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The outreach mart over current order state: a revised or re-delivered order counts once."""
    src = Sources(spark, root)
    current = latest_orders(bronze.bronze_orders(src["purchase_orders"]))
    m = Model(src, orders=current)
    return gold.customer_outreach_metrics(m.fct_orders, m.wide_lineitem, m.bronze_customer)
