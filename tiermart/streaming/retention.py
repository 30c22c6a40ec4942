"""Which state folders of a streamed table its owner can remove."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.sources.tables import table_path

FOLDERS = "folder string, bucket_id long, kind string, batch_id long, finished boolean, size_bytes long"


def superseded_folders(folders: DataFrame) -> DataFrame:
    """The rows of ``folders`` whose content the latest finished snapshot of their bucket holds.

    Those are the deltas up to that snapshot's batch and the snapshots before it, finished
    or not. A bucket without a finished snapshot keeps everything. Nothing is removed here:
    with the listed folders gone, the snapshot and the later deltas still give the whole state.
    """
    snapshots = folders.where("kind = 'snapshot' and finished")
    latest = snapshots.groupBy("bucket_id").agg(F.max("batch_id").alias("snapshot_batch_id"))
    covered = "kind = 'delta' and batch_id <= snapshot_batch_id or kind = 'snapshot' and batch_id < snapshot_batch_id"
    found = folders.where("kind in ('delta', 'snapshot')").join(latest, "bucket_id").where(covered)
    return found.select("folder", "bucket_id", "kind", "batch_id", "snapshot_batch_id", "size_bytes")


def stream_state_retention(spark: SparkSession, root: str) -> DataFrame:
    """The superseded folders in the listing ``stream_folders``."""
    return superseded_folders(spark.read.parquet(table_path(root, "stream_folders")))
