"""Where jobs of this package put intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame


def checkpointed(rows: DataFrame) -> DataFrame:
    """Write `rows` below the session's checkpoint folder and read them from there from now on.

    The folder is `spark.checkpoint.dir`, which all executors share, so the rows outlive
    any of them. They are a compressed Parquet table of their own, a fraction of the size of
    Spark's own checkpoint files. A local session without that setting gets a temporary folder.
    """
    spark = rows.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(folder)
    path = f"{folder.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
