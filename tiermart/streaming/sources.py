"""Raw extracts read as append-only file streams, under their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tiermart.sources.schemas import SOURCE_SCHEMAS
from tiermart.sources.storage import is_directory
from tiermart.sources.tables import scan_table, table_path


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over source ``name``: every file that lands there, once.

    The stored schema is checked first, then the stream is read with the declared
    schema (streams never infer). A table stored as one file is streamed from its
    folder with a file-name filter, since file streams watch folders.
    """
    scan_table(spark, root, name)
    path = table_path(root, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, base = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", base).parquet(folder)
