"""Where jobs write, and the few file operations that need exclusive semantics.

Writes go below the shared folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only a local-mode session without that setting
gets a fresh temporary folder, which is then registered as its checkpoint folder.

Commit records (run-history rows, publish pointers, merge progress) are tiny files
moved into place only if their name is free, so of two writers racing for one name
exactly one succeeds on HDFS-style stores.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for this session's job output (the checkpoint folder)."""
    base = _configured_checkpoint_dir(spark)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder shared by all executors"
        )
    base = tempfile.mkdtemp(prefix="tiermart-")
    spark.sparkContext.setCheckpointDir(base)
    return _configured_checkpoint_dir(spark) or base


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name no other run uses, below the workspace."""
    return f"{workspace_root(spark)}/tiermart/{purpose}-{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith("."))


def create_exclusive(spark: SparkSession, path: str, payload: bytes) -> bool:
    """Create ``path`` holding ``payload``; False if it already exists.

    The payload is written under a name of its own first and then moved into place
    only if nothing is there, so a stop never leaves an empty or partial record.
    """
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        return False
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{uuid.uuid4().hex}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(payload))
    finally:
        out.close()
    uri = fs.makeQualified(jpath).toUri()
    if str(uri.getScheme()) == "file":
        # Hadoop's local rename may replace a file; a hard link never does.
        try:
            os.link(str(part.toUri().getPath()), str(uri.getPath()))
            moved = True
        except FileExistsError:
            moved = False
    else:
        moved = bool(fs.rename(part, jpath))
    if fs.exists(part):
        fs.delete(part, False)
    return moved


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a fresh plan."""
    workspace_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())
