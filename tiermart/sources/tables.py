"""Schema-checked scans of the raw extracts.

A source is a Parquet table at ``<root>/<name>.parquet`` or a table of the session's
catalog. The schema stored in each of its files is compared with the declaration in
:mod:`tiermart.sources.schemas`; any difference in column names, order or types is
an error. The scan is lazy, so Catalyst still prunes columns and pushes filters
into the Parquet reader for whatever the caller selects later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiermart.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatchError`` unless names, order and types agree (nullability is free)."""
    got, want = _shape(actual), _shape(declared)
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatchError(
            f"table {name!r} does not match its declared schema; "
            f"expected but absent: {missing}; present but undeclared: {extra}"
        )


class UnknownTableError(LookupError):
    """The catalog has no such database or table."""


# Files whose stored schema was found equal to the declared one, by that schema. A file
# that is replaced has another length or modification time, so it is checked again.
_CHECKED: dict[str, set[tuple]] = {}


def _files(spark: SparkSession, *paths: str) -> list[tuple]:
    """(path, length, modification time) of every data file at or below ``paths``."""
    if len(paths) == 1:
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths[0])
        status = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath)
        if not status.isDirectory():
            return [(str(status.getPath().toString()), int(status.getLen()), int(status.getModificationTime()))]
    # Without its content, this source only lists the files.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return [tuple(r) for r in listed.select("path", "length", F.unix_millis("modificationTime")).collect()]


def _check_files(spark: SparkSession, files: list[tuple], declared: StructType, name: str) -> None:
    """Check the schema of each file that was not checked before.

    Spark takes a table's schema from one of its files and reads columns that others lack as
    nulls, so every footer is looked at. Files with equal footers need one comparison.
    """
    checked = _CHECKED.setdefault(declared.json(), set())
    new = [f for f in files if f not in checked]
    if len(new) > 1:
        jvm = spark.sparkContext._jvm
        statuses = jvm.java.util.ArrayList()
        for path, length, modified in new:
            statuses.add(jvm.org.apache.hadoop.fs.FileStatus(length, False, 1, length, modified, jvm.org.apache.hadoop.fs.Path(path)))
        footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(
            spark.sparkContext._jsc.hadoopConfiguration(), statuses, True
        )
        kinds = {}
        for footer in footers:
            kinds.setdefault(footer.getParquetMetadata().getFileMetaData().getSchema().toString(), footer.getFile().toString())
        examples = list(kinds.values())
    else:
        examples = [path for path, _, _ in new]
    for path in examples:
        check_schema(spark.read.parquet(path).schema, declared, f"{name} ({path})" if len(files) > 1 else name)
    checked.update(new)


def scan_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Every row and column of source ``name``, unchanged, after checking its schema.

    The stored schema of every file is compared with the declaration the first time the
    file is seen and again whenever it changes on storage. The table is read with the
    declared schema, which skips inference.
    """
    declared = schema if schema is not None else SOURCE_SCHEMAS[name]
    return read_checked(spark, table_path(root, name), declared, name)


def read_checked(spark: SparkSession, path: str, declared: StructType, name: str | None = None) -> DataFrame:
    """The Parquet table at ``path``, each of whose files must have the ``declared`` schema."""
    _check_files(spark, _files(spark, path), declared, name or path)
    return spark.read.schema(declared).parquet(path)


def scan_catalog_table(
    spark: SparkSession, database: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Every row and column of table ``name`` in ``database`` of the session's catalog.

    Only that database is looked in, whatever the current one is. The table's columns, and
    those of every file of a Parquet table, must be the declared ones of source ``name``.
    """
    declared = schema if schema is not None else SOURCE_SCHEMAS[name]
    if not spark.catalog.databaseExists(_quoted(database)):
        raise UnknownTableError(f"the catalog has no database {database!r}")
    full_name = f"{_quoted(database)}.{_quoted(name)}"
    if not spark.catalog.tableExists(full_name):
        raise UnknownTableError(f"database {database!r} has no table {name!r}")
    table = spark.table(full_name)
    check_schema(table.schema, declared, f"{database}.{name}")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").where("lower(col_name) = 'provider'").first()
    if described is not None and described["data_type"].lower() == "parquet":
        jvm = spark.sparkContext._jvm
        paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString() for uri in table.inputFiles()]
        if paths:
            _check_files(spark, _files(spark, *paths), declared, f"{database}.{name}")
    return table


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class Sources:
    """Lazy, schema-checked access to the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


class CatalogSources(Sources):
    """The source tables of one database of the catalog, for the same layers as ``Sources``."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_catalog_table(self.spark, self.root, name)
        return self._frames[name]
