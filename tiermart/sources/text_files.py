"""Tables delivered as CSV text: sound records as typed rows, damaged ones with their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

#: Stands for an unquoted empty field while Spark parses, so that a quoted empty one stays empty text.
_NO_VALUE = "\u0001\u0002"
RECORD = "record"


def read_records(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """The records of the CSV files at ``path`` under the ``declared`` schema, and column ``record``.

    Fields stand in the order of the schema, without a header. Quoted text may hold commas,
    line breaks and doubled quotes; an empty field is null without quotes and empty
    text with them. ``record`` is null for a sound record. For one with too few or too many
    fields, or a field that does not fit its type, it is the text as delivered.

    A quoted line break can only be told from the end of a record by reading from the start
    of the file, so each file is read by one task: large deliveries should come in many files.
    """
    with_record = StructType(list(declared.fields)).add(RECORD, StringType())
    return (
        spark.read.schema(with_record)
        .options(
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=RECORD,
            multiLine=True,
            lineSep="\n",
            quote='"',
            escape='"',
            nullValue=_NO_VALUE,
            emptyValue="",
            dateFormat="yyyy-MM-dd",
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            timeZone="UTC",
            maxCharsPerColumn=-1,
        )
        .csv(path)
    )
