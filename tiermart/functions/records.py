"""Run-history records: minute run ids and JSON metric sets.

A run id is the run's minute as ``yyyy-MM-dd-HH-mm`` text, so text order is time
order. A metric set is stored as a JSON object of name to number. Decoding is
lenient the way the drift check needs it: numbers may also arrive as quoted
numeric text, and anything else decodes to null rather than failing the run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_ID_FORMAT = "yyyy-MM-dd-HH-mm"
RUN_ID_PATTERN = r"^\d{4}-\d{2}-\d{2}-\d{2}-\d{2}$"
# Plain decimal or scientific notation, optionally signed and padded with white space.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def format_run_id(when: datetime | None = None) -> str:
    """The run id of ``when`` (UTC now by default), seconds dropped.

    An aware time is converted to UTC first; a naive one is taken as it is.
    """
    if when is None:
        when = datetime.now(timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(timezone.utc)
    return when.strftime("%Y-%m-%d-%H-%M")


def run_id_of(ts_ntz: Column) -> Column:
    """Run id text of a wall-clock (timestamp without time zone) column."""
    return F.date_format(ts_ntz, RUN_ID_FORMAT)


def run_time(run_id: Column) -> Column:
    """Wall-clock minute of a run id as ``timestamp_ntz``; null if it is not a valid id."""
    parts = [F.substring(run_id, start, length).cast("int") for start, length in
             ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    made = F.try_make_timestamp_ntz(*parts, F.lit(0))
    return F.when(run_id.rlike(RUN_ID_PATTERN), made)


def numeric_value(text: Column) -> Column:
    """A double from number text (quoted or not); null for any other text."""
    return F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double"))


def truncate_to_long(value: Column) -> Column:
    """Truncate toward zero to a whole number; null when null or out of range."""
    return F.when(F.isnan(value), F.lit(None)).otherwise(value.try_cast("long"))


def encode_metrics(columns: dict[str, Column]) -> Column:
    """JSON object text of the given metric columns, keeping nulls as JSON null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in columns.items()]), {"ignoreNullFields": "false"})


def decode_metrics(history: DataFrame) -> DataFrame:
    """One row per (run_id, metric) of each JSON-object metadata, value as a double.

    Rows whose metadata is null, not a JSON object, or an empty object give none.
    A key written twice in one object keeps its last value, as JSON readers do.
    """
    entries = history.select(
        F.col("run_id"),
        F.posexplode(F.from_json(F.col("metadata"), "map<string,string>")).alias("pos", "metric", "raw"),
    )
    last = entries.groupBy("run_id", "metric").agg(F.max_by("raw", "pos").alias("raw"))
    return last.select("run_id", "metric", numeric_value(F.col("raw")).alias("value"))
