"""Data-quality checks that return report rows, plus a gate that raises.

Every check yields rows of one schema, so reports union:
``check_name, subject, observed, threshold, passed``. A check never raises by
itself; :func:`raise_on_failure` turns the first failed row into an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tiermart.functions.drift import drift_passed
from tiermart.functions.records import run_time
from tiermart.model.metrics import as_long, compare_metrics, previous_for_drift, run_metrics_truncated
from tiermart.sources.history import latest_run_metrics

REPORT_SCHEMA = StructType(
    [
        StructField("check_name", StringType(), True),
        StructField("subject", StringType(), True),
        StructField("observed", DoubleType(), True),
        StructField("threshold", DoubleType(), True),
        StructField("passed", BooleanType(), True),
    ]
)


class CheckFailedError(Exception):
    """A data-quality check failed; the message names the check and its subject."""

    def __init__(self, row: Row):
        self.row = row
        super().__init__(
            f"check {row['check_name']} failed for {row['subject']}: "
            f"observed {row['observed']}, threshold {row['threshold']}"
        )


def _report(name: str, subject: str, observed, threshold: float, passed) -> list:
    return [
        F.lit(name).alias("check_name"),
        F.lit(subject).alias("subject"),
        observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        passed.alias("passed"),
    ]


def check_no_duplicates(df: DataFrame, keys: Sequence[str] = ("customer_key",)) -> DataFrame:
    """Rows whose key value occurs more than once (nulls equal each other); passes at 0."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    observed = F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
    agg = counts.agg(observed.alias("o"))
    return agg.select(*_report("no_duplicates", ",".join(keys), F.col("o"), 0, F.col("o") == 0))


def check_not_null(df: DataFrame, cols: Sequence[str] = ("customer_key",)) -> DataFrame:
    """Rows with a null in any of ``cols``; passes at 0 (so an empty table passes)."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    agg = df.agg(F.count_if(any_null).alias("o"))
    return agg.select(*_report("not_null", ",".join(cols), F.col("o"), 0, F.col("o") == 0))


def drift_report(current: DataFrame, previous: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Report rows of ``compare_metrics``: a row passes when its difference is below ``threshold``."""
    cmp = compare_metrics(current, previous)
    return cmp.select(
        F.lit("variance").alias("check_name"),
        F.col("metric").alias("subject"),
        F.col("pct_difference").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        drift_passed(F.col("pct_difference"), threshold).alias("passed"),
    )


def check_variance(mart: DataFrame, history: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Drift of the mart's truncated metric set against the latest recorded run.

    No rows (a pass) when the history is empty or its latest metadata is null or
    an empty object; a metric missing on either side is skipped.
    """
    current = as_long(run_metrics_truncated(mart))
    previous = previous_for_drift(latest_run_metrics(history))
    return drift_report(current, previous, threshold)


def _wall_clock(as_of: datetime | str):
    text = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(text))


def check_freshness(history: DataFrame, as_of: datetime | str, max_age_hours: float = 12.0) -> DataFrame:
    """Hours from the latest run (greatest run id, as wall-clock minute) to ``as_of``.

    ``as_of`` is a wall-clock time in the runs' own clock. Passes when the age is
    at most ``max_age_hours``; an empty history gives a null age and fails.
    """
    latest = history.agg(F.max("run_id").alias("run_id"))
    age = F.timestamp_diff("SECOND", run_time(F.col("run_id")), _wall_clock(as_of)) / F.lit(3600.0)
    aged = latest.select(age.alias("o"))
    passed = F.coalesce(F.col("o") <= F.lit(float(max_age_hours)), F.lit(False))
    return aged.select(*_report("freshness", "run_metadata", F.col("o"), max_age_hours, passed))


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def first_failure(rows: Sequence[Row]) -> Row | None:
    for row in rows:
        if row["passed"] is not True:
            return row
    return None


def raise_on_failure(rows: Sequence[Row]) -> None:
    failed = first_failure(rows)
    if failed is not None:
        raise CheckFailedError(failed)
