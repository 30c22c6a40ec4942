"""The mart's checks as queries, and its validation gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from tiermart.operators import quality as q
from tiermart.plans.model import model

DRIFT_THRESHOLD = 5.0


def check_no_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return q.check_no_duplicates(model(spark, root).customer_outreach_metrics, ["customer_key"])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return q.check_not_null(model(spark, root).customer_outreach_metrics, ["customer_key"])


def check_variance(spark: SparkSession, root: str, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    m = model(spark, root)
    return q.check_variance(m.customer_outreach_metrics, m.sources["run_metadata"], threshold)


def validation_rows(mart: DataFrame, history: DataFrame, threshold: float = DRIFT_THRESHOLD) -> list[Row]:
    """The uniqueness row, then, only if it passed, the drift rows (both evaluated now).

    The drift check does not run after a failed uniqueness check. The rows are collected before the caller records anything, so the drift check
    can never compare a run with its own history row.
    """
    unique = q.check_no_duplicates(mart, ["customer_key"]).collect()
    if q.first_failure(unique) is not None:
        return unique
    return unique + q.check_variance(mart, history, threshold).collect()


def validate_dataset_rows(mart: DataFrame, history: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    spark = mart.sparkSession
    return spark.createDataFrame(validation_rows(mart, history, threshold), q.REPORT_SCHEMA)


def validate_or_raise(mart: DataFrame, history: DataFrame, threshold: float = DRIFT_THRESHOLD) -> list[Row]:
    """Run the validation and raise ``CheckFailedError`` on the first failed row."""
    rows = validation_rows(mart, history, threshold)
    q.raise_on_failure(rows)
    return rows


def validate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The validation report of the mart against the latest recorded run."""
    m = model(spark, root)
    return validate_dataset_rows(m.customer_outreach_metrics, m.sources["run_metadata"])
