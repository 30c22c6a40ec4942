"""Checks pass on clean input and are seen to fail on dirty input."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tiermart.operators.quality import (
    CheckFailedError,
    check_no_duplicates,
    check_not_null,
    check_variance,
    raise_on_failure,
)
from tiermart.plans.checks import validate_or_raise, validation_rows
from tiermart.plans.model import model
from tiermart.sources.schemas import RUN_HISTORY


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "customer_key long")


def test_uniqueness_counts_every_repeated_row(spark):
    assert check_no_duplicates(_keys(spark, [1, 2, 3])).first()["passed"] is True
    row = check_no_duplicates(_keys(spark, [1, 1, 2, 3, 3, 3])).first()
    assert (row["observed"], row["passed"]) == (5.0, False)
    assert check_no_duplicates(_keys(spark, [None, 1])).first()["passed"] is True
    assert check_no_duplicates(_keys(spark, [None, None])).first()["passed"] is False


def test_not_null(spark):
    assert check_not_null(_keys(spark, [])).first()["passed"] is True
    row = check_not_null(_keys(spark, [1, None])).first()
    assert (row["observed"], row["passed"]) == (1.0, False)


def _mart(spark, values):
    rows = [(i, "n", Decimal("1.00"), Decimal("1.00"), v, 1.0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "customer_key long, customer_name string, min_order_value decimal(15,2), "
        "max_order_value decimal(15,2), avg_order_value double, avg_num_items_per_order double",
    )


def test_variance_passes_without_a_baseline(spark):
    mart = _mart(spark, [10.0, 20.0])
    empty = spark.createDataFrame([], RUN_HISTORY)
    assert check_variance(mart, empty).count() == 0
    blank = spark.createDataFrame([("2026-01-01-00-00", "{}")], RUN_HISTORY)
    assert check_variance(mart, blank).count() == 0


def test_variance_boundary_and_truncation(spark):
    mart = _mart(spark, [19.9, 20.9])  # truncated total 39, items total 2
    # A made-up earlier run whose order value arrives as quoted text.
    history = spark.createDataFrame(
        [("2026-01-01-00-00", '{"sum_avg_order_value": "41.99", "sum_avg_num_items_per_order": 2}')], RUN_HISTORY
    )
    rows = {r["subject"]: r for r in check_variance(mart, history).collect()}
    assert rows["sum_avg_order_value"]["observed"] == pytest.approx(5.0)
    assert rows["sum_avg_order_value"]["passed"] is False
    assert rows["sum_avg_num_items_per_order"]["passed"] is True


def test_validation_stops_at_the_first_failed_check(spark, sf001):
    mart = model(spark, sf001).customer_outreach_metrics
    doubled = mart.unionByName(mart.filter(F.col("customer_key") == 7))
    history = spark.createDataFrame([], RUN_HISTORY)
    rows = validation_rows(doubled, history)
    assert [r["check_name"] for r in rows] == ["no_duplicates"]
    with pytest.raises(CheckFailedError, match="no_duplicates"):
        raise_on_failure(rows)
    with pytest.raises(CheckFailedError, match="no_duplicates"):
        validate_or_raise(doubled, history)
    clean = validation_rows(mart.dropDuplicates(["customer_key"]), history)
    assert [r["check_name"] for r in clean] == ["no_duplicates"] and clean[0]["passed"] is True
