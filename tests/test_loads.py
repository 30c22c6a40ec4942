"""Landing jobs: counts, and no writes when a source does not match its schema."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tiermart.plans.loads import land_bronze, land_silver
from tiermart.sources.tables import SchemaMismatchError


def test_bronze_landing_reports_every_source(spark, odd, tmp_path):
    report = {r["source_table"]: r for r in land_bronze(spark, odd, str(tmp_path)).collect()}
    assert len(report) == 8
    assert all(r["rows_read"] == r["rows_written"] for r in report.values())
    assert report["buyers"]["bronze_columns"].startswith("customer_key,name,")


def test_schema_mismatch_fails_before_any_write(spark, odd, tmp_path):
    root = tmp_path / "extracts"
    for name in os.listdir(odd):
        df = spark.read.parquet(f"{odd}/{name}")
        if name == "order_lines.parquet":
            # A deliberately altered copy: the quantity arrives as a double.
            df = df.withColumn("l_quantity", F.col("l_quantity").cast("double"))
        df.write.parquet(str(root / name))
    target = tmp_path / "lake"
    with pytest.raises(SchemaMismatchError):
        land_bronze(spark, str(root), str(target))
    assert not target.exists()


def test_silver_counts_equal_source_rows(spark, odd, tmp_path):
    counts = {r["table_name"]: r["row_count"] for r in land_silver(spark, odd, str(tmp_path)).collect()}
    raw = {n: spark.read.parquet(f"{odd}/{n}.parquet").count() for n in ("buyers", "purchase_orders", "order_lines")}
    assert counts == {
        "dim_customer": raw["buyers"], "fct_orders": raw["purchase_orders"], "fct_lineitem": raw["order_lines"],
    }


def test_reloading_replaces_the_current_version(spark, odd, tmp_path):
    from tiermart.sources.versions import read_table

    land_bronze(spark, odd, str(tmp_path))
    first = read_table(spark, str(tmp_path / "bronze" / "buyers")).count()
    land_bronze(spark, odd, str(tmp_path))
    assert read_table(spark, str(tmp_path / "bronze" / "buyers")).count() == first
    versions = list((tmp_path / "bronze" / "buyers" / "versions").iterdir())
    assert len(versions) == 2
