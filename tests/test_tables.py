"""Scans by path and by catalog name: every file's schema counts, and only the named table is read."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tiermart.plans.model import Model
from tiermart.sources.tables import (
    CatalogSources,
    SchemaMismatchError,
    Sources,
    UnknownTableError,
    scan_catalog_table,
    scan_table,
)


@pytest.fixture
def orders(spark, odd):
    return scan_table(spark, odd, "purchase_orders")


def _append(rows, path):
    rows.coalesce(1).write.mode("append").parquet(path)


def test_one_file_without_a_column_fails_on_the_first_read(spark, tmp_path, orders):
    path = f"{tmp_path}/purchase_orders.parquet"
    _append(orders.limit(20), path)
    _append(orders.limit(5).drop("o_comment"), path)
    with pytest.raises(SchemaMismatchError, match="o_comment"):
        scan_table(spark, str(tmp_path), "purchase_orders")


def test_files_that_are_added_or_replaced_are_checked_again(spark, tmp_path, orders):
    path = tmp_path / "purchase_orders.parquet"
    for _ in range(3):
        _append(orders.limit(20), str(path))
    assert scan_table(spark, str(tmp_path), "purchase_orders").count() == 60
    # The same file name now holds a table with another type.
    _append(orders.limit(20).withColumn("o_custkey", F.col("o_custkey").cast("int")), f"{tmp_path}/other")
    (old, *_), (new, *_) = (sorted(folder.glob("part-*.parquet")) for folder in (path, tmp_path / "other"))
    old.write_bytes(new.read_bytes())
    old.with_name(f".{old.name}.crc").write_bytes(new.with_name(f".{new.name}.crc").read_bytes())
    with pytest.raises(SchemaMismatchError, match="o_custkey"):
        scan_table(spark, str(tmp_path), "purchase_orders")


@pytest.fixture
def databases(spark, tmp_path, orders):
    names = [f"{kind}_{uuid.uuid4().hex}" for kind in ("wanted", "other")]
    for name in names:
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name} folder'")
    orders.write.saveAsTable(f"{names[0]}.purchase_orders")
    orders.limit(3).write.saveAsTable(f"{names[1]}.purchase_orders")
    orders.limit(3).write.saveAsTable(f"{names[1]}.buyers")
    yield names
    for name in names:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def test_a_catalog_table_equals_the_same_table_by_its_path(spark, databases, orders):
    wanted, other = databases
    spark.catalog.setCurrentDatabase(other)
    try:
        got = scan_catalog_table(spark, wanted, "purchase_orders")
        assert got.dtypes == orders.dtypes and Counter(got.collect()) == Counter(orders.collect())
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_unknown_names_and_other_schemas_are_errors(spark, databases, orders, tmp_path):
    wanted, other = databases
    with pytest.raises(UnknownTableError, match="no_such_place"):
        scan_catalog_table(spark, "no_such_place", "purchase_orders")
    # The other database has buyers, which must not be read instead.
    with pytest.raises(UnknownTableError, match="buyers"):
        scan_catalog_table(spark, wanted, "buyers")
    with pytest.raises(SchemaMismatchError, match="c_custkey"):
        scan_catalog_table(spark, other, "buyers")
    _append(orders.limit(5).drop("o_clerk"), f"{tmp_path}/{wanted} folder/purchase_orders")
    spark.catalog.refreshTable(f"{wanted}.purchase_orders")
    with pytest.raises(SchemaMismatchError, match="o_clerk"):
        scan_catalog_table(spark, wanted, "purchase_orders")


def test_bronze_tables_come_from_the_catalog_too(spark, databases, odd):
    by_name = Model(CatalogSources(spark, databases[0])).bronze_orders
    by_path = Model(Sources(spark, odd)).bronze_orders
    assert by_name.columns == by_path.columns and Counter(by_name.collect()) == Counter(by_path.collect())
