"""Prefix stripping and strict renames."""

from __future__ import annotations

import pytest

from tiermart.operators.columns import ColumnNameError, rename_columns, strip_column_prefix


def test_strip_prefix_keeps_order_and_other_names(spark):
    df = spark.createDataFrame([(1, "a", 2)], "n_key int, n_name string, other int")
    out = strip_column_prefix(df, "n_")
    assert out.columns == ["key", "name", "other"]
    assert out.collect()[0].asDict() == {"key": 1, "name": "a", "other": 2}


def test_strip_prefix_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "n_key int, key int")
    with pytest.raises(ColumnNameError):
        strip_column_prefix(df, "n_")


def test_two_character_prefixes_are_not_assumed(spark):
    df = spark.createDataFrame([(1, 2)], "ps_partkey long, ps_suppkey long")
    assert strip_column_prefix(df, "ps_").columns == ["partkey", "suppkey"]


def test_rename_is_strict_and_never_chains(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    with pytest.raises(ColumnNameError):
        rename_columns(df, {"missing": "x"})
    with pytest.raises(ColumnNameError):
        rename_columns(df, {"a": "b"})
    out = rename_columns(df, {"a": "b", "b": "c", "c": "a"})
    assert out.columns == ["b", "c", "a"]
    assert tuple(out.collect()[0]) == (1, 2, 3)


def test_lenient_rename_ignores_missing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert rename_columns(df, {"a": "z", "nope": "y"}, strict=False).columns == ["z"]
