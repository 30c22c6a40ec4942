"""Suffix joins, the customer dimension and salted joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tiermart.model.silver import dim_customer
from tiermart.operators.joins import left_join_suffix
from tiermart.operators.skew import find_hot_keys, salted_join


def test_dimension_keeps_unmatched_customers_and_renames_collisions(spark):
    customer = spark.createDataFrame(
        [(7, "Ada", 3, 40), (8, None, 99, 41), (9, "Ole", None, None)],
        "custkey long, name string, nationkey long, regionkey long",
    )
    nation = spark.createDataFrame(
        [(3, "Peru", "coast"), (5, "Chad", None)], "nationkey long, name_nation string, comment_nation string"
    )
    region = spark.createDataFrame(
        [(40, "South", None), (41, "North", "cold")], "regionkey long, name_region string, comment_region string"
    )
    out = {r["custkey"]: r.asDict() for r in dim_customer(customer, nation, region).collect()}
    assert sorted(out) == [7, 8, 9]
    assert (out[7]["nation_name"], out[7]["nation_comment"], out[7]["region_name"]) == ("Peru", "coast", "South")
    assert (out[8]["name"], out[8]["nation_name"], out[8]["region_comment"]) == (None, None, "cold")
    assert (out[9]["nation_name"], out[9]["region_name"]) == (None, None)


def test_suffix_only_on_collisions_and_unmatched_rows_kept(spark):
    left = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 99), (3, "c", None)], "id long, name string, nationkey int"
    )
    right = spark.createDataFrame([(10, "N", 0, "x")], "nationkey int, name string, regionkey int, comment string")
    out = left_join_suffix(left, right, "nationkey", "_nation")
    assert out.columns == ["id", "name", "nationkey", "name_nation", "regionkey", "comment"]
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "a", 10, "N", 0, "x"),
        (2, "b", 99, None, None, None),
        (3, "c", None, None, None, None),
    ]


def _hot_case(spark):
    rows = [(i, 7 if i % 3 else (None if i % 5 == 0 else i % 11), f"v{i}") for i in range(600)]
    left = spark.createDataFrame(rows, "id long, k long, v string")
    right = spark.createDataFrame(
        [(7, "seven"), (7, "seven again"), (3, "three"), (None, "null key"), (42, "unused")], "rk long, w string"
    )
    return left, right


def test_salted_join_equals_plain_join(spark):
    left, right = _hot_case(spark)
    hot = find_hot_keys(left, ["k"], partitions=4, fraction=1.0, min_sample_rows=1)
    assert (7,) in [k for k, _ in hot]
    for how in ["left", "inner", "left_semi", "left_anti"]:
        plain = left.join(right, left["k"] == right["rk"], how)
        salted = salted_join(left, right, ["k"], ["rk"], how, hot, partitions=4)
        assert salted.columns == plain.columns
        assert_same_rows([tuple(r) for r in salted.collect()], [tuple(r) for r in plain.collect()])


def test_null_safe_salted_join_matches_null_keys(spark):
    left, right = _hot_case(spark)
    hot = [((7,), 3)]
    plain = left.join(right, left["k"].eqNullSafe(right["rk"]), "left")
    salted = salted_join(left, right, ["k"], ["rk"], "left", hot, partitions=4, null_safe=True)
    assert_same_rows([tuple(r) for r in salted.collect()], [tuple(r) for r in plain.collect()])


def test_hot_rows_spread_over_several_tasks(spark):
    left, right = _hot_case(spark)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    # A shuffle join without run-time coalescing shows where each row is joined.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = left.join(right, left["k"] == right["rk"], "left")
        salted = salted_join(left, right, ["k"], ["rk"], "left", [((7,), 4)], partitions=4)

        def tasks(df):
            return df.filter(F.col("k") == 7).select(F.spark_partition_id()).distinct().count()

        assert tasks(plain) == 1
        assert tasks(salted) > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_small_inputs_are_not_sampled(spark, sf001):
    df = spark.read.parquet(f"{sf001}/purchase_orders.parquet")
    assert find_hot_keys(df, ["o_custkey"]) == []


def test_hot_keys_are_found_once_per_plan(spark):
    from tiermart.operators import skew

    left, _ = _hot_case(spark)
    first = find_hot_keys(left, ["k"], partitions=4, fraction=1.0, min_sample_rows=1)
    known = len(skew._FOUND)
    again = find_hot_keys(left, ["k"], partitions=4, fraction=1.0, min_sample_rows=1)
    assert again == first and len(skew._FOUND) == known
