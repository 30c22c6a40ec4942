"""Grain and relationship profiles, exact and approximate."""

from __future__ import annotations

from pyspark.sql import functions as F

from tiermart.operators.profile import approx_grain, profile_grain, relationship_profile
from tiermart.sources.tables import Sources


def test_grain_counts(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, None), (1, None), (2, 1)], "a long, b long")
    row = profile_grain(df, ["a", "b"]).first().asDict()
    assert row == {
        "row_count": 5, "distinct_keys": 3, "max_rows_per_key": 2, "rows_with_null_key": 2, "is_grain": False,
    }
    unique = spark.createDataFrame([(1,), (2,)], "a long")
    assert profile_grain(unique, ["a"]).first()["is_grain"] is True


def test_relationship_classes(spark):
    def rel(lkeys, rkeys):
        left = spark.createDataFrame([(k,) for k in lkeys], "k long")
        right = spark.createDataFrame([(k,) for k in rkeys], "k long")
        return relationship_profile(left, right, "k", "k").first()

    assert rel([1, 2], [1, 2])["relationship"] == "1:1"
    assert rel([1, 1, 2], [1, 2])["relationship"] == "N:1"
    assert rel([1, 2], [1, 1, 2])["relationship"] == "1:N"
    assert rel([1, 1], [1, 1])["relationship"] == "N:N"
    none = rel([1, None, None], [2])
    assert none["relationship"] == "none"
    assert (none["unmatched_left_keys"], none["unmatched_right_keys"], none["null_left_rows"]) == (1, 1, 2)


def test_approximate_distinct_keys_within_five_percent(spark, sf001):
    lines = Sources(spark, sf001)["order_lines"]
    row = approx_grain(lines, ["l_orderkey", "l_linenumber"]).first()
    exact = lines.filter(F.col("l_linenumber").isNotNull()).select("l_orderkey", "l_linenumber").distinct().count()
    assert abs(row["approx_distinct_keys"] - exact) <= 0.05 * exact
    assert row["row_count"] == lines.count()


def test_approximate_report_within_five_percent_on_every_table(spark, sf001, odd):
    from tiermart.plans.profiling import EXPECTED_KEYS, approx_grain_report

    for root in (sf001, odd):
        src = Sources(spark, root)
        got = {r["table_name"]: r for r in approx_grain_report(spark, root).collect()}
        for name, keys in EXPECTED_KEYS:
            df = src[name]
            complete = df
            for k in keys:
                complete = complete.filter(F.col(k).isNotNull())
            exact = complete.select(*keys).distinct().count()
            assert got[name]["row_count"] == df.count()
            assert abs(got[name]["approx_distinct_keys"] - exact) <= 0.05 * max(exact, 1), name
