"""Profiling of grain and of relationships between tables.

All figures come from per-key counts, which Spark computes with partial
aggregation, so a dominant key costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _any_null(cols: Sequence[str]):
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def profile_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whether ``keys`` identify one row: counts of rows, distinct keys (null equals null),
    the largest group and rows with a null key part, in one pass."""
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("has_null", _any_null(keys))
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_rows_per_key"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("long").alias("rows_with_null_key"),
    )
    return stats.withColumn(
        "is_grain", (F.col("row_count") == F.col("distinct_keys")) & (F.col("rows_with_null_key") == 0)
    )


def approx_grain(df: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog distinct count of non-null keys, in one pass, no shuffle of keys.

    At the default relative standard deviation of 2 percent, an error of 5
    percent is two and a half standard deviations away; a tighter ``rsd`` costs
    a larger sketch per task (4,096 registers at 2 percent, 16,384 at 1).
    """
    keys = list(keys)
    key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.approx_count_distinct(F.when(~_any_null(keys), key), rsd).cast("long").alias("approx_distinct_keys"),
    ).withColumn("likely_grain", F.col("approx_distinct_keys") >= F.lit(0.95) * F.col("row_count"))


def _side(col: str):
    return F.when(F.col(col) == 1, F.lit("1")).otherwise(F.lit("N"))


def relationship_profile(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Cardinality of ``left.left_key = right.right_key`` (nulls never match).

    ``left_max``/``right_max`` are the most rows per key on each side over keys
    present on both; the relationship is ``1`` or ``N`` for each side, or
    ``none`` when no key matches. Also distinct non-null keys on one side only
    and left rows with a null key.
    """
    lc = left.groupBy(F.col(left_key).alias("k")).agg(F.count(F.lit(1)).alias("ln"))
    rc = right.filter(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("k")).agg(
        F.count(F.lit(1)).alias("rn")
    )
    # The left null-key group meets nothing and keeps a null ``k`` after the outer join.
    both = lc.join(rc, "k", "full_outer")
    matched = F.col("ln").isNotNull() & F.col("rn").isNotNull()
    stats = both.agg(
        F.max(F.when(matched, F.col("ln"))).cast("long").alias("left_max"),
        F.max(F.when(matched, F.col("rn"))).cast("long").alias("right_max"),
        F.count_if(F.col("rn").isNull() & F.col("k").isNotNull()).cast("long").alias("unmatched_left_keys"),
        F.count_if(F.col("ln").isNull()).cast("long").alias("unmatched_right_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("ln"))), F.lit(0)).cast("long").alias("null_left_rows"),
    )
    relationship = F.when(F.col("left_max").isNull(), F.lit("none")).otherwise(
        F.concat(_side("left_max"), F.lit(":"), _side("right_max"))
    )
    return stats.select(
        relationship.alias("relationship"),
        "left_max",
        "right_max",
        "unmatched_left_keys",
        "unmatched_right_keys",
        "null_left_rows",
    )


def profile_relationship(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``relationship_profile`` without the null-key count."""
    return relationship_profile(left, right, left_key, right_key).drop("null_left_rows")
