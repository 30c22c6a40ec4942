"""Running totals over a seeded order of very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time, on average.
LANE_ROWS = 5_000


def seeded_key(seed: int, *columns: str) -> Column:
    """A number from 0 to below 1 that the seed and the columns decide."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def running_start(rows: DataFrame, group: str, key: str, ties: list[str], amount: str, lanes: int) -> DataFrame:
    """Add `start`: the sum of `amount` over the earlier rows of the row's group.

    Rows are ordered by `key`, which is evenly spread from 0 to 1, and then by `ties`. The
    range of the key is cut into `lanes`, so that no task orders a whole group: lanes are
    summed first, and each row adds its place within the lane to the lanes before it. Rows
    that are equal in all these columns take their places in any order.
    """
    placed = rows.withColumn("lane", F.floor(F.col(key) * lanes))
    totals = placed.groupBy(group, "lane").agg(F.sum(amount).alias("lane_total"))
    earlier = F.sum("lane_total").over(Window.partitionBy(group).orderBy("lane").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select(F.col(group).alias("of_group"), F.col("lane").alias("of_lane"), F.coalesce(earlier, F.lit(0)).alias("lane_start"))
    within = Window.partitionBy(group, "lane").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("lane_place", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    joined = placed.join(starts, placed[group].eqNullSafe(F.col("of_group")) & (F.col("lane") == F.col("of_lane")))
    return joined.withColumn("start", F.col("lane_start") + F.col("lane_place")).drop("of_group", "of_lane", "lane", "lane_start", "lane_place")
