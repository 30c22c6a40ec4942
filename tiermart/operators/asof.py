"""As-of joins: each row with the latest row of another table up to its own time.

Both tables are merged into one order by key and time and cut into ranges. Within a range
the latest right row is carried forward, and each range hands its last one on to the next,
one row per range. So a key that holds a third of all rows is dealt over many tasks, and no
pair of rows is ever formed that is not in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.sources.storage import cut_lineage


def join_latest(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, *, partitions: int | None = None
) -> DataFrame:
    """Every row of ``left`` with the columns of the latest row of ``right`` that has its key.

    That is the one with the greatest ``right_time`` at or before ``left_time``. Without
    such a row, and for a null key or time, the right columns are null. ``right`` holds one
    row per key and time; its ``key`` is not repeated, and no other column name is shared.
    """
    parts = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    values = [c for c in right.columns if c != key]
    own, other = F.struct(*left.columns), F.struct(*values)
    rows = left.select(F.col(key).alias("k"), F.col(left_time).alias("t"), F.lit(1).alias("side"), own.alias("l"))
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    known = known.select(F.col(key).alias("k"), F.col(right_time).alias("t"), F.lit(0).alias("side"), F.struct(F.col(key).alias("k"), other.alias("r")).alias("seen"))
    merged = rows.unionByName(known, allowMissingColumns=True)
    # Rows of one key and time are told apart by their content, so they may lie in several ranges.
    order = ["k", "t", "side", "tie"]
    ranged = merged.withColumn("tie", F.xxhash64("l")).repartitionByRange(parts, *order)
    ranged = cut_lineage(ranged.withColumn("range", F.spark_partition_id()))
    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = ranged.withColumn("latest", F.last("seen", ignorenulls=True).over(so_far)).where("side = 1")
    ends = ranged.groupBy("range").agg(F.max_by("seen", F.when(F.col("side") == 0, F.struct("k", "t"))).alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select("range", F.last("last", ignorenulls=True).over(earlier).alias("handed"))
    latest = F.coalesce("latest", "handed")
    matched = carried.join(F.broadcast(handed), "range").select("l", "t", F.when(latest["k"] == F.col("k"), latest["r"]).alias("r"))
    found = F.when(F.col("t").isNotNull(), F.col("r"))
    return matched.select("l.*", *(found[c].alias(c) for c in values))
