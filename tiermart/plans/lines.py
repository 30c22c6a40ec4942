"""Questions about line items over time: what was known when they arrived, and what is on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.model import bronze
from tiermart.operators.asof import join_latest
from tiermart.operators.latest import latest_versions
from tiermart.plans.merge import latest_lines
from tiermart.sources.tables import Sources


def known_order_versions(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each row of ``lines`` with the version of its order that was current when it arrived.

    Copies of an order row are one version, and versions are numbered by arrival. The five
    version columns are null where no version had arrived yet.
    """
    versions = orders.select("order_key", "ingested_at", "customer_key", "orderstatus", "totalprice")
    versions = latest_versions(versions, ["order_key", "ingested_at"], "customer_key")
    number = F.row_number().over(Window.partitionBy("order_key").orderBy("ingested_at"))
    versions = versions.select(
        "order_key",
        number.alias("version"),
        F.col("ingested_at").alias("order_ingested_at"),
        "customer_key",
        "orderstatus",
        "totalprice",
    )
    arrived = lines.select("order_key", "linenumber", "partkey", "suppkey", F.col("ingested_at").alias("line_ingested_at"))
    return join_latest(arrived, versions, "order_key", "line_ingested_at", "order_ingested_at")


def goods_in_transit(lines: DataFrame) -> DataFrame:
    """Per supplier, the periods in which the number and value of lines under way stay the same.

    A line is under way from its ship date up to the day before its receipt date; one
    without either date, or received by its ship date, never is. Each line adds its value on
    one day and takes it away on another. These changes are summed per supplier and day
    before the running totals, so a supplier costs its task one row per day at most.
    """
    sent = lines.where("receiptdate > shipdate")
    value = F.coalesce("extendedprice", F.lit(0)).cast("decimal(38,2)")
    starts = sent.select("suppkey", F.col("shipdate").alias("day"), F.lit(1).alias("n"), value.alias("value"))
    ends = sent.select("suppkey", F.col("receiptdate").alias("day"), F.lit(-1).alias("n"), (-value).alias("value"))
    changes = starts.union(ends).groupBy("suppkey", "day").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    by_day = Window.partitionBy("suppkey").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    periods = changes.where("n != 0 or value != 0").select(
        F.col("suppkey").alias("supplier_key"),
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
        F.sum("n").over(so_far).alias("lines_in_transit"),
        F.sum("value").over(so_far).cast("decimal(38,2)").alias("value_in_transit"),
    )
    return periods.where("lines_in_transit > 0")


def line_order_version(spark: SparkSession, root: str) -> DataFrame:
    """Every line item with what was known of its order when the line arrived."""
    src = Sources(spark, root)
    return known_order_versions(bronze.bronze_lineitem(src["order_lines"]), bronze.bronze_orders(src["purchase_orders"]))


def supplier_goods_in_transit(spark: SparkSession, root: str) -> DataFrame:
    """What each supplier had under way at any time, over current line items."""
    return goods_in_transit(latest_lines(bronze.bronze_lineitem(Sources(spark, root)["order_lines"])))
