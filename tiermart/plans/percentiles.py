"""Typical and extreme order values, from stored summaries that merge.

One quantile sketch per nation and month is written as a table. Years and the totals of all
nations are merged from those sketches, so no order is read again, and later months only
add rows to the table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.model import bronze
from tiermart.operators.skew import find_hot_keys, skew_safe_join
from tiermart.plans.marts import customer_homes, known_nations, landed
from tiermart.plans.merge import latest_orders
from tiermart.sources.tables import Sources

#: Size parameter of the sketches: ranks are off by about 0.15 %, however many are merged.
SKETCH_SIZE = 2000
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
#: Levels by the grouping id over nation, month and year.
LEVELS = {0: "nation_month", 2: "nation_year", 4: "month", 6: "year"}


def value_summaries(orders: DataFrame) -> DataFrame:
    """One row per nation and month of ``orders`` (nation_name, orderdate, totalprice): their number and a sketch.

    Orders without a value are left out. Sketches hold cents, so every quantile is a value that occurs.
    """
    cents = (F.col("totalprice") * 100).cast("long")
    month = F.trunc("orderdate", "month").alias("month")
    return (
        orders.where("totalprice is not null")
        .groupBy("nation_name", month)
        .agg(F.count("*").alias("num_orders"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))
    )


def value_percentiles(summaries: DataFrame) -> DataFrame:
    """Number of orders and the 10th, 50th and 90th percentile of their values on four levels.

    The levels are nation and month, nation and year, month, and year. Orders of unknown
    nations have a null nation and count on every level.
    """
    dated = summaries.withColumn("year", F.trunc("month", "year"))
    sets = [["nation_name", "month", "year"], ["nation_name", "year"], ["month", "year"], ["year"]]
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    merged = dated.groupingSets(sets, "nation_name", "month", "year").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("num_orders").alias("num_orders"),
        F.kll_merge_agg_bigint("sketch").alias("sketch"),
    )

    def at(share: float):
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(share))
        return (cents.cast("decimal(15,0)") * F.lit(Decimal("0.01"))).cast("decimal(15,2)")

    return merged.select(
        level[F.col("grouping")].alias("level"),
        "nation_name",
        F.when(F.col("grouping").isin(0, 4), F.col("month")).otherwise(F.col("year")).alias("period_start"),
        "num_orders",
        *[at(share).alias(name) for name, share in SHARES.items()],
    )


def order_value_percentiles(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Percentiles of order values per nation and month, rolled up, over current orders."""
    src = Sources(spark, root)
    orders = bronze.bronze_orders(src["purchase_orders"])
    homes = customer_homes(bronze.bronze_customer(src["buyers"]), known_nations(src))
    current = latest_orders(orders).select("order_key", "customer_key", "orderdate", "totalprice")
    # A buyer with very many orders has them in the extract as well, which is cheaper to sample.
    hot = find_hot_keys(orders, ["customer_key"])
    names = homes.select(F.col("customer_key").alias("home_key"), "nation_name")
    placed = skew_safe_join(current, names, ["customer_key"], ["home_key"], "left", hot=hot)
    return value_percentiles(landed(value_summaries(placed), "order_value_summaries", target))
