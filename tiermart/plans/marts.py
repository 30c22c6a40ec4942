"""Gold tables for single teams: order value rollup, order history, call list and supplier sales.

Each query builds its table from the raw extracts, writes it as the current version of a
gold table, and returns the written rows. Facts are aggregated to the keys of a dimension
before they are joined to it, so a customer or supplier with a large share of all rows
costs its task one row per key. Where a dimension repeats a key, its smallest row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.model import bronze
from tiermart.plans.merge import UpsertTarget, latest_lines, latest_orders, merge_extract
from tiermart.sources.storage import new_run_folder
from tiermart.sources.tables import Sources
from tiermart.sources.versions import replace_table

LEVELS = {7: "all", 3: "region", 1: "nation", 0: "year"}


def landed(df: DataFrame, name: str, target: str | None) -> DataFrame:
    """``df`` as written to the gold table ``name`` under ``target``."""
    folder = replace_table(df, f"{target or new_run_folder(df.sparkSession, 'lake')}/gold/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _one_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(F.struct(*columns)).alias("row")).select(key, "row.*")


def nation_names(nation: DataFrame, region: DataFrame) -> DataFrame:
    """(nationkey, nation_name, region_name), one row per nation key."""
    nations = _one_per_key(nation.where("nationkey is not null"), "nationkey", "name", "regionkey")
    regions = _one_per_key(region, "regionkey", "name")
    named = nations.withColumnRenamed("name", "nation_name").join(regions, "regionkey", "left")
    return named.select("nationkey", "nation_name", F.col("name").alias("region_name"))


def customer_homes(customers: DataFrame, nations: DataFrame) -> DataFrame:
    """The nation of each customer key that has a known one; of several, that with the smallest key."""
    known = customers.join(nations, "nationkey")
    return _one_per_key(known, "customer_key", "nationkey", "nation_name", "region_name")


def order_value_by_place(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Customers, orders and order value in total, per region, per nation and per nation and year.

    ``orders`` holds one row per order. A customer whose rows name several nations
    belongs to the one with the smallest key; orders of unknown customers or
    nations count under a null region and nation.
    """
    by_customer = orders.groupBy("customer_key", F.year("orderdate").alias("order_year")).agg(
        F.count("*").alias("orders"), F.sum("totalprice").alias("value")
    )
    placed = by_customer.join(customer_homes(customers, nations), "customer_key", "left")
    places = ["region_name", "nation_name", "order_year"]
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    return (
        placed.groupingSets([places[:n] for n in range(4)], *places)
        .agg(
            F.grouping_id().cast("int").alias("grouping"),
            F.countDistinct("customer_key").alias("num_customers"),
            F.sum("orders").alias("num_orders"),
            F.sum("value").cast("decimal(38,2)").alias("order_value"),
        )
        .select(level[F.col("grouping")].alias("level"), *places, "num_customers", "num_orders", "order_value")
    )


def order_periods(versions: DataFrame) -> DataFrame:
    """Order versions (one per key and ingestion time) with the period in which each was current."""
    by_order = Window.partitionBy("order_key").orderBy("ingested_at")
    valid_to = F.lead("ingested_at").over(by_order)
    values = [c for c in versions.columns if c not in ("order_key", "ingested_at")]
    dated = versions.select(
        "order_key",
        F.row_number().over(by_order).alias("version"),
        *values,
        F.col("ingested_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    )
    return dated.withColumn("is_current", F.col("valid_to").isNull())


def call_list(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Every customer's contact details with their order figures; without orders the count is 0.

    ``orders`` holds one row per order. A customer key stored with differing details
    keeps a row for each, all with the figures of the key.
    """
    figures = (
        orders.where("customer_key is not null")
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("orders"),
            F.max("orderdate").alias("last_order_date"),
            F.min("totalprice").alias("min_order_value"),
            F.max("totalprice").alias("max_order_value"),
            (F.sum("totalprice").cast("double") / F.nullif(F.count("totalprice"), F.lit(0))).alias("avg_order_value"),
        )
    )
    contacts = (
        customers.join(nations, "nationkey", "left")
        .select(
            "customer_key",
            F.col("name").alias("customer_name"),
            "phone",
            F.col("mktsegment").alias("market_segment"),
            "nation_name",
            "region_name",
        )
        .distinct()
    )
    return contacts.join(figures, "customer_key", "left").select(
        *contacts.columns,
        F.coalesce("orders", F.lit(0)).alias("num_orders"),
        "last_order_date",
        "min_order_value",
        "max_order_value",
        "avg_order_value",
    )


def supplier_sales(lines: DataFrame, suppliers: DataFrame, nations: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Sales, supply cost, late and returned lines per supplier key of ``lines`` (current rows).

    A line without a quantity or without a supply price adds no cost and is counted in
    ``uncosted_lines``.
    """
    by_part = lines.groupBy("suppkey", "partkey").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("extendedprice") * (1 - F.col("discount"))).alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("measured"),
        F.count_if(F.col("receiptdate") > F.col("commitdate")).alias("late"),
        F.count_if(F.col("returnflag") == "R").alias("returned"),
    )
    prices = partsupp.groupBy("suppkey", "partkey").agg(F.min("supplycost").alias("supplycost"))
    sales = (
        by_part.join(prices, ["suppkey", "partkey"], "left")
        .groupBy("suppkey")
        .agg(
            F.sum("lines").alias("num_lines"),
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
            F.sum(F.col("quantity") * F.col("supplycost")).cast("decimal(38,4)").alias("supply_cost"),
            F.sum(F.col("lines") - F.when(F.col("supplycost").isNull(), 0).otherwise(F.col("measured"))).alias("uncosted_lines"),
            F.sum("late").alias("late_lines"),
            F.sum("returned").alias("returned_lines"),
        )
    )
    names = _one_per_key(suppliers, "suppkey", "name", "nationkey").join(nations, "nationkey", "left")
    figures = [c for c in sales.columns if c != "suppkey"]
    return sales.join(names, "suppkey", "left").select(
        F.col("suppkey").alias("supplier_key"), F.col("name").alias("supplier_name"), "nation_name", *figures
    )


def known_nations(src: Sources) -> DataFrame:
    """``nation_names`` of the extracts."""
    return nation_names(bronze.bronze_nation(src["nation_ref"]), bronze.bronze_region(src["region_ref"]))


def order_value_rollup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Order value by region, nation and year with subtotals, over current orders."""
    src = Sources(spark, root)
    orders, customers = bronze.bronze_orders(src["purchase_orders"]), bronze.bronze_customer(src["buyers"])
    return landed(order_value_by_place(latest_orders(orders), customers, known_nations(src)), "order_value_rollup", target)


def order_version_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every delivered version of each order with its period.

    Versions are kept in the upsert table at ``folder``, which takes in only new files of the
    extract. Periods follow from the versions when they are read, so a late version
    splits the period that it falls into.
    """
    orders = bronze.bronze_orders(Sources(spark, root)["purchase_orders"])
    folder = folder or new_run_folder(spark, "order-versions")
    return order_periods(merge_extract(orders, UpsertTarget(spark, folder, ["order_key", "ingested_at"], "ingested_at")))


def outreach_call_list(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Contact details and order figures of every customer, over current orders."""
    src = Sources(spark, root)
    orders, customers = bronze.bronze_orders(src["purchase_orders"]), bronze.bronze_customer(src["buyers"])
    return landed(call_list(latest_orders(orders), customers, known_nations(src)), "outreach_call_list", target)


def supplier_sales_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sales and supply cost per supplier, over current line items."""
    src = Sources(spark, root)
    lines, partsupp = bronze.bronze_lineitem(src["order_lines"]), bronze.bronze_partsupp(src["part_supply"])
    suppliers = bronze.bronze_supplier(src["providers"])
    return landed(supplier_sales(latest_lines(lines), suppliers, known_nations(src), partsupp), "supplier_sales", target)
