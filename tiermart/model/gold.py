"""Gold layer: one-big-tables at fact grain and the per-customer outreach mart.

The mart is defined over ``orders_with_item_counts`` (every order row joined to
the customer dimension and to its line count), grouped by customer key and name.
It is computed in an equivalent, cheaper order:

1. line counts per order key (partial aggregation, one shuffle of counts);
2. those counts joined to the order rows on ``order_key``;
3. mergeable figures per customer key: min, max, exact decimal sum and count of
   prices, sum and count of line counts. Partial aggregation collapses a buyer
   with a third of all orders, and the null-key group, before any shuffle;
4. the per-key figures joined to the key's distinct names.

Step 4 gives the same rows as grouping the joined order rows by (key, name): a
key with two names yields two rows with the same figures, and exactly repeated
buyer rows change no min, max or mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructField, StructType

from tiermart.operators.joins import left_join_suffix
from tiermart.operators.skew import find_hot_keys, salted_join

MART_SCHEMA = StructType(
    [
        StructField("customer_key", LongType(), True),
        StructField("customer_name", StringType(), True),
        StructField("min_order_value", DecimalType(15, 2), True),
        StructField("max_order_value", DecimalType(15, 2), True),
        StructField("avg_order_value", DoubleType(), True),
        StructField("avg_num_items_per_order", DoubleType(), True),
    ]
)


def wide_orders(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every order row left-joined to the customer dimension on ``customer_key``.

    Colliding customer names take ``_right`` (the customer's ``comment`` becomes
    ``comment_right``). Buyers that dominate the orders are salted.
    """
    return left_join_suffix(fct_orders, dim_customer, "customer_key", "_right", spread_hot_keys=True)


def wide_lineitem(fct_lineitem: DataFrame) -> DataFrame:
    """The line-item one-big-table as the model defines it: the fact unchanged."""
    return fct_lineitem


def order_lineitem_metrics(lineitem: DataFrame) -> DataFrame:
    """Per order key, ``num_lineitems`` = rows with a non-null line number (repeats counted)."""
    return lineitem.groupBy("order_key").agg(F.count("linenumber").alias("num_lineitems"))


def orders_with_item_counts(fct_orders: DataFrame, dim_customer: DataFrame, item_counts: DataFrame) -> DataFrame:
    """``wide_orders`` plus each order's ``num_lineitems``; null when the order has no lines.

    The counts are joined to the narrow order rows first, on ``order_key``, and
    the customer columns are added after, so the wide rows are shuffled once.
    The counts have one row per key, so either order gives the same rows.
    """
    counted = left_join_suffix(fct_orders, item_counts, "order_key")
    hot = find_hot_keys(fct_orders, ["customer_key"])
    wide = left_join_suffix(counted, dim_customer, "customer_key", "_right", spread_hot_keys=hot)
    rest = [c for c in wide.columns if c != "num_lineitems"]
    return wide.select(*[F.col(f"`{c}`") for c in rest], "num_lineitems")


def _prefixed(df: DataFrame, key_cols: list[str], prefix: str, renames: dict[str, str] | None = None):
    renames = renames or {}
    return [F.col(f"`{c}`").alias(renames.get(c, prefix + c)) for c in df.columns if c not in key_cols]


def wide_lineitem_enriched(
    fct_lineitem: DataFrame, part: DataFrame, supplier: DataFrame, partsupp: DataFrame
) -> DataFrame:
    """Line items with their product, supplier and product-supplier attributes.

    Left joins on ``partkey``, ``suppkey`` and (``partkey``, ``suppkey``). The three
    dimensions are first joined onto the *distinct* key pairs the lines use, so
    the wide line rows cross the network once, in the final pair join, instead of
    once per dimension. A supplier carrying a large share of the pairs is salted.
    """
    pairs = fct_lineitem.select("partkey", "suppkey").distinct()
    p = part.select(F.col("partkey").alias("__pk"), *_prefixed(part, ["partkey"], "part_"))
    s = supplier.select(F.col("suppkey").alias("__sk"), *_prefixed(supplier, ["suppkey"], "supplier_"))
    ps = partsupp.select(
        F.col("partkey").alias("__pk2"),
        F.col("suppkey").alias("__sk2"),
        *_prefixed(partsupp, ["partkey", "suppkey"], "", {"comment": "partsupp_comment"}),
    )
    with_part = pairs.join(p, pairs["partkey"] == p["__pk"], "left").drop("__pk")
    # Suppliers are sampled on the line items' key column, a cheap scan; a
    # supplier that dominates the lines is salted in the pair join too.
    hot_suppliers = find_hot_keys(fct_lineitem, ["suppkey"])
    with_supp = salted_join(with_part, s, ["suppkey"], ["__sk"], "left", hot_suppliers).drop("__sk")
    dim = with_supp.join(
        ps, (with_supp["partkey"] == ps["__pk2"]) & (with_supp["suppkey"] == ps["__sk2"]), "left"
    ).drop("__pk2", "__sk2")
    dim = dim.withColumnRenamed("partkey", "__dpk").withColumnRenamed("suppkey", "__dsk")
    out = salted_join(
        fct_lineitem,
        dim,
        ["partkey", "suppkey"],
        ["__dpk", "__dsk"],
        "left",
        find_hot_keys(fct_lineitem, ["partkey", "suppkey"]),
        null_safe=True,
    )
    return out.drop("__dpk", "__dsk")


def priced_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Order rows (key, customer, price, and any extra columns kept) with their line counts."""
    counts = order_lineitem_metrics(lineitem)
    return orders.join(counts, "order_key", "left")


FIGURES = {
    "min_order_value": F.min,
    "max_order_value": F.max,
    "__value_sum": F.sum,
    "__value_n": F.sum,
    "__items_sum": F.sum,
    "__items_n": F.sum,
}


def order_figures(priced: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable mart figures of priced order rows per ``keys`` (min, max, sums and counts)."""
    return priced.groupBy(*keys).agg(
        F.min("totalprice").alias("min_order_value"),
        F.max("totalprice").alias("max_order_value"),
        F.sum("totalprice").alias("__value_sum"),
        F.count("totalprice").alias("__value_n"),
        F.sum("num_lineitems").alias("__items_sum"),
        F.count("num_lineitems").alias("__items_n"),
    )


def merge_figures(figures: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial figures that share ``keys`` (min of mins, sums of sums)."""
    return figures.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in FIGURES.items()])


def finish_mart(figures: DataFrame, customers: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-key figures joined to each distinct customer name of the key, means computed."""
    names = customers.select(F.col("customer_key").alias("__ck"), F.col("name").alias("customer_name"))
    named = figures.join(names, figures["customer_key"] == names["__ck"], "left")
    mart = named.select(
        *extra_keys,
        "customer_key",
        "customer_name",
        "min_order_value",
        "max_order_value",
        F.when(
            F.col("__value_n") > 0, F.col("__value_sum").cast("double") / F.col("__value_n")
        ).alias("avg_order_value"),
        F.when(
            F.col("__items_n") > 0, F.col("__items_sum").cast("double") / F.col("__items_n")
        ).alias("avg_num_items_per_order"),
    )
    return mart.dropDuplicates([*extra_keys, "customer_key", "customer_name"])


def customer_outreach_metrics(orders: DataFrame, lineitem: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer_key, customer_name): min, max and mean order value, mean items per order.

    ``orders`` is the order fact (or wide orders), ``lineitem`` the line-item fact
    and ``customers`` the customer dimension. Every order row counts, repeats and
    revisions included. An order with a null or unknown key forms a group with a
    null name; customers without orders are absent. ``avg_order_value`` is the
    exact decimal sum of non-null prices over their count, as a double;
    ``avg_num_items_per_order`` skips orders that have no lines at all.
    """
    priced = priced_orders(orders.select("order_key", "customer_key", "totalprice"), lineitem)
    return finish_mart(order_figures(priced, ["customer_key"]), customers)


def line_counts(lineitem: DataFrame) -> DataFrame:
    """Per order key, lines with a line number (``num_lineitems``) and all lines (``item_count``)."""
    return lineitem.groupBy("order_key").agg(
        F.count("linenumber").alias("num_lineitems"), F.count(F.lit(1)).alias("item_count")
    )


def left_inner_comparison(orders: DataFrame, lineitem: DataFrame, customers: DataFrame) -> DataFrame:
    """Both mart forms side by side, per (customer_key, customer_name) of the left-joined mart.

    Every inner-form row (a buyer's key and name with at least one order that has
    lines) is also a left-mart row, so one aggregation per customer key carries
    both: the left figures over every order row, the inner figures over order rows
    that have lines (conditional aggregates), and buyer names are joined once. The
    line items are scanned and shuffled once, and no outer join is needed.
    Columns: key, name, ``in_inner``, then ``left_``/``inner_`` min, max and means.
    """
    counts = line_counts(lineitem)
    counted = orders.select("order_key", "customer_key", "totalprice").join(counts, "order_key", "left")
    has_lines = F.col("item_count").isNotNull()
    price_in = F.when(has_lines, F.col("totalprice"))
    per_key = counted.groupBy("customer_key").agg(
        F.min("totalprice").alias("l_min"),
        F.max("totalprice").alias("l_max"),
        F.sum("totalprice").alias("l_sum"),
        F.count("totalprice").alias("l_n"),
        F.sum("num_lineitems").alias("l_items"),
        F.count("num_lineitems").alias("l_orders"),
        F.min(price_in).alias("i_min"),
        F.max(price_in).alias("i_max"),
        F.sum(price_in).alias("i_sum"),
        F.count(price_in).alias("i_n"),
        F.sum("item_count").alias("i_items"),
        F.count("item_count").alias("i_orders"),
    )
    names = customers.select(F.col("customer_key").alias("__ck"), F.col("name").alias("customer_name"))
    named = per_key.join(names, per_key["customer_key"] == names["__ck"], "left")
    in_inner = F.col("__ck").isNotNull() & (F.col("i_orders") > 0)
    out = named.select(
        "customer_key",
        "customer_name",
        in_inner.alias("in_inner"),
        F.col("l_min").alias("left_min_order_value"),
        F.col("l_max").alias("left_max_order_value"),
        F.when(F.col("l_n") > 0, F.col("l_sum").cast("double") / F.col("l_n")).alias("left_avg_order_value"),
        F.when(F.col("l_orders") > 0, F.col("l_items").cast("double") / F.col("l_orders")).alias(
            "left_avg_num_items_per_order"
        ),
        F.when(in_inner, F.col("i_min")).alias("inner_min_order_value"),
        F.when(in_inner, F.col("i_max")).alias("inner_max_order_value"),
        F.when(in_inner, F.try_divide(F.col("i_sum").cast("double"), F.col("i_n"))).alias("inner_avg_order_value"),
        F.when(in_inner, F.col("i_items").cast("double") / F.col("i_orders")).alias("inner_avg_num_items_per_order"),
    )
    return out.dropDuplicates(["customer_key", "customer_name"])


def preview(mart: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` mart rows by customer key, then name, nulls first: a top-n, not a sort."""
    return mart.orderBy(F.asc_nulls_first("customer_key"), F.asc_nulls_first("customer_name")).limit(n)


# The inner-join form of the mart, straight from the raw extracts. Orders are
# aggregated per customer key before they meet the buyers, and the figures of a
# key's buyer rows are then summed, which equals aggregating every (order, buyer)
# pair, repeated buyer rows included.
CUSTOMER_OUTREACH_SQL = """
WITH item_counts AS (
    SELECT l_orderkey, COUNT(*) AS item_count
    FROM {order_lines}
    GROUP BY l_orderkey
),
order_figures AS (
    SELECT o.o_custkey,
           MIN(o.o_totalprice) AS min_value,
           MAX(o.o_totalprice) AS max_value,
           SUM(o.o_totalprice) AS value_sum,
           COUNT(o.o_totalprice) AS value_n,
           SUM(i.item_count) AS items_sum,
           COUNT(*) AS orders_n
    FROM {purchase_orders} o
    JOIN item_counts i ON i.l_orderkey = o.o_orderkey
    GROUP BY o.o_custkey
)
SELECT c.c_custkey AS customer_key,
       c.c_name AS customer_name,
       MIN(f.min_value) AS min_order_value,
       MAX(f.max_value) AS max_order_value,
       try_divide(CAST(SUM(f.value_sum) AS DOUBLE), SUM(f.value_n)) AS avg_order_value,
       CAST(SUM(f.items_sum) AS DOUBLE) / SUM(f.orders_n) AS avg_num_items_per_order
FROM order_figures f
JOIN {buyers} c ON c.c_custkey = f.o_custkey
GROUP BY c.c_custkey, c.c_name
"""


def customer_outreach_sql(purchase_orders: DataFrame, order_lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """The six mart columns from the raw extracts via inner joins (Spark SQL)."""
    spark = purchase_orders.sparkSession
    return spark.sql(
        CUSTOMER_OUTREACH_SQL, purchase_orders=purchase_orders, order_lines=order_lines, buyers=buyers
    )
