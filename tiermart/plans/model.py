"""The layered model over one folder of raw extracts, and the queries that expose it.

``Model`` wires bronze, silver and gold lazily: nothing runs until a caller acts
on a DataFrame, so Catalyst sees each query as one plan and prunes every scan to
the columns that query needs. Each ``(spark, root)`` function below is one query
over the extracts under ``root``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tiermart.model import bronze, gold, silver
from tiermart.operators.columns import rename_columns, strip_column_prefix
from tiermart.operators.duplicates import duplicate_rows as _duplicate_rows
from tiermart.operators.joins import left_join_suffix as _left_join_suffix
from tiermart.sources.tables import Sources, scan_table as _scan_table


class Model:
    """Bronze, silver and gold DataFrames over one set of sources."""

    def __init__(self, sources: Sources, orders: DataFrame | None = None):
        self.sources = sources
        self._orders = orders

    # bronze
    @cached_property
    def bronze_customer(self) -> DataFrame:
        return bronze.bronze_customer(self.sources["buyers"])

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return self._orders if self._orders is not None else bronze.bronze_orders(self.sources["purchase_orders"])

    @cached_property
    def bronze_lineitem(self) -> DataFrame:
        return bronze.bronze_lineitem(self.sources["order_lines"])

    @cached_property
    def bronze_nation(self) -> DataFrame:
        return bronze.bronze_nation(self.sources["nation_ref"])

    @cached_property
    def bronze_region(self) -> DataFrame:
        return bronze.bronze_region(self.sources["region_ref"])

    @cached_property
    def bronze_supplier(self) -> DataFrame:
        return bronze.bronze_supplier(self.sources["providers"])

    @cached_property
    def bronze_part(self) -> DataFrame:
        return bronze.bronze_part(self.sources["products"])

    @cached_property
    def bronze_partsupp(self) -> DataFrame:
        return bronze.bronze_partsupp(self.sources["part_supply"])

    # silver
    @cached_property
    def dim_customer(self) -> DataFrame:
        return silver.dim_customer(self.bronze_customer, self.bronze_nation, self.bronze_region)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return silver.fct_orders(self.bronze_orders)

    @cached_property
    def fct_lineitem(self) -> DataFrame:
        return silver.fct_lineitem(self.bronze_lineitem)

    # gold
    @cached_property
    def wide_orders(self) -> DataFrame:
        return gold.wide_orders(self.fct_orders, self.dim_customer)

    @cached_property
    def wide_lineitem(self) -> DataFrame:
        return gold.wide_lineitem(self.fct_lineitem)

    @cached_property
    def order_lineitem_metrics(self) -> DataFrame:
        return gold.order_lineitem_metrics(self.wide_lineitem)

    @cached_property
    def orders_with_item_counts(self) -> DataFrame:
        return gold.orders_with_item_counts(self.fct_orders, self.dim_customer, self.order_lineitem_metrics)

    @cached_property
    def customer_outreach_metrics(self) -> DataFrame:
        # The mart needs only each customer key's distinct names. The dimension's
        # nation and region lookups keep every customer row and add no
        # (key, name) pair, so the names are read from the customers directly.
        return gold.customer_outreach_metrics(self.fct_orders, self.wide_lineitem, self.bronze_customer)

    @cached_property
    def wide_lineitem_enriched(self) -> DataFrame:
        return gold.wide_lineitem_enriched(
            self.fct_lineitem, self.bronze_part, self.bronze_supplier, self.bronze_partsupp
        )


def model(spark: SparkSession, root: str) -> Model:
    return Model(Sources(spark, root))


def scan_table(spark: SparkSession, root: str, name: str = "purchase_orders") -> DataFrame:
    """A named source table, every row and column, after its schema is checked."""
    return _scan_table(spark, root, name)


def strip_nation_prefix(spark: SparkSession, root: str) -> DataFrame:
    """``nation_ref`` with the ``n_`` prefix stripped from its column names."""
    return strip_column_prefix(_scan_table(spark, root, "nation_ref"), "n_")


def rename_order_keys(spark: SparkSession, root: str) -> DataFrame:
    """``purchase_orders`` with its two key columns renamed strictly."""
    orders = _scan_table(spark, root, "purchase_orders")
    return rename_columns(orders, {"o_orderkey": "order_key", "o_custkey": "customer_key"}, strict=True)


def bronze_customer(spark: SparkSession, root: str) -> DataFrame:
    """Bronze customers: buyers with the ``c_`` prefix removed and ``custkey`` as ``customer_key``."""
    return model(spark, root).bronze_customer


def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    """Bronze orders: purchase orders with standard names, ``order_key`` and ``customer_key``."""
    return model(spark, root).bronze_orders


def bronze_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """Bronze line items: order lines with standard names and ``order_key``."""
    return model(spark, root).bronze_lineitem


def bronze_nation(spark: SparkSession, root: str) -> DataFrame:
    """Bronze nations: the nation reference table with standard names."""
    return model(spark, root).bronze_nation


def bronze_region(spark: SparkSession, root: str) -> DataFrame:
    """Bronze regions: the region reference table with standard names."""
    return model(spark, root).bronze_region


def bronze_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Bronze suppliers: providers with standard names."""
    return model(spark, root).bronze_supplier


def bronze_part(spark: SparkSession, root: str) -> DataFrame:
    """Bronze products: the product catalogue with standard names."""
    return model(spark, root).bronze_part


def bronze_partsupp(spark: SparkSession, root: str) -> DataFrame:
    """Bronze product-supplier rows with standard names."""
    return model(spark, root).bronze_partsupp


def customer_nation_join(spark: SparkSession, root: str) -> DataFrame:
    """Bronze customers left-joined to bronze nations on ``nationkey``, suffix ``_nation``."""
    m = model(spark, root)
    return _left_join_suffix(m.bronze_customer, m.bronze_nation, "nationkey", "_nation")


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension: customers with nation and region names and comments."""
    return model(spark, root).dim_customer


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact: every order row as delivered."""
    return model(spark, root).fct_orders


def fct_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """The line-item fact: every line row as delivered."""
    return model(spark, root).fct_lineitem


def wide_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its customer's dimension columns."""
    return model(spark, root).wide_orders


def wide_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """The line-item one-big-table (the fact as it is)."""
    return model(spark, root).wide_lineitem


def wide_lineitem_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Line items with product, supplier and product-supplier attributes."""
    return model(spark, root).wide_lineitem_enriched


def order_lineitem_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per order key, the lines that carry a line number."""
    return model(spark, root).order_lineitem_metrics


def orders_with_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Wide orders with each order's line count (null when it has no lines)."""
    return model(spark, root).orders_with_item_counts


def customer_outreach_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The flagship per-customer outreach mart."""
    return model(spark, root).customer_outreach_metrics


def customer_outreach_sql(spark: SparkSession, root: str) -> DataFrame:
    """The mart's inner-join form, in Spark SQL over the raw extracts."""
    src = Sources(spark, root)
    return gold.customer_outreach_sql(src["purchase_orders"], src["order_lines"], src["buyers"])


def mart_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` mart rows by customer key, then name."""
    return gold.preview(model(spark, root).customer_outreach_metrics, n)


def repeated_line_keys(spark: SparkSession, root: str) -> DataFrame:
    """Line items whose (order_key, linenumber) is shared with another line, all copies kept."""
    return _duplicate_rows(model(spark, root).fct_lineitem, ["order_key", "linenumber"])
