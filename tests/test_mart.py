"""The outreach mart on edge-case fixtures and against a literal grouping."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tiermart.model import gold
from tiermart.plans.model import model
from tiermart.plans.profiling import differing_customers, mart_differences


def _fixture(spark):
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "customer_key long, name string")
    orders = spark.createDataFrame(
        [(1, 1, Decimal("100.00")), (2, 1, Decimal("300.50")), (3, 2, Decimal("50.00")),
         (4, 9, Decimal("70.00")), (5, None, Decimal("20.00"))],
        "order_key long, customer_key long, totalprice decimal(15,2)",
    )
    lines = spark.createDataFrame(
        [(1, 1), (1, 2), (1, None), (4, 1), (5, 1), (77, 1)], "order_key long, linenumber int"
    )
    return customers, orders, lines


def test_inner_form_keeps_only_fully_matched_orders(spark):
    customers, orders, lines = _fixture(spark)
    buyers = customers.select(F.col("customer_key").alias("c_custkey"), F.col("name").alias("c_name"))
    po = orders.select(
        F.col("order_key").alias("o_orderkey"), F.col("customer_key").alias("o_custkey"),
        F.col("totalprice").alias("o_totalprice"),
    )
    ol = lines.select(F.col("order_key").alias("l_orderkey"), F.col("linenumber").alias("l_linenumber"))
    out = gold.customer_outreach_sql(po, ol, buyers)
    assert [tuple(r) for r in out.collect()] == [(1, "A", Decimal("100.00"), Decimal("100.00"), 100.0, 3.0)]


def test_repeated_buyer_rows_change_nothing_and_two_names_split(spark):
    customers = spark.createDataFrame(
        [(1, "A"), (1, "A"), (2, "B"), (2, "b ")], "customer_key long, name string"
    )
    orders = spark.createDataFrame(
        [(1, 1, Decimal("10.00")), (2, 1, Decimal("20.00")), (3, 2, Decimal("5.00"))],
        "order_key long, customer_key long, totalprice decimal(15,2)",
    )
    lines = spark.createDataFrame([(1, 1), (3, 1), (3, 2)], "order_key long, linenumber int")
    mart = gold.customer_outreach_metrics(orders, lines, customers)
    assert_same_rows(
        [tuple(r) for r in mart.collect()],
        [
            (1, "A", Decimal("10.00"), Decimal("20.00"), 15.0, 1.0),
            (2, "B", Decimal("5.00"), Decimal("5.00"), 5.0, 2.0),
            (2, "b ", Decimal("5.00"), Decimal("5.00"), 5.0, 2.0),
        ],
    )


def _literal_mart(orders_with_counts):
    """The mart as defined: group the joined order rows by key and name."""
    return orders_with_counts.groupBy("customer_key", F.col("name").alias("customer_name")).agg(
        F.min("totalprice").alias("min_order_value"),
        F.max("totalprice").alias("max_order_value"),
        (F.sum("totalprice").cast("double") / F.count("totalprice")).alias("avg_order_value"),
        (F.sum("num_lineitems").cast("double") / F.count("num_lineitems")).alias("avg_num_items_per_order"),
    )


def test_fast_mart_equals_grouping_the_one_big_table(spark, odd, sf001):
    for root in (odd, sf001):
        m = model(spark, root)
        fast = m.customer_outreach_metrics.collect()
        literal = _literal_mart(m.orders_with_item_counts).collect()
        assert_same_rows([tuple(r) for r in fast], [tuple(r) for r in literal])


def test_single_pass_diff_equals_the_outer_join_comparison(spark, odd, sf001):
    for root in (odd, sf001):
        m = model(spark, root)
        src = m.sources
        inner = gold.customer_outreach_sql(src["purchase_orders"], src["order_lines"], src["buyers"])
        general = mart_differences(m.customer_outreach_metrics, inner)
        single = differing_customers(gold.left_inner_comparison(m.fct_orders, m.wide_lineitem, m.bronze_customer))
        assert single.columns == general.columns
        assert_same_rows([tuple(r) for r in single.collect()], [tuple(r) for r in general.collect()])
