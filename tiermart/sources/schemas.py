"""Declared schemas of the raw order-management extracts and of the run history.

Every source is read against these declarations: a stored table whose columns or
types differ is rejected before any work starts, instead of being cast silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REGION_REF = _schema(
    ("r_regionkey", IntegerType()),
    ("r_name", StringType()),
    ("r_comment", StringType()),
)

NATION_REF = _schema(
    ("n_nationkey", IntegerType()),
    ("n_name", StringType()),
    ("n_regionkey", IntegerType()),
    ("n_comment", StringType()),
)

BUYERS = _schema(
    ("c_custkey", LongType()),
    ("c_name", StringType()),
    ("c_address", StringType()),
    ("c_nationkey", IntegerType()),
    ("c_phone", StringType()),
    ("c_acctbal", MONEY),
    ("c_mktsegment", StringType()),
    ("c_comment", StringType()),
)

PROVIDERS = _schema(
    ("s_suppkey", LongType()),
    ("s_name", StringType()),
    ("s_address", StringType()),
    ("s_nationkey", IntegerType()),
    ("s_phone", StringType()),
    ("s_acctbal", MONEY),
    ("s_comment", StringType()),
)

PRODUCTS = _schema(
    ("p_partkey", LongType()),
    ("p_name", StringType()),
    ("p_mfgr", StringType()),
    ("p_brand", StringType()),
    ("p_type", StringType()),
    ("p_size", IntegerType()),
    ("p_container", StringType()),
    ("p_retailprice", MONEY),
    ("p_comment", StringType()),
)

PART_SUPPLY = _schema(
    ("ps_partkey", LongType()),
    ("ps_suppkey", LongType()),
    ("ps_availqty", IntegerType()),
    ("ps_supplycost", MONEY),
    ("ps_comment", StringType()),
)

PURCHASE_ORDERS = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", MONEY),
    ("o_orderdate", DateType()),
    ("o_orderpriority", StringType()),
    ("o_clerk", StringType()),
    ("o_shippriority", IntegerType()),
    ("o_comment", StringType()),
    ("o_ingested_at", TimestampType()),
)

ORDER_LINES = _schema(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", MONEY),
    ("l_extendedprice", MONEY),
    ("l_discount", MONEY),
    ("l_tax", MONEY),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", DateType()),
    ("l_commitdate", DateType()),
    ("l_receiptdate", DateType()),
    ("l_shipinstruct", StringType()),
    ("l_shipmode", StringType()),
    ("l_comment", StringType()),
    ("l_ingested_at", TimestampType()),
)

# One row per pipeline run: the run's minute as text and its metric set as JSON text.
RUN_HISTORY = _schema(
    ("run_id", StringType()),
    ("metadata", StringType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "region_ref": REGION_REF,
    "nation_ref": NATION_REF,
    "buyers": BUYERS,
    "providers": PROVIDERS,
    "products": PRODUCTS,
    "part_supply": PART_SUPPLY,
    "purchase_orders": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "run_metadata": RUN_HISTORY,
}
