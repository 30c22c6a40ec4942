"""Bronze layer: each raw extract with standard column names, rows and values untouched.

The source prefix (``c_``, ``o_``, ...) is stripped and the two keys the model
joins on get their model names (``custkey`` -> ``customer_key``, ``orderkey`` ->
``order_key``). Nothing is filtered, trimmed, deduplicated or cast: bronze keeps
the extract's repeats and dirt so that later layers and checks can see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiermart.operators.columns import standardise_names

# Source table -> (column prefix, renames applied after stripping it).
BRONZE_NAMING: dict[str, tuple[str, dict[str, str]]] = {
    "region_ref": ("r_", {}),
    "nation_ref": ("n_", {}),
    "buyers": ("c_", {"custkey": "customer_key"}),
    "providers": ("s_", {}),
    "products": ("p_", {}),
    "part_supply": ("ps_", {}),
    "purchase_orders": ("o_", {"orderkey": "order_key", "custkey": "customer_key"}),
    "order_lines": ("l_", {"orderkey": "order_key"}),
}


def to_bronze(raw: DataFrame, source: str) -> DataFrame:
    prefix, renames = BRONZE_NAMING[source]
    return standardise_names(raw, prefix, renames)


def bronze_customer(buyers: DataFrame) -> DataFrame:
    return to_bronze(buyers, "buyers")


def bronze_orders(purchase_orders: DataFrame) -> DataFrame:
    return to_bronze(purchase_orders, "purchase_orders")


def bronze_lineitem(order_lines: DataFrame) -> DataFrame:
    return to_bronze(order_lines, "order_lines")


def bronze_nation(nation_ref: DataFrame) -> DataFrame:
    return to_bronze(nation_ref, "nation_ref")


def bronze_region(region_ref: DataFrame) -> DataFrame:
    return to_bronze(region_ref, "region_ref")


def bronze_supplier(providers: DataFrame) -> DataFrame:
    return to_bronze(providers, "providers")


def bronze_part(products: DataFrame) -> DataFrame:
    return to_bronze(products, "products")


def bronze_partsupp(part_supply: DataFrame) -> DataFrame:
    return to_bronze(part_supply, "part_supply")
