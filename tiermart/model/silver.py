"""Silver layer: the customer dimension and the order and line-item facts.

The facts are the bronze tables as they are, one row per extract row: revisions,
repeats and orphans stay, because the gold layer's figures are defined over every
stored row. The dimension enriches customers with their nation and region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiermart.operators.joins import left_join_suffix


def _described(places: DataFrame, place: str) -> DataFrame:
    """``places`` with its name and comment called after the kind of place, also where they have it as a suffix."""
    return places.withColumnsRenamed({old: f"{place}_{column}" for column in ("name", "comment") for old in (column, f"{column}_{place}")})


def dim_customer(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customers left-joined to nation on ``nationkey``, then to region on ``regionkey``.

    One row per customer row: nation and region have one row per key, so the
    joins add and drop nothing, and a customer with a null or unknown nation keeps
    its row with nulls. Spark broadcasts the two reference tables when their size
    statistics are small (they have one row per nation and region), so the
    customer side is not shuffled for these joins.
    """
    with_nation = left_join_suffix(customer, _described(nation, "nation"), "nationkey", "_nation")
    return left_join_suffix(with_nation, _described(region, "region"), "regionkey", "_region")


def fct_orders(orders: DataFrame) -> DataFrame:
    """The order fact: bronze orders unchanged, one row per extract row."""
    return orders


def fct_lineitem(lineitem: DataFrame) -> DataFrame:
    """The line-item fact: bronze line items unchanged."""
    return lineitem
