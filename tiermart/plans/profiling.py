"""Profiles of the sources and the model: grain, relationships, nulls, orphans, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.model import gold
from tiermart.operators.profile import approx_grain, profile_grain, relationship_profile
from tiermart.plans.model import model
from tiermart.sources.schemas import SOURCE_SCHEMAS
from tiermart.sources.tables import Sources

# The key each source table is expected to have, in report order.
EXPECTED_KEYS: list[tuple[str, list[str]]] = [
    ("region_ref", ["r_regionkey"]),
    ("nation_ref", ["n_nationkey"]),
    ("buyers", ["c_custkey"]),
    ("providers", ["s_suppkey"]),
    ("products", ["p_partkey"]),
    ("part_supply", ["ps_partkey", "ps_suppkey"]),
    ("purchase_orders", ["o_orderkey"]),
    ("order_lines", ["l_orderkey", "l_linenumber"]),
    ("run_metadata", ["run_id"]),
]

# Every join the model makes: (left table, left key, right table, right key).
MODEL_JOINS: list[tuple[str, str, str, str]] = [
    ("buyers", "c_nationkey", "nation_ref", "n_nationkey"),
    ("nation_ref", "n_regionkey", "region_ref", "r_regionkey"),
    ("purchase_orders", "o_custkey", "buyers", "c_custkey"),
    ("order_lines", "l_orderkey", "purchase_orders", "o_orderkey"),
    ("order_lines", "l_partkey", "products", "p_partkey"),
    ("order_lines", "l_suppkey", "providers", "s_suppkey"),
    ("part_supply", "ps_partkey", "products", "p_partkey"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def line_key_grain(spark: SparkSession, root: str) -> DataFrame:
    """Whether (l_orderkey, l_linenumber) identifies one line item."""
    return profile_grain(Sources(spark, root)["order_lines"], ["l_orderkey", "l_linenumber"])


def orders_to_buyers(spark: SparkSession, root: str) -> DataFrame:
    """How order rows relate to buyer rows on the customer key."""
    src = Sources(spark, root)
    return relationship_profile(src["purchase_orders"], src["buyers"], "o_custkey", "c_custkey").drop(
        "null_left_rows"
    )


def grain_report_all(spark: SparkSession, root: str) -> DataFrame:
    """Grain profile of every source on its expected key, and of the customer dimension."""
    m = model(spark, root)
    frames = []
    targets = [(name, m.sources[name], keys) for name, keys in EXPECTED_KEYS]
    targets.append(("dim_customer", m.dim_customer, ["customer_key"]))
    for name, df, keys in targets:
        frames.append(
            profile_grain(df, keys).select(
                F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*"
            )
        )
    return _union(frames)


def approx_grain_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact row counts and approximate distinct keys of every source, each in one pass."""
    src = Sources(spark, root)
    frames = [
        approx_grain(src[name], keys).select(F.lit(name).alias("table_name"), "*") for name, keys in EXPECTED_KEYS
    ]
    return _union(frames)


def relationship_report_model(spark: SparkSession, root: str) -> DataFrame:
    """Cardinality and match profile of every join the model makes."""
    src = Sources(spark, root)
    frames = []
    for lt, lk, rt, rk in MODEL_JOINS:
        prof = relationship_profile(src[lt], src[rt], lk, rk)
        frames.append(prof.select(F.lit(f"{lt}_to_{rt}").alias("join_name"), "*"))
    return _union(frames)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and per-column null counts of one table, in one pass, as long rows."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    stack = agg.select(
        F.col("__rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
        ).alias("e"),
    )
    return stack.select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("__rows").cast("long").alias("row_count"),
        F.col("e.null_count").cast("long").alias("null_count"),
    )


def null_report_all(spark: SparkSession, root: str) -> DataFrame:
    """Null counts for every column of every source table."""
    src = Sources(spark, root)
    return _union([null_counts(src[name], name) for name in SOURCE_SCHEMAS])


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias(name))


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, as stored, behind each referential gap that changes the mart.

    Each side is reduced to row counts per key (partial aggregation, so a hot or
    null key is collapsed before the shuffle); two full outer joins of those
    counts then give all six figures, instead of shuffling every row of the
    largest table through an anti join.
    """
    src = Sources(spark, root)
    orders, lines, buyers, nations = src["purchase_orders"], src["order_lines"], src["buyers"], src["nation_ref"]
    by_order = _key_counts(orders, "o_orderkey", "o").join(_key_counts(lines, "l_orderkey", "l"), "k", "full_outer")
    by_customer = _key_counts(orders, "o_custkey", "o").join(
        _key_counts(buyers, "c_custkey", "c"), "k", "full_outer"
    )
    known = F.col("k").isNotNull()
    order_gaps = by_order.agg(
        F.sum(F.when(known & F.col("l").isNull(), F.col("o"))).alias("orders_without_lines"),
        F.sum(F.when(known & F.col("o").isNull(), F.col("l"))).alias("lines_without_order"),
        F.sum(F.when(~known, F.col("l"))).alias("lines_null_order"),
        F.sum(F.when(~known, F.col("o"))).alias("orders_null_key"),
    )
    customer_gaps = by_customer.agg(
        F.sum(F.when(~known, F.col("o"))).alias("orders_null_customer"),
        F.sum(F.when(known & F.col("c").isNull(), F.col("o"))).alias("orders_unknown_customer"),
        F.sum(F.when(known & F.col("o").isNull(), F.col("c"))).alias("customers_without_orders_known"),
        F.sum(F.when(~known, F.col("c"))).alias("customers_null_key"),
    )
    nation_keys = nations.select(F.col("n_nationkey").alias("k")).filter(F.col("k").isNotNull()).distinct()
    no_nation = buyers.join(nation_keys, buyers["c_nationkey"] == nation_keys["k"], "left_anti").agg(
        F.count(F.lit(1)).alias("n")
    )

    def row(issue: str, value: DataFrame) -> DataFrame:
        count = F.coalesce(F.col(value.columns[0]), F.lit(0)).cast("long")
        return value.select(F.lit(issue).alias("issue"), count.alias("row_count"))

    return _union(
        [
            row("orders_null_customer", customer_gaps.select("orders_null_customer")),
            row("orders_unknown_customer", customer_gaps.select("orders_unknown_customer")),
            # A null order key matches no line, and a null line key no order.
            row("orders_without_lines", order_gaps.select(
                (F.coalesce(F.col("orders_without_lines"), F.lit(0)) + F.coalesce(F.col("orders_null_key"), F.lit(0))).alias("v")
            )),
            row("lines_without_order", order_gaps.select(
                (F.coalesce(F.col("lines_without_order"), F.lit(0)) + F.coalesce(F.col("lines_null_order"), F.lit(0))).alias("v")
            )),
            row("customers_without_orders", customer_gaps.select(
                (F.coalesce(F.col("customers_without_orders_known"), F.lit(0)) + F.coalesce(F.col("customers_null_key"), F.lit(0))).alias("v")
            )),
            row("customers_without_nation", no_nation),
        ]
    )


def late_arrivals(orders: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per order year: rows, rows ingested more than ``late_hours`` after the order date, worst delay.

    The delay is measured from midnight UTC of the order date, in epoch
    arithmetic, so it does not depend on the session time zone.
    """
    micros = F.unix_micros(F.col("o_ingested_at")) - F.unix_date(F.col("o_orderdate")).cast("long") * F.lit(86_400_000_000)
    delay = micros / F.lit(3_600_000_000.0)
    dated = orders.filter(F.col("o_orderdate").isNotNull() & F.col("o_ingested_at").isNotNull()).select(
        F.year("o_orderdate").alias("order_year"), delay.alias("d")
    )
    return dated.groupBy("order_year").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("d") > F.lit(float(late_hours))).cast("long").alias("late_rows"),
        F.max("d").alias("max_delay_hours"),
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(Sources(spark, root)["purchase_orders"])


def _close(a: str, b: str):
    x, y = F.col(a), F.col(b)
    both_null = x.isNull() & y.isNull()
    near = F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y))
    return both_null | F.coalesce(near, F.lit(False))


def mart_differences(left_mart: DataFrame, inner_mart: DataFrame) -> DataFrame:
    """Mart rows present on one side only, or whose figures differ (doubles to 1e-9 relative)."""
    cols = ["min_order_value", "max_order_value", "avg_order_value", "avg_num_items_per_order"]
    lm = left_mart.select(
        F.col("customer_key").alias("lk"), F.col("customer_name").alias("ln"), *[F.col(c).alias("l_" + c) for c in cols]
    ).withColumn("__l", F.lit(True))
    im = inner_mart.select(
        F.col("customer_key").alias("ik"), F.col("customer_name").alias("iname"), *[F.col(c).alias("i_" + c) for c in cols]
    ).withColumn("__i", F.lit(True))
    both = lm.join(im, lm["lk"].eqNullSafe(im["ik"]) & lm["ln"].eqNullSafe(im["iname"]), "full_outer")
    in_left = F.coalesce(F.col("__l"), F.lit(False))
    in_inner = F.coalesce(F.col("__i"), F.lit(False))
    same = in_left & in_inner
    for c in cols:
        same = same & _close("l_" + c, "i_" + c)
    diff = both.filter(~same)
    return diff.select(
        F.when(in_left, F.col("lk")).otherwise(F.col("ik")).alias("customer_key"),
        F.when(in_left, F.col("ln")).otherwise(F.col("iname")).alias("customer_name"),
        in_left.alias("in_left"),
        in_inner.alias("in_inner"),
        F.col("l_avg_order_value").alias("left_avg_order_value"),
        F.col("i_avg_order_value").alias("inner_avg_order_value"),
        F.col("l_avg_num_items_per_order").alias("left_avg_num_items_per_order"),
        F.col("i_avg_num_items_per_order").alias("inner_avg_num_items_per_order"),
    )


def differing_customers(comparison: DataFrame) -> DataFrame:
    """Rows of ``gold.left_inner_comparison`` missing from the inner form or with differing figures."""
    same = F.col("in_inner")
    for c in ("min_order_value", "max_order_value"):
        same = same & F.col("left_" + c).eqNullSafe(F.col("inner_" + c))
    for c in ("avg_order_value", "avg_num_items_per_order"):
        same = same & _close("left_" + c, "inner_" + c)
    return comparison.filter(~same).select(
        "customer_key",
        "customer_name",
        F.lit(True).alias("in_left"),
        "in_inner",
        "left_avg_order_value",
        "inner_avg_order_value",
        "left_avg_num_items_per_order",
        "inner_avg_num_items_per_order",
    )


def mart_left_inner_diff(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose figures differ between the left-joined mart and the inner-join form."""
    m = model(spark, root)
    return differing_customers(gold.left_inner_comparison(m.fct_orders, m.wide_lineitem, m.bronze_customer))
