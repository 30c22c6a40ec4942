"""Landing jobs: write the bronze, silver and gold tables and report what was written.

Every source's schema is checked before the first write, so a mismatch fails the
job with nothing written. Each table is written as a new version that replaces
the previous one as the table's current version (the older files stay until the
owner removes them); row counts are taken from the written files, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tiermart.model import bronze
from tiermart.plans.model import Model
from tiermart.sources.storage import new_run_folder
from tiermart.sources.tables import Sources
from tiermart.sources.versions import replace_table

BRONZE_SOURCES = [
    "region_ref",
    "nation_ref",
    "buyers",
    "providers",
    "products",
    "part_supply",
    "purchase_orders",
    "order_lines",
]

LANDED = StructType(
    [
        StructField("source_table", StringType(), False),
        StructField("bronze_columns", StringType(), False),
        StructField("rows_read", LongType(), False),
        StructField("rows_written", LongType(), False),
    ]
)

WRITTEN = StructType([StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)])


def _write(df: DataFrame, path: str) -> int:
    folder = replace_table(df, path)
    return df.sparkSession.read.parquet(folder).count()


def land_bronze(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write every source as a bronze table under ``target``; one report row per source."""
    src = Sources(spark, root)
    raw = {name: src[name] for name in BRONZE_SOURCES}
    rows = []
    for name in BRONZE_SOURCES:
        table = bronze.to_bronze(raw[name], name)
        read = raw[name].count()
        written = _write(table, f"{target}/bronze/{name}")
        rows.append((name, ",".join(table.columns), read, written))
    return spark.createDataFrame(rows, LANDED)


def bronze_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return land_bronze(spark, root, target or new_run_folder(spark, "lake"))


def land_silver(spark: SparkSession, root: str, target: str) -> DataFrame:
    m = Model(Sources(spark, root))
    rows = [
        (name, _write(df, f"{target}/silver/{name}"))
        for name, df in (("dim_customer", m.dim_customer), ("fct_orders", m.fct_orders), ("fct_lineitem", m.fct_lineitem))
    ]
    return spark.createDataFrame(rows, WRITTEN)


def silver_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return land_silver(spark, root, target or new_run_folder(spark, "lake"))


def land_gold(spark: SparkSession, root: str, target: str) -> DataFrame:
    m = Model(Sources(spark, root))
    rows = [
        (name, _write(df, f"{target}/gold/{name}"))
        for name, df in (("wide_orders", m.wide_orders), ("wide_lineitem", m.wide_lineitem))
    ]
    return spark.createDataFrame(rows, WRITTEN)


def gold_obt_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return land_gold(spark, root, target or new_run_folder(spark, "lake"))

