"""Take in order extracts that come as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.model import bronze
from tiermart.sources.schemas import SOURCE_SCHEMAS
from tiermart.sources.storage import cut_lineage
from tiermart.sources.text_files import RECORD, read_records
from tiermart.sources.versions import read_table, replace_table


def take_in_orders(spark: SparkSession, delivery: str, target: str) -> DataFrame:
    """Load the CSV files at ``delivery`` into two tables below ``target`` and return both together.

    ``orders`` holds the sound records as bronze order rows. ``rejected_orders`` holds the text of
    the others, for repair and another delivery. The result has one row per record:
    ``accepted``, the order columns and ``record``, of which rejected ones only have the last.
    """
    # The text is parsed once; both tables are written from the parsed records.
    records = cut_lineage(read_records(spark, delivery, SOURCE_SCHEMAS["purchase_orders"]))
    sound = records.where(F.col(RECORD).isNull()).drop(RECORD)
    replace_table(bronze.bronze_orders(sound), f"{target}/orders")
    replace_table(records.where(F.col(RECORD).isNotNull()).select(RECORD), f"{target}/rejected_orders")
    orders, rejected = read_table(spark, f"{target}/orders"), read_table(spark, f"{target}/rejected_orders")
    accepted = orders.select(F.lit(True).alias("accepted"), "*", F.lit(None).cast("string").alias(RECORD))
    return accepted.unionByName(rejected.withColumn("accepted", F.lit(False)), allowMissingColumns=True)
