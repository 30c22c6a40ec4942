"""Stream raw orders and line items into bronze tables, exactly once.

The file sink records each committed micro-batch in its own log and the
checkpoint records the source offsets, so a restarted query resumes after the
last committed batch: no row is lost or written twice. Late rows are ordinary
rows here; bronze keeps everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiermart.model import bronze
from tiermart.sources.storage import new_run_folder
from tiermart.streaming.sources import stream_table


def stream_to_bronze(
    spark: SparkSession,
    root: str,
    source: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the stream of ``source`` into the bronze table at ``target``; returns the query.

    By default the query processes what is there and stops (``availableNow``);
    with ``processing_time`` (for example ``"1 minute"``) it keeps running.
    """
    rows = bronze.to_bronze(stream_table(spark, root, source, files_per_trigger), source)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _run(spark: SparkSession, root: str, source: str, folder: str | None) -> DataFrame:
    base = folder or new_run_folder(spark, f"bronze-stream-{source}")
    query = stream_to_bronze(spark, root, source, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def bronze_orders_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every order row streamed once into bronze; the bronze table read back."""
    return _run(spark, root, "purchase_orders", folder)


def bronze_lineitem_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every line-item row streamed once into bronze; the bronze table read back."""
    return _run(spark, root, "order_lines", folder)
