"""Keep the outreach mart current while orders and line items arrive as streams.

Both extracts are read as append-only streams and unioned into one event
stream, so one query and one checkpoint cover both. Each micro-batch ``b``:

1. reduces its events to mergeable per-order partials (order rows and price
   min/max/sum/count per (order, customer); line rows and numbered lines per
   order) and writes them as the delta ``deltas/<b>``: work in proportion to
   the batch;
2. reads the earlier state of just the order keys it touches (the latest
   snapshot plus later deltas, filtered to those keys) and works out how their
   contribution to each customer changes: a line that arrives before its order,
   or long after it, is counted once the order is there;
3. applies that change to the per-customer figures of the previous batch,
   writes them as ``customers/<b>`` and the mart as ``mart/<b>``: work in
   proportion to the number of customers.

Every few batches the deltas are folded into a snapshot, which bounds what step
2 reads. Each output is committed once by an exclusive record and each batch
reads only what earlier batches committed, so a batch replayed after a restart
reuses or recomputes the same result, and the checkpoint makes every batch run
to the end at least once: nothing is lost or double-counted. Readers take the
mart of the greatest committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.model import bronze, gold
from tiermart.sources.storage import list_folder_names, new_run_folder
from tiermart.sources.tables import Sources
from tiermart.streaming.batches import BatchFolder
from tiermart.streaming.retention import FOLDERS, superseded_folders
from tiermart.streaming.sources import stream_table

COMPACT_EVERY = 16
PRICE = "decimal(15,2)"
TOTAL = "decimal(38,2)"

_PARTIALS = {
    "order_rows": F.sum,
    "value_min": F.min,
    "value_max": F.max,
    "value_sum": F.sum,
    "value_n": F.sum,
    "line_rows": F.sum,
    "numbered_lines": F.sum,
}


def order_events(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.lit("o").alias("kind"),
        "order_key",
        "customer_key",
        F.lit(1).alias("order_rows"),
        F.col("totalprice").alias("value_min"),
        F.col("totalprice").alias("value_max"),
        F.col("totalprice").alias("value_sum"),
        F.when(F.col("totalprice").isNotNull(), 1).otherwise(0).alias("value_n"),
        F.lit(0).alias("line_rows"),
        F.lit(0).alias("numbered_lines"),
    )


def line_events(lines: DataFrame) -> DataFrame:
    price = F.lit(None).cast("decimal(15,2)")
    return lines.select(
        F.lit("l").alias("kind"),
        "order_key",
        F.lit(None).cast("long").alias("customer_key"),
        F.lit(0).alias("order_rows"),
        price.alias("value_min"),
        price.alias("value_max"),
        price.alias("value_sum"),
        F.lit(0).alias("value_n"),
        F.lit(1).alias("line_rows"),
        F.when(F.col("linenumber").isNotNull(), 1).otherwise(0).alias("numbered_lines"),
    )


def merge_partials(events: DataFrame) -> DataFrame:
    """Per (kind, order_key, customer_key): merged partials (a partial aggregation)."""
    merged = events.groupBy("kind", "order_key", "customer_key").agg(
        *[fn(c).alias(c) for c, fn in _PARTIALS.items()]
    )
    return merged.select(
        "kind",
        "order_key",
        "customer_key",
        F.col("order_rows").cast("long").alias("order_rows"),
        F.col("value_min").cast(PRICE).alias("value_min"),
        F.col("value_max").cast(PRICE).alias("value_max"),
        F.col("value_sum").cast(TOTAL).alias("value_sum"),
        F.col("value_n").cast("long").alias("value_n"),
        F.col("line_rows").cast("long").alias("line_rows"),
        F.col("numbered_lines").cast("long").alias("numbered_lines"),
    )


def item_contributions(state: DataFrame) -> DataFrame:
    """Per customer: line counts and counted order rows of the orders in ``state`` that have lines."""
    orders = state.filter(F.col("kind") == "o")
    lines = state.filter(F.col("kind") == "l").select(
        F.col("order_key").alias("__lk"), F.col("line_rows").alias("__lr"), F.col("numbered_lines").alias("__nl")
    )
    joined = orders.join(lines, orders["order_key"] == lines["__lk"], "inner").filter(F.col("__lr") > 0)
    return joined.groupBy("customer_key").agg(
        F.sum(F.col("order_rows") * F.col("__nl")).alias("items_sum"),
        F.sum("order_rows").alias("items_n"),
    )


def _figures(df: DataFrame) -> DataFrame:
    return df.select(
        "customer_key",
        F.col("min_order_value").cast(PRICE).alias("min_order_value"),
        F.col("max_order_value").cast(PRICE).alias("max_order_value"),
        F.coalesce(F.col("value_sum").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("value_sum"),
        F.coalesce(F.col("value_n").cast("long"), F.lit(0).cast("long")).alias("value_n"),
        F.coalesce(F.col("items_sum").cast("long"), F.lit(0).cast("long")).alias("items_sum"),
        F.coalesce(F.col("items_n").cast("long"), F.lit(0).cast("long")).alias("items_n"),
    )


def merge_figures(figures: DataFrame) -> DataFrame:
    """Combine per-customer figures and figure changes (min of mins, sums of sums)."""
    return _figures(
        figures.groupBy("customer_key").agg(
            F.min("min_order_value").alias("min_order_value"),
            F.max("max_order_value").alias("max_order_value"),
            F.sum("value_sum").alias("value_sum"),
            F.sum("value_n").alias("value_n"),
            F.sum("items_sum").alias("items_sum"),
            F.sum("items_n").alias("items_n"),
        )
    )


def mart_from_figures(figures: DataFrame, customers: DataFrame) -> DataFrame:
    """The mart rows of per-customer figures: equal to the batch mart over the same rows."""
    named = figures.select(
        "customer_key",
        "min_order_value",
        "max_order_value",
        F.col("value_sum").alias("__value_sum"),
        F.col("value_n").alias("__value_n"),
        F.col("items_sum").alias("__items_sum"),
        F.col("items_n").alias("__items_n"),
    )
    return gold.finish_mart(named, customers)


class MartStream(BatchFolder):
    """Folders and the micro-batch function of one running mart stream.

    Every output of batch ``b`` (its delta, its customer figures, its mart and
    sometimes a snapshot) is written to a fresh folder and committed by a record
    ``<kind>/<b>.json`` created exclusively. A replayed batch finds the records
    of what it already committed and reuses them, so nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame, compact_every: int = COMPACT_EVERY):
        super().__init__(spark, folder)
        self.customers = customers
        self.compact_every = compact_every

    def state_before(self, batch_id: int) -> DataFrame | None:
        """Merged per-order state of the batches before ``batch_id`` (snapshot plus later deltas)."""
        snaps = self._committed("snapshots", batch_id)
        base = snaps[-1] if snaps else -1
        paths = [self._path("snapshots", base)] if snaps else []
        paths += [self._path("deltas", b) for b in self._committed("deltas", batch_id) if b > base]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = spark.read.parquet(self._write_once("deltas", batch_id, merge_partials(batch)))
        prior = self.state_before(batch_id)
        keys = delta.select(F.col("order_key").alias("__k")).distinct()
        touched = delta if prior is None else prior.join(keys, prior["order_key"].eqNullSafe(keys["__k"]), "left_semi")
        old = None if prior is None else merge_partials(touched)
        new = merge_partials(delta if old is None else old.unionByName(delta))
        values = delta.filter(F.col("kind") == "o").groupBy("customer_key").agg(
            F.min("value_min").alias("min_order_value"),
            F.max("value_max").alias("max_order_value"),
            F.sum("value_sum").alias("value_sum"),
            F.sum("value_n").alias("value_n"),
        )
        no_values = [
            F.lit(None).alias("min_order_value"),
            F.lit(None).alias("max_order_value"),
            F.lit(None).alias("value_sum"),
            F.lit(None).alias("value_n"),
        ]
        change = [
            _figures(values.select("*", F.lit(None).alias("items_sum"), F.lit(None).alias("items_n"))),
            _figures(item_contributions(new).select("customer_key", *no_values, "items_sum", "items_n")),
        ]
        if old is not None:
            removed = item_contributions(old).select(
                "customer_key", *no_values, (-F.col("items_sum")).alias("items_sum"), (-F.col("items_n")).alias("items_n")
            )
            change.append(_figures(removed))
        previous = self._committed("customers", batch_id)
        if previous:
            change.append(spark.read.parquet(self._path("customers", previous[-1])))
        combined = change[0]
        for c in change[1:]:
            combined = combined.unionByName(c)
        figures = spark.read.parquet(self._write_once("customers", batch_id, merge_figures(combined)))
        self._write_once("mart", batch_id, mart_from_figures(figures, self.customers))
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self._write_once("snapshots", batch_id, merge_partials(self.state_before(batch_id + 1)))

    def superseded(self) -> DataFrame:
        """The delta and snapshot folders that the latest snapshot makes superfluous; see ``superseded_folders``."""
        rows = []
        for kind, table in (("delta", "deltas"), ("snapshot", "snapshots")):
            committed = {b: self._path(table, b) for b in self._committed(table, 1 << 62)}
            for batch in map(int, list_folder_names(self.spark, f"{self.folder}/{table}-data")):
                for name in list_folder_names(self.spark, f"{self.folder}/{table}-data/{batch}"):
                    path = f"{self.folder}/{table}-data/{batch}/{name}"
                    rows.append((path, 0, kind, batch, path == committed.get(batch), None))
        return superseded_folders(self.spark.createDataFrame(rows, FOLDERS))

    def current(self) -> DataFrame | None:
        done = self._committed("mart", 1 << 62)
        return None if not done else self.spark.read.parquet(self._path("mart", done[-1]))


def start_mart_stream(
    spark: SparkSession,
    root: str,
    folder: str,
    files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the mart stream over the extracts under ``root``; returns (query, stream).

    By default the query processes what is there and stops (``availableNow``);
    with ``processing_time`` (for example ``"5 minutes"``) it keeps running.
    """
    src = Sources(spark, root)
    customers = bronze.bronze_customer(src["buyers"])
    orders = bronze.bronze_orders(stream_table(spark, root, "purchase_orders", files_per_trigger))
    lines = bronze.bronze_lineitem(stream_table(spark, root, "order_lines", files_per_trigger))
    events = order_events(orders).unionByName(line_events(lines))
    stream = MartStream(spark, folder, customers)
    writer = events.writeStream.foreachBatch(stream.apply).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(), stream


def outreach_mart_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the mart stream over all available input; the mart table read back."""
    base = folder or new_run_folder(spark, "mart-stream")
    query, stream = start_mart_stream(spark, root, base)
    query.awaitTermination()
    current = stream.current()
    return current if current is not None else spark.createDataFrame([], gold.MART_SCHEMA)
