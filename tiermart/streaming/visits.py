"""Group each user's events into visits while the events arrive as a stream.

A visit is a longest run of events in which each comes at most ``GAP`` after the one before.
Events are first reduced to cells as long as the gap: all events of a user in one cell belong
to one visit, so visits are found over a few cells per user and day, however many events a
user has.

Each micro-batch takes up the events of the visits that were still open, places them together
with its own, and writes what it placed. Visits that no later event can reach are then
finished. Every table of a batch is committed once, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.streaming.batches import BatchFolder

GAP = "INTERVAL 6 HOURS"
GAP_MICROS = 6 * 3600 * 1_000_000
EVENT = ["user_id", "ts", "event_id", "purchase"]


def placed_events(events: DataFrame) -> DataFrame:
    """``events`` (user_id, ts and others) with the start and end of the visit that each belongs to."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    in_cells = events.withColumn("cell", F.floor(micros / F.lit(GAP_MICROS)))
    cells = in_cells.groupBy("user_id", "cell").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    by_user = Window.partitionBy("user_id").orderBy("cell")
    before = F.lag("last").over(by_user)
    begins = F.when(before.isNull() | (F.col("first") > before + F.expr(GAP)), F.col("first"))
    started = cells.withColumn("begins", begins).withColumn("visit_start", F.last("begins", ignorenulls=True).over(by_user))
    ended = started.withColumn("visit_end", F.max("last").over(Window.partitionBy("user_id", "visit_start")))
    return in_cells.join(ended.select("user_id", "cell", "visit_start", "visit_end"), ["user_id", "cell"]).drop("cell")


def visit_figures(placed: DataFrame) -> DataFrame:
    """One row per visit: its events and purchases, each event id counted once."""
    bought = F.when(F.col("purchase"), F.col("event_id"))
    return placed.groupBy("user_id", "visit_start", "visit_end").agg(
        F.count_distinct("event_id").alias("num_events"), F.count_distinct(bought).alias("num_purchases")
    )


def visits(events: DataFrame) -> DataFrame:
    """The visits of a whole table of events at once."""
    return visit_figures(placed_events(_columns(events.where("user_id is not null and ts is not null"))))


def _columns(events: DataFrame) -> DataFrame:
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return events.select("user_id", "ts", "event_id", purchase.alias("purchase"))


def _text(one_time: DataFrame) -> str | None:
    """The time in a table of one row and column, as text, which no time zone changes."""
    return one_time.select(one_time[0].cast("string")).first()[0]


class VisitStream(BatchFolder):
    """The visits of a stream of events, below one folder.

    Events may come up to ``lateness`` behind the latest event of earlier batches. Those that
    come later still could belong to a visit that is finished; they go to the table ``late``,
    and events without a time or a user to the table ``unplaced``.
    """

    def __init__(self, spark: SparkSession, folder: str, lateness: str = "INTERVAL 0 HOURS"):
        super().__init__(spark, folder)
        self.lateness = lateness

    def _split(self, placed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The placed events of visits that a later event may still reach, and those of finished ones."""
        reach = _text(placed.agg(F.max("ts") - F.expr(GAP) - F.expr(self.lateness)))
        is_open = F.lit(True) if reach is None else F.col("visit_end") >= F.lit(reach).cast("timestamp_ntz")
        return placed.where(is_open), placed.where(~is_open)

    def _open(self, batch_id: int) -> DataFrame | None:
        """The events of visits that were still open after the last batch before ``batch_id``."""
        done = self._committed("placed", batch_id)
        return self._split(self.spark.read.parquet(self._path("placed", done[-1])))[0] if done else None

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        complete = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
        self._write_once("unplaced", batch_id, batch.where(~complete))
        events, carried = batch.where(complete), self._open(batch_id)
        # The latest event so far is always in an open visit.
        oldest = None if carried is None else _text(carried.agg(F.max("ts") - F.expr(self.lateness)))
        in_time = F.lit(True) if oldest is None else F.col("ts") >= F.lit(oldest).cast("timestamp_ntz")
        self._write_once("late", batch_id, events.where(~in_time))
        events = _columns(events.where(in_time))
        if carried is not None:
            events = events.union(carried.select(*EVENT))
        placed = self.spark.read.parquet(self._write_once("placed", batch_id, placed_events(events.distinct())))
        self._write_once("visits", batch_id, visit_figures(self._split(placed)[1]))

    def _all(self, kind: str) -> DataFrame | None:
        done = self._committed(kind, 1 << 62)
        return self.spark.read.parquet(*(self._path(kind, b) for b in done)) if done else None

    def current(self) -> DataFrame | None:
        """All visits so far, those still open included."""
        finished = self._all("visits")
        return None if finished is None else finished.union(visit_figures(self._open(1 << 62)))

    def late(self) -> DataFrame | None:
        return self._all("late")

    def unplaced(self) -> DataFrame | None:
        return self._all("unplaced")

    def start(self, events: DataFrame, processing_time: str | None = None):
        """Start the stream; without ``processing_time`` it takes in what is there and stops."""
        writer = events.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
