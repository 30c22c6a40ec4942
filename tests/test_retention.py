"""Superseded state folders, listed by rule and for a stream of its own."""

from __future__ import annotations

from tests.conftest import assert_same_rows, duck
from tiermart.model import bronze
from tiermart.plans.reference import reference_sql
from tiermart.sources.tables import Sources
from tiermart.streaming.mart import MartStream, line_events, order_events
from tiermart.streaming.retention import stream_state_retention, superseded_folders


def test_the_listing_equals_its_reference_sql(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW stream_folders AS SELECT * FROM read_parquet('{sf001}/stream_folders.parquet')")
    found = stream_state_retention(spark, sf001)
    assert_same_rows([tuple(r) for r in found.collect()], con.sql(reference_sql("superseded_folders")).fetchall())
    left = spark.read.parquet(f"{sf001}/stream_folders.parquet").join(found, "folder", "left_anti")
    assert superseded_folders(left).isEmpty()


def test_a_stream_lists_its_own_folders(spark, odd, tmp_path):
    src = Sources(spark, odd)
    stream = MartStream(spark, str(tmp_path), bronze.bronze_customer(src["buyers"]), compact_every=2)
    orders, lines = bronze.bronze_orders(src["purchase_orders"]).limit(200), bronze.bronze_lineitem(src["order_lines"]).limit(300)
    for batch_id in range(4):
        stream.apply(order_events(orders).unionByName(line_events(lines)), batch_id)
    found = stream.superseded().collect()
    assert sorted((r.kind, r.batch_id, r.snapshot_batch_id) for r in found) == [("delta", 0, 2), ("delta", 1, 2), ("delta", 2, 2)]
    # What is left still gives the whole state.
    needed = {stream._path("snapshots", 2), stream._path("deltas", 3)}
    assert not needed & {r.folder for r in found}
