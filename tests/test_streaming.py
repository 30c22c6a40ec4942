"""Streams: exactly-once bronze landing across a restart, and the streamed mart."""

from __future__ import annotations

from tests.conftest import assert_same_rows
from tiermart.model import bronze
from tiermart.plans.model import model
from tiermart.sources.tables import Sources
from tiermart.streaming.bronze import stream_to_bronze
from tiermart.streaming.mart import MartStream, start_mart_stream


def _split_extract(spark, src_root, dst_root, name):
    rows = spark.read.parquet(f"{src_root}/{name}.parquet")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    return first, second


def test_bronze_stream_restarts_without_loss_or_repeats(spark, odd, tmp_path):
    root = str(tmp_path / "extracts")
    first, second = _split_extract(spark, odd, root, "purchase_orders")
    first.write.parquet(f"{root}/purchase_orders.parquet")
    out, ck = str(tmp_path / "bronze"), str(tmp_path / "ck")
    stream_to_bronze(spark, root, "purchase_orders", out, ck).awaitTermination()
    # The second half lands later; the restarted query picks up only the new files.
    second.write.mode("append").parquet(f"{root}/purchase_orders.parquet")
    stream_to_bronze(spark, root, "purchase_orders", out, ck).awaitTermination()
    stream_to_bronze(spark, root, "purchase_orders", out, ck).awaitTermination()
    want = bronze.bronze_orders(first.unionByName(second))
    got = spark.read.parquet(out)
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_streamed_mart_equals_batch_mart_when_lines_come_first(spark, odd, tmp_path):
    root = str(tmp_path / "extracts")
    orders = spark.read.parquet(f"{odd}/purchase_orders.parquet")
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    for name in ("buyers", "nation_ref", "region_ref"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    early, late = orders.randomSplit([0.5, 0.5], seed=5)
    lines.write.parquet(f"{root}/order_lines.parquet")
    early.write.parquet(f"{root}/purchase_orders.parquet")
    folder = str(tmp_path / "mart")
    query, stream = start_mart_stream(spark, root, folder)
    query.awaitTermination()
    late.write.mode("append").parquet(f"{root}/purchase_orders.parquet")
    query, stream = start_mart_stream(spark, root, folder)
    query.awaitTermination()
    want = model(spark, odd).customer_outreach_metrics
    got = stream.current()
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert isinstance(stream, MartStream)
    assert Sources(spark, root)["buyers"].count() == spark.read.parquet(f"{odd}/buyers.parquet").count()


def test_replayed_micro_batch_changes_nothing(spark, odd, tmp_path):
    from tiermart.streaming.mart import line_events, order_events

    src = Sources(spark, odd)
    customers = bronze.bronze_customer(src["buyers"])
    orders = order_events(bronze.bronze_orders(src["purchase_orders"]))
    lines = line_events(bronze.bronze_lineitem(src["order_lines"]))
    stream = MartStream(spark, str(tmp_path / "mart"), customers)
    stream.apply(lines, 0)
    stream.apply(orders, 1)
    # A stop after batch 1's writes but before its commit replays batch 1.
    stream.apply(orders, 1)
    want = model(spark, odd).customer_outreach_metrics
    assert_same_rows([tuple(r) for r in stream.current().collect()], [tuple(r) for r in want.collect()])


def test_late_lines_over_many_batches_with_compaction(spark, odd, tmp_path):
    from tiermart.streaming.mart import line_events, order_events

    src = Sources(spark, odd)
    customers = bronze.bronze_customer(src["buyers"])
    orders = order_events(bronze.bronze_orders(src["purchase_orders"]))
    lines = line_events(bronze.bronze_lineitem(src["order_lines"]))
    o1, o2 = orders.randomSplit([0.5, 0.5], seed=11)
    l1, l2, l3 = lines.randomSplit([0.3, 0.3, 0.4], seed=12)
    stream = MartStream(spark, str(tmp_path / "mart"), customers, compact_every=2)
    for b, part in enumerate([o1, l1, o2, l2, l3]):
        stream.apply(part, b)
    assert stream._committed("snapshots", 99)
    want = model(spark, odd).customer_outreach_metrics
    assert_same_rows([tuple(r) for r in stream.current().collect()], [tuple(r) for r in want.collect()])


def test_continuous_trigger_reaches_the_batch_mart(spark, odd, tmp_path):
    query, stream = start_mart_stream(spark, odd, str(tmp_path / "mart"), processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    want = model(spark, odd).customer_outreach_metrics
    assert_same_rows([tuple(r) for r in stream.current().collect()], [tuple(r) for r in want.collect()])
