"""Latest-version merges: winners, ties, replay and resume."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tiermart.model import bronze
from tiermart.operators.latest import latest_versions
from tiermart.plans.merge import UpsertTarget, latest_lines, latest_orders, merge_extract
from tiermart.sources.tables import Sources


def test_latest_version_and_tie_break(spark):
    t1 = datetime(2020, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2020, 1, 2, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [(1, "a", t1), (1, "b", t2), (1, "b", t2), (2, "x", t2), (2, "y", t2), (3, None, t1), (3, "z", t1)],
        "k long, v string, ts timestamp",
    )
    got = sorted((r["k"], r["v"]) for r in latest_versions(df, ["k"], "ts").collect())
    assert got == [(1, "b"), (2, "y"), (3, "z")]


def _brute_force_orders(rows):
    best = {}
    for r in rows:
        t = tuple(r)
        key = t[0]
        rank = (t[9],) + tuple((v is not None, v) for v in t[1:9])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, t)
    return [v[1] for v in best.values()]


@pytest.mark.parametrize("table", ["purchase_orders", "order_lines"])
def test_later_files_are_merged_whatever_their_dates(spark, odd, tmp_path, table):
    name, keys, matchable = {
        "purchase_orders": (bronze.bronze_orders, ["order_key"], False),
        "order_lines": (bronze.bronze_lineitem, ["order_key", "linenumber"], True),
    }[table]
    raw = Sources(spark, odd)[table]
    source = str(tmp_path / "extract")
    target = UpsertTarget(spark, str(tmp_path / "target"), keys, "ingested_at", matchable)
    # Every part spans all dates, so each brings rows as old as those merged before.
    for part in range(3):
        raw.filter(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == part).write.mode("append").parquet(source)
        extract = name(spark.read.parquet(source))
        merged = merge_extract(extract, target)
        assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in target.merge(extract).collect()])
    assert len(target.committed()) == 3
    merge_extract(extract, target)
    assert len(target.committed()) == 3
    # A late delta still counts after a snapshot, and the state survives compaction.
    want = [tuple(r) for r in target.current().collect()]
    target.compact()
    assert target.pending() == 0
    assert_same_rows([tuple(r) for r in target.current().collect()], want)


def test_current_orders_equal_a_plain_search(spark, odd):
    orders = bronze.bronze_orders(Sources(spark, odd)["purchase_orders"])
    assert_same_rows([tuple(r) for r in latest_orders(orders).collect()], _brute_force_orders(orders.collect()))


def test_unnumbered_lines_are_kept_once(spark, odd):
    lines = bronze.bronze_lineitem(Sources(spark, odd)["order_lines"])
    current = latest_lines(lines)
    unnumbered = lines.filter(F.col("linenumber").isNull())
    assert current.filter(F.col("linenumber").isNull()).count() == unnumbered.distinct().count()
    numbered = current.filter(F.col("linenumber").isNotNull())
    assert numbered.count() == numbered.select("order_key", "linenumber").distinct().count()
