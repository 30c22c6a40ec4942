"""Run history: records, decoding, latest run, freshness, drift series."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tiermart.functions.records import decode_metrics, format_run_id
from tiermart.operators.quality import check_freshness
from tiermart.sources.history import DuplicateRunError, RunHistory, latest_run_metrics
from tiermart.sources.schemas import RUN_HISTORY
from tiermart.sources.tables import scan_table


def _history(spark, rows):
    return spark.createDataFrame(rows, RUN_HISTORY)


def test_store_round_trip_and_primary_key(spark, tmp_path):
    store = RunHistory(spark, str(tmp_path / "h")).create()
    assert store.read().count() == 0
    store.append("2026-01-02-00-00", json.dumps({"m": 1}))
    store.append("2026-01-01-00-00", json.dumps({"m": 2}))
    with pytest.raises(DuplicateRunError):
        store.append("2026-01-01-00-00", "{}")
    assert sorted(r["run_id"] for r in store.read().collect()) == ["2026-01-01-00-00", "2026-01-02-00-00"]
    assert store.latest_run_id() == "2026-01-02-00-00"


def test_seeded_ids_are_also_rejected(spark, tmp_path, sf001):
    store = RunHistory(spark, str(tmp_path / "h"), seeds=[f"{sf001}/run_metadata.parquet"]).create()
    first = scan_table(spark, sf001, "run_metadata").agg(F.min("run_id")).first()[0]
    with pytest.raises(DuplicateRunError):
        store.append(first, "{}")


def test_decoding_rules(spark):
    # Made-up history rows covering the stored shapes.
    rows = [
        ("2026-01-01-00-00", '{"a": 1.5, "b": " 12.7 ", "c": null, "d": true, "e": "x", "f": {"g": 1}}'),
        ("2026-01-01-00-01", "{}"),
        ("2026-01-01-00-02", None),
        ("2026-01-01-00-03", "[1, 2]"),
        ("2026-01-01-00-04", '{\n  "sum_avg_order_value": 370123456\n}'),
    ]
    got = {(r["run_id"], r["metric"]): r["value"] for r in decode_metrics(_history(spark, rows)).collect()}
    assert got == {
        ("2026-01-01-00-00", "a"): 1.5,
        ("2026-01-01-00-00", "b"): 12.7,
        ("2026-01-01-00-00", "c"): None,
        ("2026-01-01-00-00", "d"): None,
        ("2026-01-01-00-00", "e"): None,
        ("2026-01-01-00-00", "f"): None,
        ("2026-01-01-00-04", "sum_avg_order_value"): 370123456.0,
    }


def test_latest_run_never_falls_back_to_an_earlier_one(spark):
    rows = [("2026-01-02-00-00", "{}"), ("2026-01-01-00-00", '{"m": 1}')]
    assert latest_run_metrics(_history(spark, rows)).count() == 0
    assert latest_run_metrics(_history(spark, [])).count() == 0


def test_freshness_boundary(spark):
    hist = _history(spark, [("2026-03-01-10-00", "{}"), ("2026-03-02-08-30", "{}")])
    ok = check_freshness(hist, datetime(2026, 3, 2, 20, 30)).first()
    late = check_freshness(hist, datetime(2026, 3, 2, 20, 31)).first()
    assert (ok["observed"], ok["passed"]) == (12.0, True)
    assert late["passed"] is False and late["observed"] == pytest.approx(12 + 1 / 60)
    empty = check_freshness(_history(spark, []), datetime(2026, 3, 2)).first()
    assert empty["observed"] is None and empty["passed"] is False


def test_run_id_format():
    assert format_run_id(datetime(2026, 6, 1, 8, 5, 37)) == "2026-06-01-08-05"


def _pct(a, b):
    if a == 0 and b == 0:
        return 0.0
    if a == 0 or b == 0:
        return 100.0
    if a + b == 0:
        return None
    return abs((a - b) / ((a + b) / 2)) * 100
