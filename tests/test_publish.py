"""Write-audit-publish: pass, rerun, drift failure, restart after a stop, racing runs."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tiermart.operators.quality import check_not_null
from tiermart.plans import publish
from tiermart.plans.model import model
from tiermart.sources.history import RunHistory
from tiermart.sources.versions import VersionedTable


def _clean_mart(spark, root):
    """A mart that passes the key checks: one row per non-null customer key."""
    mart = model(spark, root).customer_outreach_metrics
    return mart.filter(F.col("customer_key").isNotNull()).dropDuplicates(["customer_key"])


def _keyed(staged):
    return check_not_null(staged, ["value"])


def _store(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "mart")), RunHistory(spark, str(tmp_path / "history")).create()


def _run(spark, mart, table, history, run_id):
    return publish.write_audit_publish(
        mart, table, history, run_id, publish.mart_checks(history.read()), publish.mart_record
    )


def test_publish_sequence(spark, sf001, tmp_path):
    table, history = _store(spark, tmp_path)
    mart = _clean_mart(spark, sf001)
    first = _run(spark, mart, table, history, "2026-01-01-00-00")
    assert first.passed and first.published and first.recorded
    assert table.current().run_id == "2026-01-01-00-00"
    assert history.read().count() == 1

    again = _run(spark, mart, table, history, "2026-01-01-00-00")
    assert not again.passed and "not later" in again.reason

    later = _run(spark, mart, table, history, "2026-01-01-10-00")
    assert later.published and history.read().count() == 2

    drifted = mart.filter(F.col("customer_key") % 10 != 0)
    failed = _run(spark, drifted, table, history, "2026-01-01-20-00")
    assert not failed.passed and not failed.published
    assert table.current().run_id == "2026-01-01-10-00"
    assert history.read().count() == 2
    assert_same_rows(
        [tuple(r) for r in table.read_published(mart.schema).collect()], [tuple(r) for r in mart.collect()]
    )


def test_restart_after_publish_before_record(spark, sf001, tmp_path):
    table, history = _store(spark, tmp_path)
    mart = _clean_mart(spark, sf001)
    # Simulate a run stopped right after its publish pointer was written.
    staged = table.stage(mart, "2026-02-01-00-00")
    assert table.publish("2026-02-01-00-00", staged)
    assert history.read().count() == 0
    rerun = _run(spark, mart, table, history, "2026-02-01-00-00")
    assert rerun.passed and rerun.already_published and rerun.recorded
    assert table.current() == (1, "2026-02-01-00-00", staged)
    assert history.read().filter(F.col("run_id") == "2026-02-01-00-00").count() == 1


def test_a_stopped_run_is_recorded_with_what_readers_see(spark, tmp_path):
    table, history = _store(spark, tmp_path)
    one, two = (spark.createDataFrame([(value,)], "value long") for value in (10, 99))
    assert table.publish("2026-02-01-00-00", table.stage(one, "2026-02-01-00-00"))

    def record(staged):
        return staged.first().asDict()

    assert publish.write_audit_publish(two, table, history, "2026-02-01-00-00", [_keyed], record).recorded
    assert table.publish("2026-02-01-01-00", table.stage(two, "2026-02-01-01-00"), after=1)
    assert publish.write_audit_publish(one, table, history, "2026-02-01-02-00", [_keyed], record).recorded
    recorded = {r["run_id"][11:13]: r["metadata"] for r in history.read().collect()}
    assert recorded == {"00": '{"value": 10}', "01": '{"value": 99}', "02": '{"value": 10}'}


def test_a_run_gives_way_to_one_that_published_meanwhile(spark, tmp_path):
    table, history = _store(spark, tmp_path)
    rows = spark.createDataFrame([(1,)], "value long")

    def other_run_first(staged):
        assert publish.write_audit_publish(rows, table, history, "2026-02-01-00-05", [_keyed], lambda _: {}).recorded
        return _keyed(staged)

    out = publish.write_audit_publish(rows, table, history, "2026-02-01-00-00", [other_run_first], lambda _: {})
    assert not out.published and not out.recorded and "00-05" in out.reason
    assert table.current().run_id == "2026-02-01-00-05" and history.read().count() == 1


def test_two_first_runs_publish_the_mart(spark, sf001):
    mart = model(spark, sf001).customer_outreach_metrics.filter("customer_key is not null")
    found = publish.published_mart_from_empty_history(spark, sf001).collect()
    assert found
    assert_same_rows([tuple(r) for r in found], [tuple(r) for r in mart.collect()])


def test_racing_runs_publish_once(spark, sf001, tmp_path):
    table, history = _store(spark, tmp_path)
    mart = _clean_mart(spark, sf001)
    outcomes = [None, None]
    barrier = threading.Barrier(2)

    def go(i):
        barrier.wait()
        outcomes[i] = _run(spark, mart, table, history, "2026-03-01-00-00")

    threads = [threading.Thread(target=go, args=(i,)) for i in range(2)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert sum(o.published for o in outcomes) == 1
    assert history.read().filter(F.col("run_id") == "2026-03-01-00-00").count() == 1


def test_rows_without_a_key_are_kept_apart(spark, odd, tmp_path):
    store = publish.MartStore(spark, str(tmp_path))
    mart = model(spark, odd).customer_outreach_metrics.dropDuplicates(["customer_key"])
    unkeyed = mart.filter("customer_key is null").count()
    out = store.publish(store.audit(mart, "2026-01-01-00-00"))
    assert out.published and unkeyed and store.quarantine.read_published(mart.schema).count() == unkeyed
    assert store.mart.read_published(mart.schema).count() == mart.count() - unkeyed
    # A run that is refused writes nothing.
    refused = store.publish(store.audit(mart, "2026-01-01-00-00"))
    assert not refused.published and refused.version_path is None and store.quarantine.current().number == 1


def test_overlapping_runs_of_one_minute_publish_once(spark, odd, tmp_path):
    store = publish.MartStore(spark, str(tmp_path))
    mart = model(spark, odd).customer_outreach_metrics.dropDuplicates(["customer_key"])
    audited = [store.audit(mart, "2026-01-01-00-00") for _ in range(2)]
    first, second = map(store.publish, audited)
    assert first.published and first.recorded and not second.published and not second.recorded
    assert "published during this run" in second.reason and store.history.read().count() == 1


def test_the_job_builds_every_layer(spark, odd, tmp_path):
    layers = model(spark, odd)
    mart = publish.built_mart(layers, str(tmp_path))
    assert_same_rows([tuple(r) for r in mart.collect()], [tuple(r) for r in layers.customer_outreach_metrics.collect()])
    assert {f.name for f in tmp_path.iterdir()} == set(publish.LAYERS)
