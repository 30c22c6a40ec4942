"""Folding the run history: the same runs before and after, whatever happens in between."""

from __future__ import annotations

from pathlib import Path

import pytest

from tiermart.sources import history as module
from tiermart.sources.history import DuplicateRunError, RunHistory
from tiermart.sources.schemas import RUN_HISTORY

# Made-up records with the texts that must survive unchanged.
RUNS = {
    "2020-12-31-23-59": None,
    "2020-01-01-00-00": "{}",
    "2021-05-01-00-00": '{\n  "b": 1,\n  "a": "é\\u00e9 \\"x\\""\n}',
    "2021-06-01-00-00": '{"sum_avg_order_value": "370123456.78"}',
}


@pytest.fixture
def store(spark, tmp_path):
    store = RunHistory(spark, str(tmp_path)).create()
    spark.createDataFrame(list(RUNS.items()), RUN_HISTORY).repartition(3).write.json(store.commits)
    return store


def _runs(store):
    rows = store.read().collect()
    assert len(rows) == len({r["run_id"] for r in rows})
    return {r["run_id"]: r["metadata"] for r in rows}


def _live_files(store):
    return {year: list(Path(folder).glob("*.parquet")) for year, folder in store._manifest()["years"].items()}


def test_runs_are_folded_into_one_file_per_year(store):
    assert store.compact() and _runs(store) == RUNS
    files = _live_files(store)
    assert set(files) == {"2020", "2021"} and all(len(f) == 1 for f in files.values())
    assert not store.compact() and _live_files(store) == files


def test_later_runs_join_the_file_of_their_year(store):
    store.compact()
    before = _live_files(store)
    store.append("2021-07-01-00-00", '{"m": 1}')
    with pytest.raises(DuplicateRunError):
        store.append("2020-01-01-00-00", "{}")
    grown = RUNS | {"2021-07-01-00-00": '{"m": 1}'}
    assert _runs(store) == grown
    assert store.compact() and _runs(store) == grown
    after = _live_files(store)
    assert after["2020"] == before["2020"] and after["2021"] != before["2021"] and len(after["2021"]) == 1
    assert store.latest_run_id() == "2021-07-01-00-00"


def test_a_run_appended_during_the_job_stays_visible(store, monkeypatch):
    create = module.create_exclusive

    def append_first(spark, path, payload):
        monkeypatch.setattr(module, "create_exclusive", create)
        store.append("2022-01-01-00-00", None)
        return create(spark, path, payload)

    monkeypatch.setattr(module, "create_exclusive", append_first)
    grown = RUNS | {"2022-01-01-00-00": None}
    assert store.compact() and _runs(store) == grown
    assert set(_live_files(store)) == {"2020", "2021"}
    assert store.compact() and set(_live_files(store)) == {"2020", "2021", "2022"} and _runs(store) == grown


@pytest.mark.parametrize("step", ["_read_commits", "create_exclusive"])
def test_a_stop_changes_nothing_and_the_next_job_finishes(store, monkeypatch, step):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store if step.startswith("_") else module, step, stop)
        with pytest.raises(RuntimeError):
            store.compact()
    assert store._manifest() is None and _runs(store) == RUNS
    assert store.compact() and _runs(store) == RUNS


def test_of_two_jobs_one_switches_the_readers(store, monkeypatch):
    create = module.create_exclusive

    def other_job_first(spark, path, payload):
        monkeypatch.setattr(module, "create_exclusive", create)
        assert store.compact()
        return create(spark, path, payload)

    monkeypatch.setattr(module, "create_exclusive", other_job_first)
    assert not store.compact() and _runs(store) == RUNS


def test_an_empty_history_has_nothing_to_fold(spark, tmp_path):
    assert not RunHistory(spark, str(tmp_path)).create().compact()
