"""Runs of the outreach mart: validate, or write, audit and publish.

The publishing protocol has two halves. ``audit_run`` stages the candidate as its own
version and audits the staged files as read back, not the in-memory plan. ``publish_run``
switches readers to it only if every check passed, and records the run in the history last.
Each step is idempotent or exclusive, so a rerun after a stop at any point ends in the same
published state as one uninterrupted run, and of runs that overlap at most one publishes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tiermart.functions.records import format_run_id
from tiermart.model import gold
from tiermart.model import metrics as mm
from tiermart.operators import quality as q
from tiermart.plans.checks import DRIFT_THRESHOLD, validation_rows
from tiermart.plans.model import Model, model
from tiermart.sources.history import DuplicateRunError, RunHistory
from tiermart.sources.storage import cut_lineage, new_run_folder
from tiermart.sources.versions import Publication, VersionedTable, read_table, replace_table

Check = Callable[[DataFrame], DataFrame]

#: The raw tables of the customer and order model.
MART_SOURCES = ("buyers", "purchase_orders", "order_lines", "nation_ref", "region_ref")
#: The tables that a run builds on the way to the mart.
LAYERS = ("dim_customer", "fct_orders", "fct_lineitem", "wide_orders", "wide_lineitem")


@dataclass
class PublishOutcome:
    run_id: str
    rows: list[Row] = field(default_factory=list)
    passed: bool = False
    published: bool = False
    already_published: bool = False
    recorded: bool = False
    version_path: str | None = None
    reason: str | None = None


@dataclass
class Quarantine:
    """Rows that must not reach readers, and the table that keeps them for repair."""

    rows: Column
    table: VersionedTable


@dataclass
class AuditedRun:
    """A staged version with its check rows, and the publication that readers saw when it began."""

    outcome: PublishOutcome
    before: Publication | None
    resumed: bool = False


def audit_run(
    df: DataFrame,
    table: VersionedTable,
    history: RunHistory,
    run_id: str,
    checks: Sequence[Check],
    metrics_of: Callable[[DataFrame], dict],
    quarantine: Quarantine | None = None,
) -> AuditedRun:
    """Stage ``df`` as a version of ``run_id`` and audit it; readers see nothing of it.

    A run id not later than every recorded or published one is rejected before anything
    is written. A run that stopped between its publication and its record is recorded
    first, from the version readers see. Rows for the ``quarantine`` become the current
    version of its table, whatever the audit says of the rest.
    """
    current = table.current()
    latest = history.latest_run_id()
    stopped = current is not None and (latest is None or current.run_id > latest)
    resumed = stopped and current.run_id == run_id
    if stopped and not resumed:
        _record(history, current.run_id, metrics_of(table.read_version(current.path)))
        latest = current.run_id
    if latest is not None and run_id <= latest:
        reason = f"run id {run_id} is not later than the latest run {latest}"
        return AuditedRun(PublishOutcome(run_id, reason=reason), current)
    path = current.path if resumed else _stage(df, table, run_id, quarantine)
    rows = q.union_reports([check(table.read_version(path)) for check in checks]).collect()
    out = PublishOutcome(run_id, rows=rows, version_path=path)
    failed = q.first_failure(rows)
    out.passed = failed is None
    if failed is not None:
        out.reason = f"check {failed['check_name']} failed for {failed['subject']}"
    return AuditedRun(out, current, resumed)


def _stage(df: DataFrame, table: VersionedTable, run_id: str, quarantine: Quarantine | None) -> str:
    if quarantine is None:
        return table.stage(df, run_id)
    df = cut_lineage(df)
    held = quarantine.table.stage(df.filter(quarantine.rows), run_id)
    while True:
        last = quarantine.table.current()
        if quarantine.table.publish(run_id, held, last.number if last else 0):
            return table.stage(df.filter(~quarantine.rows), run_id)


def publish_run(
    run: AuditedRun, table: VersionedTable, history: RunHistory, metrics_of: Callable[[DataFrame], dict]
) -> PublishOutcome:
    """Publish an audited run whose checks all passed, then record it.

    It gives way if another run has published since it began. ``metrics_of`` gives the
    history record of a version.
    """
    out = run.outcome
    if not out.passed:
        return out
    out.already_published = run.resumed
    out.published = not run.resumed and table.publish(out.run_id, out.version_path, run.before.number if run.before else 0)
    if not (out.published or out.already_published):
        out.reason = f"run {table.current().run_id} was published during this run"
        return out
    out.recorded = _record(history, out.run_id, metrics_of(table.read_version(out.version_path)))
    return out


def write_audit_publish(
    df: DataFrame,
    table: VersionedTable,
    history: RunHistory,
    run_id: str,
    checks: Sequence[Check],
    metrics_of: Callable[[DataFrame], dict],
    quarantine: Quarantine | None = None,
) -> PublishOutcome:
    """Stage ``df`` as a version of ``run_id``, audit it, publish it and record the run."""
    return publish_run(audit_run(df, table, history, run_id, checks, metrics_of, quarantine), table, history, metrics_of)


def _record(history: RunHistory, run_id: str, metrics: dict) -> bool:
    """Record a run; False if another process has done so."""
    try:
        history.append(run_id, json.dumps(metrics))
    except DuplicateRunError:
        return False
    return True


def mart_checks(history: DataFrame | None, threshold: float = DRIFT_THRESHOLD) -> list[Check]:
    """The publish audit of the mart: key not null, key unique, drift against the latest run.

    Without a ``history`` there is no drift check, as for a first run on a new data set.
    """
    checks: list[Check] = [
        lambda staged: q.check_not_null(staged, ["customer_key"]),
        lambda staged: q.check_no_duplicates(staged, ["customer_key"]),
    ]
    if history is not None:
        checks.append(lambda staged: q.check_variance(staged, history, threshold))
    return checks


def mart_record(staged: DataFrame) -> dict:
    """The history record of a published mart: its untruncated metric totals."""
    return mm.run_metrics(staged).first().asDict()


class MartStore:
    """The folder of a published mart, its quarantined rows and its run history."""

    def __init__(self, spark: SparkSession, folder: str, seeds: Sequence[str] = ()):
        self.mart = VersionedTable(spark, f"{folder}/mart")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")
        self.history = RunHistory(spark, f"{folder}/history", seeds=seeds).create()

    def audit(self, mart: DataFrame, run_id: str, drift: bool = True, threshold: float = DRIFT_THRESHOLD) -> AuditedRun:
        """Stage and audit ``mart``; its rows without a customer key go to the quarantine."""
        checks = mart_checks(self.history.read() if drift else None, threshold)
        unkeyed = Quarantine(F.col("customer_key").isNull(), self.quarantine)
        return audit_run(mart, self.mart, self.history, run_id, checks, mart_record, unkeyed)

    def publish(self, run: AuditedRun) -> PublishOutcome:
        return publish_run(run, self.mart, self.history, mart_record)


def publish_mart(
    spark: SparkSession, root: str, store: MartStore, when: datetime, drift: bool = True
) -> PublishOutcome:
    """One scheduled run: build the mart from the extracts under ``root`` and publish it."""
    return store.publish(store.audit(model(spark, root).customer_outreach_metrics, format_run_id(when), drift))


def published_mart_from_empty_history(spark: SparkSession, root: str) -> DataFrame:
    """The mart of customers with a key, as published by the second run of a new store.

    The first run has no baseline and sets it; the second must stay within the drift limit.
    Where buyers repeat a key with different names, the audit fails and there are no rows.
    """
    folder = new_run_folder(spark, "first-runs")
    table, history = VersionedTable(spark, f"{folder}/mart"), RunHistory(spark, f"{folder}/history").create()
    mart = model(spark, root).customer_outreach_metrics.filter(F.col("customer_key").isNotNull())
    for hours in (0, 10):
        run_id = format_run_id(datetime(2026, 1, 1) + timedelta(hours=hours))
        write_audit_publish(mart, table, history, run_id, mart_checks(history.read()), mart_record)
    return table.read_published(mart.schema)


def built_mart(layers: Model, folder: str) -> DataFrame:
    """Write the customer dimension, the facts and the wide tables below ``folder``; the mart over them."""
    spark = layers.sources.spark
    for name in LAYERS:
        replace_table(getattr(layers, name), f"{folder}/{name}")
    orders, lines, customers = (read_table(spark, f"{folder}/{name}") for name in ("fct_orders", "wide_lineitem", "dim_customer"))
    return gold.customer_outreach_metrics(orders, lines, customers)


def outreach_mart(
    spark: SparkSession, root: str, history: DataFrame | None = None, strict: bool = False, layers: Model | None = None
) -> DataFrame:
    """The command-line run: the validated mart, or nothing when a check fails.

    The schemas of all raw tables are checked before any work, and every layer is built.
    The mart is materialised once in the checkpoint folder, so the checks and the returned
    rows read the same data. With ``strict`` a failed check raises.
    """
    m = layers if layers is not None else model(spark, root)
    for name in MART_SOURCES:
        m.sources.table(name)
    mart = cut_lineage(built_mart(m, new_run_folder(spark, "layers")))
    rows = validation_rows(mart, history if history is not None else m.sources["run_metadata"])
    if strict:
        q.raise_on_failure(rows)
    if q.first_failure(rows) is not None:
        return spark.createDataFrame([], mart.schema)
    return mart
