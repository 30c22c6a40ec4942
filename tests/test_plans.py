"""Plan shape: pruned scans, no Python evaluation, no cartesian products."""

from __future__ import annotations

import contextlib
import io

from tiermart.plans import model as queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_mart_scans_only_the_columns_it_needs(spark, sf001):
    text = _formatted(queries.customer_outreach_metrics(spark, sf001))
    assert "ReadSchema: struct<l_orderkey:bigint,l_linenumber:int>" in text
    assert "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint,o_totalprice:decimal(15,2)>" in text
    assert "ReadSchema: struct<c_custkey:bigint,c_name:string>" in text


def test_mart_shuffles_four_times_without_broadcasts(spark, sf001):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    # The plan a large input gets: every join a shuffle join.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(queries.customer_outreach_metrics(spark, sf001))
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        keys = sorted(line.split("hashpartitioning(")[1].split("#")[0] for line in exchanges)
        # Order lines and orders on the order key; customer figures and buyer names on the customer key.
        assert keys == ["__ck", "customer_key", "order_key", "order_key"]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_one_pass_reports_scan_the_line_items_once(spark, sf001):
    from tiermart.plans.profiling import mart_left_inner_diff, orphan_key_report

    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (mart_left_inner_diff(spark, sf001), orphan_key_report(spark, sf001)):
            scans = [line for line in _plan(df).splitlines() if "FileScan" in line and "order_lines.parquet" in line]
            assert len(scans) == 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
