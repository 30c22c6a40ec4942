"""Order value percentiles: ranks within their bound on every level, from the stored summaries alone."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.conftest import duck
from tiermart.plans.percentiles import SHARES, order_value_percentiles, value_percentiles, value_summaries


def _assert_ranks(row, values):
    values = sorted(values)
    assert row.num_orders == len(values)
    for name, share in SHARES.items():
        value = row[name]
        assert value in values
        smaller, up_to = sum(v < value for v in values), sum(v <= value for v in values)
        assert smaller <= (share + 0.01) * len(values) and up_to >= (share - 0.01) * len(values)


def _groups(orders):
    """Values by level, nation and first day of the period."""
    groups: dict[tuple, list] = {}
    for nation, day, value in orders:
        if value is not None:
            month, year = day and day.replace(day=1), day and day.replace(month=1, day=1)
            for key in (("nation_month", nation, month), ("nation_year", nation, year), ("month", None, month), ("year", None, year)):
                groups.setdefault(key, []).append(value)
    return groups


def _assert_percentiles(table, orders):
    rows, groups = table.collect(), _groups(orders)
    assert len(rows) == len(groups)
    for row in rows:
        _assert_ranks(row, groups[row.level, row.nation_name, row.period_start])


def test_merged_sketches_keep_their_bound(spark):
    draw = np.random.Generator(np.random.PCG64(5))
    days, cents = draw.integers(0, 700, 60_000).tolist(), (draw.lognormal(9, 2, 60_000)).astype(int).tolist()
    orders = [(("A", "B", None)[i % 7 % 3], date(2020, 1, 1) + timedelta(d), Decimal(c) / 100) for i, (d, c) in enumerate(zip(days, cents, strict=True))]
    orders += [("C", date(2020, 1, 1), None), ("D", date(2020, 5, 5), Decimal("9999999999999.99")), ("D", None, Decimal("-1.01"))]
    table = spark.createDataFrame(orders, "nation_name string, orderdate date, totalprice decimal(15,2)")
    _assert_percentiles(value_percentiles(value_summaries(table)), orders)
    assert value_percentiles(value_summaries(table.limit(0))).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_of_the_extracts(spark, data_dir, folder):
    orders = duck(f"{data_dir}/{folder}").sql("""
        WITH current_orders AS (
            SELECT DISTINCT ON (o_orderkey) * FROM purchase_orders ORDER BY o_orderkey, o_ingested_at DESC
        ),
        homes AS (SELECT c_custkey, MIN(n_nationkey) AS home FROM buyers JOIN nation_ref ON c_nationkey = n_nationkey GROUP BY ALL)
        SELECT (SELECT MIN(n_name) FROM nation_ref WHERE n_nationkey = home), o_orderdate, o_totalprice
        FROM current_orders LEFT JOIN homes ON o_custkey = c_custkey
    """)
    _assert_percentiles(order_value_percentiles(spark, f"{data_dir}/{folder}"), orders.fetchall())
