"""As-of joins and goods in transit on small tables, one of them with a very frequent key."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np

from tiermart.operators.asof import join_latest
from tiermart.plans.lines import goods_in_transit

START = datetime(2020, 1, 1)


def test_the_latest_earlier_row_is_found_across_ranges(spark):
    draw = np.random.Generator(np.random.PCG64(4))
    # Key 1 has a third of all rows and few versions, so most of its ranges hold none of them.
    keys = [None, *draw.integers(2, 12, 400).tolist(), *[1] * 200]
    left = [(i, k, None if i % 97 == 0 else START + timedelta(hours=int(draw.integers(0, 500)))) for i, k in enumerate(keys)]
    times = {(int(k), int(h)) for k, h in zip(draw.integers(2, 14, 60), draw.integers(0, 500, 60), strict=True)} | {(1, 3), (1, 450)}
    right = [(k, START + timedelta(hours=h), f"v{k}-{h}") for k, h in times]
    rows = spark.createDataFrame([*left, left[5]], "id long, k long, at timestamp")
    versions = spark.createDataFrame([*right, (None, START, "no key"), (3, None, "no time")], "k long, since timestamp, name string")
    want = []
    for i, k, at in [*left, left[5]]:
        known = [(since, name) for key, since, name in right if key == k and at is not None and since <= at]
        want.append((i, k, at, *max(known, default=(None, None))))
    for partitions in (1, 7, 40):
        got = join_latest(rows, versions, "k", "at", "since", partitions=partitions)
        assert got.columns == ["id", "k", "at", "since", "name"]
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert join_latest(rows, versions.limit(0), "k", "at", "since").where("name is not null").isEmpty()
    assert join_latest(rows.limit(0), versions, "k", "at", "since").isEmpty()


def test_periods_change_only_with_the_figures(spark):
    def day(n):
        return date(2020, 1, n)

    lines = [
        (1, day(1), day(4), Decimal(5)),
        (1, day(4), day(6), Decimal(5)),  # takes over where the first one ends
        (1, day(10), day(11), None),
        (2, day(3), day(3), Decimal(1)),
        (2, day(5), day(2), Decimal(1)),
        (2, None, day(2), Decimal(1)),
        (2, day(5), None, Decimal(1)),
        (3, day(1), day(9), Decimal(2)),
        (3, day(3), day(5), Decimal(3)),
    ]
    table = spark.createDataFrame(lines, "suppkey long, shipdate date, receiptdate date, extendedprice decimal(15,2)")
    assert {tuple(r) for r in goods_in_transit(table).collect()} == {
        (1, day(1), day(5), 1, Decimal(5)),
        (1, day(10), day(10), 1, Decimal(0)),
        (3, day(1), day(2), 1, Decimal(2)),
        (3, day(3), day(4), 2, Decimal(5)),
        (3, day(5), day(8), 1, Decimal(2)),
    }
