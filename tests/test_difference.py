"""Differences of tables with repeated rows."""

from __future__ import annotations

from collections import Counter

from tiermart.operators.difference import apply_difference, row_difference

SCHEMA = "k long, name string"


def test_the_difference_leads_from_one_delivery_to_the_other(spark):
    old = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "x"), (None, ""), (5, "same")]
    new = [(1, "a"), (1, "b"), (1, "B"), (2, None), (4, "y"), (4, "y"), (None, None), (5, "same")]
    before, after = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    found = row_difference(before, after, "k")
    assert {tuple(r) for r in found.collect()} == {
        (1, "a", "changed", -1),
        (1, "B", "changed", 1),
        (2, None, "changed", -1),
        (3, "x", "removed", -1),
        (4, "y", "added", 2),
        (None, "", "changed", -1),
        (None, None, "changed", 1),
    }
    assert Counter(map(tuple, apply_difference(before, found).collect())) == Counter(new)
    assert row_difference(before, before, "k").isEmpty()
    assert Counter(map(tuple, apply_difference(before.limit(0), row_difference(before.limit(0), after, "k")).collect())) == Counter(new)
