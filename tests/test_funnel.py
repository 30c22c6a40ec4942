"""The funnel against a walk over each user's events in plain Python."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from tiermart.plans.funnel import user_funnel

START, DAY = datetime(2024, 3, 30), timedelta(hours=24)
SCHEMA = "user_id long, ts timestamp_ntz, event_type string"


def _walk(rows):
    """Every view tried with every later signup and purchase."""
    best = {}
    for user in {r[0] for r in rows if None not in r}:
        mine = [r[1:] for r in rows if r[0] == user and None not in r]
        reached = [(0, None)]
        for start in (t for t, kind in mine if kind == "view"):
            signups = [t for t, kind in mine if kind == "signup" and start < t <= start + DAY]
            bought = any(kind == "purchase" and s < t <= start + DAY for s in signups for t, kind in mine)
            reached.append((3 if bought else 2 if signups else 1, start))
        steps = max(n for n, _ in reached)
        best[user] = (steps, min((t for n, t in reached if n == steps), default=None) if steps else None)
    return best


def test_funnel_equals_a_walk(spark):
    draw = np.random.Generator(np.random.PCG64(8))
    kinds = ["view", "signup", "purchase", "click", "View", None]
    # Times in steps of four hours, so that many events share one; user 0 has a third of them.
    rows = [
        (int(max(0, draw.integers(-20, 40))), START + timedelta(hours=4 * int(draw.integers(0, 60))), kinds[draw.integers(0, 6)])
        for _ in range(500)
    ]
    rows += [rows[0], (None, START, "view"), (50, None, "view"), (51, START, "click")]
    rows += [(52, START, "view"), (52, START + DAY / 2, "signup"), (52, START + DAY, "purchase")]
    rows += [(53, START, "view"), (53, START + DAY / 2, "signup"), (53, START + DAY + timedelta(microseconds=1), "purchase")]
    rows += [(54, START, "view"), (54, START, "signup"), (54, START + timedelta(microseconds=1), "purchase")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.user_id: (r.steps, r.started_at) for r in user_funnel(table).collect()}
    assert got == _walk(rows)
    assert (got[52][0], got[53][0], got[54][0]) == (3, 2, 1)
    assert {steps for steps, _ in got.values()} == {0, 1, 2, 3}
    assert user_funnel(table.limit(0)).isEmpty()
