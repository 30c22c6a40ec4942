"""Visits found in a stream against a walk over each user's events, with late rows and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from tiermart.streaming.visits import VisitStream, visits

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = datetime(2024, 1, 1)


def _walk(rows):
    """Visits as sets of events, user by user in order of time."""
    out = set()
    for user in {r[2] for r in rows if r[2] is not None}:
        found = []
        for row in sorted((r for r in set(rows) if r[2] == user and r[1] is not None), key=lambda r: r[1]):
            if not found or row[1] > found[-1][-1][1] + timedelta(hours=6):
                found.append([])
            found[-1].append(row)
        out |= {(user, v[0][1], v[-1][1], len({r[0] for r in v}), len({r[0] for r in v if r[3] == "purchase"})) for v in found}
    return out


@pytest.fixture
def rows():
    draw = np.random.Generator(np.random.PCG64(6))
    kinds = ["view", "purchase", "Purchase", None]
    made = []
    for i in range(300):
        # One user has a third of all events.
        user = 1 if i % 3 == 0 else int(draw.integers(2, 9))
        made.append((i, START + timedelta(minutes=int(draw.integers(0, 9000))), user, kinds[i % 4]))
    made += [(900, START, 20, "view"), (901, START + timedelta(hours=6), 20, "view"), (901, START + timedelta(hours=12, microseconds=1), 20, "purchase")]
    made += [made[0], (902, None, 3, "view"), (903, START, None, "purchase"), (904, made[0][1], made[0][2], "purchase")]
    return sorted(made, key=lambda r: r[1] or START)


def _stream(spark, folder, **options):
    stream = VisitStream(spark, f"{folder}/out", **options)

    def arrive(rows):
        spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(f"{folder}/in")
        stream.start(spark.readStream.schema(SCHEMA).parquet(f"{folder}/in")).awaitTermination()

    return stream, arrive


def test_stream_and_batch_equal_a_walk(spark, tmp_path, rows):
    want = _walk(rows)
    assert {tuple(r) for r in visits(spark.createDataFrame(rows, SCHEMA)).collect()} == want
    stream, arrive = _stream(spark, tmp_path)
    for at in range(0, len(rows), 80):
        arrive(rows[at : at + 80])
    got = [tuple(r) for r in stream.current().collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {r.event_id for r in stream.unplaced().collect()} == {902, 903} and stream.late().isEmpty()


def test_a_replayed_batch_changes_nothing(spark, tmp_path, rows):
    stream = VisitStream(spark, str(tmp_path))
    batches = [spark.createDataFrame(part, SCHEMA) for part in (rows[:150], rows[150:])]
    for i in (0, 0, 1, 1):
        stream.apply(batches[i], i)
    got = [tuple(r) for r in stream.current().collect()]
    assert len(got) == len(set(got)) and set(got) == _walk(rows)


def test_events_that_come_too_late_are_kept_apart(spark, tmp_path):
    def event(i, hours):
        return (i, START + timedelta(hours=hours), 1, "view")

    stream, arrive = _stream(spark, tmp_path, lateness="INTERVAL 2 HOURS")
    arrive([event(1, 0), event(2, 20)])
    arrive([event(3, 5), event(4, 18), event(5, 21)])
    assert [r.event_id for r in stream.late().collect()] == [3]
    assert {tuple(r) for r in stream.current().collect()} == _walk([event(1, 0), event(4, 18), event(2, 20), event(5, 21)])
