"""Exclusive creates: of many racing writers exactly one wins."""

from __future__ import annotations

import threading

from tiermart.sources.storage import create_exclusive, read_text


def test_one_of_many_racing_creates_wins(spark, tmp_path):
    path = str(tmp_path / "records" / "2026-01-01-00-00.json")
    results = [None] * 8
    barrier = threading.Barrier(8)

    def go(i):
        barrier.wait()
        results[i] = create_exclusive(spark, path, f"writer {i}".encode())

    threads = [threading.Thread(target=go, args=(i,)) for i in range(8)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert results.count(True) == 1
    assert read_text(spark, path) == f"writer {results.index(True)}"
