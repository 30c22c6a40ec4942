"""The mix of sources with very different sizes."""

from __future__ import annotations

import heapq

from tiermart.llm.mixing import apportion, mix_sources


def test_blocks_go_to_the_highest_quotients():
    targets = {"a": 700.0, "b": 41.5, "c": 0.0, None: 9.25}
    for blocks in (1, 2, 7, 500):
        queue = [(-t, i, s, 1) for i, (s, t) in enumerate(targets.items()) if t]
        heapq.heapify(queue)
        want = [dict.fromkeys(targets, 0) for _ in range(3)]
        for n in range(blocks):
            _, i, s, divisor = heapq.heappop(queue)
            want[n * 3 // blocks][s] += 1
            heapq.heappush(queue, (-targets[s] / (divisor + 2), i, s, divisor + 2))
        assert apportion(targets, blocks, 3) == want


def test_a_rare_source_gets_its_target(spark):
    rows = [(i, "common " * 50_000, f"s{i % 4}") for i in range(40)] + [(40, "rare " * 50, "tiny")]
    taken = {r.doc_id: r.taken for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert taken[40] == 100
