"""The divergence of sources against sums over all terms of each language."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa

from tiermart.llm import source_divergence as module
from tiermart.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _rows() -> list[tuple]:
    draw = np.random.Generator(np.random.PCG64(8))
    words = ["The", "cat", "Ärger", "über uns", "don't", "x1y", "日本", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = []
    for i in range(240):
        lang, source = [("en", "a"), ("en", "b"), ("en", None), ("de", "a"), ("de", "é"), (None, "b")][i % 6]
        chosen = draw.choice(words[(i % 3) * 4 :], draw.integers(0, 40))
        rows.append((lang, source, " ".join(chosen)))
    # A source without terms, a language that keeps none, and one with a single source.
    rows += [("en", "mute", None), ("en", "mute", "12 !"), ("fr", "a", "mot"), ("fr", "b", None), *[("it", "a", "ciao")] * 12]
    return [*rows, rows[0]]


def _ranked(values: dict[str, int]) -> list[tuple[str, int, int]]:
    order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
    return [(item, value, rank) for rank, (item, value) in enumerate(order, 1)]


def _expected(rows: list[tuple]) -> set[tuple]:
    out = set()
    plain = sorted((a or "", b or "", c or "") for a, b, c in rows)
    for lang, of_lang in groupby(plain, lambda r: r[0]):
        found = [(source, TERM.findall(text.translate(LOWER))) for _, source, text in of_lang]
        held = Counter(t for _, terms in found for t in set(terms))
        kept = {t for t, n in held.items() if n >= 10}
        counts = {source: Counter() for source, _ in found}
        for source, terms in found:
            counts[source].update(t for t in terms if t in kept)
        total = sum(counts.values(), Counter())

        def shares(count: Counter) -> dict[str, int]:
            return {t: 1 + 10**9 * (count[t] + 2) // (sum(count.values()) + 2 * len(kept)) for t in kept}

        def distance(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        of, q = {source: shares(count) for source, count in counts.items()}, shares(total)
        for source, p in of.items():
            pairs = {other: sum(distance(p[t], of[other][t]) for t in kept) for other in of if other != source}
            telling = {t: distance(p[t], q[t]) for t in kept if counts[source][t] and p[t] > q[t]}
            out |= {(lang, source, "pair", *r) for r in _ranked(pairs)} | {(lang, source, "term", *r) for r in _ranked(telling)[:10]}
    return out


def test_values_and_ranks_equal_plain_sums(spark):
    rows = _rows()
    table = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, source string, text string, n long, term string")
    got = source_divergence(table).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _expected(rows)


def test_a_task_passes_on_its_counts_before_they_grow_too_many(monkeypatch):
    batches = [pa.RecordBatch.from_pydict({"lang": ["en", "en"], "source": ["a", "b"], "text": [f"One one t{chr(97 + i)}", "x"]}) for i in range(4)]
    whole = pa.Table.from_batches(module._term_counts(batches))
    monkeypatch.setattr(module, "ENTRIES", 3)
    parts = pa.Table.from_batches(module._term_counts(batches))
    assert len(parts) > len(whole)
    summed = parts.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("documents", "sum")])
    assert {tuple(r.values()) for r in summed.to_pylist()} == {tuple(r.values()) for r in whole.to_pylist()}


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
