"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import re

import pytest

from tiermart.llm import term_search
from tiermart.llm.term_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
TEXTS = [
    "The cat sat. The CAT ran!",
    "catalog of cats, cat_cat",
    "Über uns: Ärger 42 cat42",
    None,
    "",
    "?!_\x00\x7f",
    "a b a b a",
    "b b",
    "the " * 400 + "cat",
    *(f"number {i % 7} the" for i in range(60)),
]
ITEMS = [(1, "Cat, the; cat"), (2, "über 42"), (3, None), (4, "..."), (5, "absent words"), (6, "a b"), (6, "number"), (None, "Ärger"), (7, "THE")]


def _expected(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    found = [TERM.findall((r[1] or "").translate(LOWER)) for r in rows]
    total, written = sum(map(bool, found)), sum(map(len, found))
    wanted: dict[int | None, set[str]] = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = set()
    for item, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in f for f in found) + 1))) for t in terms}
        scored = []
        for row, terms_of in zip(rows, found, strict=True):
            m = 10 + 90 * len(terms_of) * total // written
            score = sum(weight[t] * (10**9 * terms_of.count(t) // (1000 * terms_of.count(t) + 8 * m)) for t in terms)
            if score > 0:
                scored.append((-score, row[0] is not None, row[0] or 0, row[0]))
        out |= {(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:10], 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_ranks_and_scores_equal_a_plain_search(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(term_search, "LINKS_PER_SCAN", 4)
        monkeypatch.setattr(term_search, "SCORES", 5)
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "a cat", "x", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, term string, rank string")
    items = spark.createDataFrame([(*i, "z") for i in ITEMS], "item_id long, text string, terms string")
    assert {tuple(r) for r in ranked_documents(documents, items).collect()} == _expected(rows, ITEMS)


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([(1, "cat")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert ranked_documents(documents.limit(0), items).count() == 0
    assert ranked_documents(documents, items.limit(0)).count() == 0
