"""The similarity join against a comparison of all pairs of sets."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tiermart.llm import jaccard_join
from tiermart.llm.jaccard_join import least_shared, overlapping_documents, prefix_length

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _text(draw, words: int) -> list[str]:
    return [str(w) for w in draw.integers(0, 5000, words)]


def _rows() -> list[tuple]:
    """Copies with ever more changes, texts made of common passages, and odd ones."""
    draw = np.random.Generator(np.random.PCG64(5))
    texts: list[str | None] = []
    for words in (6, 40, 120, 300):
        first = _text(draw, words)
        for changes in (0, 0, 1, 2, 3, 5, 8, 12):
            copy = list(first)
            for at in draw.integers(0, words, changes):
                copy[at] = f"x{draw.integers(0, 10**6)}"
            texts.append(" ".join(copy))
    passages = [_text(draw, 25) for _ in range(6)]
    texts += [" ".join(w for p in draw.permutation(6)[:4] for w in passages[p]) for _ in range(60)]
    texts += [texts[0].upper(), None, "", " \n\t", "one", "One", "one two three four", "é " * 50, " ".join(_text(draw, 30_000))]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[-4], (None, texts[9], "a", "b"), (None, "nothing like it", "a", "b")]


def _components(rows: list[tuple]) -> Counter:
    sets = []
    for row in rows:
        found = WORD.findall((row[1] or "").translate(LOWER))
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and label[i] != label[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    least: dict[int, int] = {}
    for row, x in zip(rows, label, strict=True):
        if row[0] is not None:
            least[x] = min(least.get(x, row[0]), row[0])
    return Counter((row[0], len(s), least.get(x)) for row, s, x in zip(rows, sets, label, strict=True))


def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = _rows()
    want = _components(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, run string, component_id string")
    assert Counter(map(tuple, overlapping_documents(table).collect())) == want
    # Many small bundles and blocks, and lists that are compared in several groups.
    for name, size in (("BUNDLE", 20_000), ("BLOCK", 30_000), ("MEMBERS", 7)):
        monkeypatch.setattr(jaccard_join, name, size)
    assert Counter(map(tuple, overlapping_documents(table.repartition(5)).collect())) == want


def test_similar_sets_share_what_their_prefixes_ask_for():
    assert [least_shared(n) for n in (1, 4, 5, 6, 100)] == [1, 4, 4, 5, 80]
    # Where the rarest runs are common already, asking for more of them saves comparisons.
    assert prefix_length(300, np.full(300, 50)) > prefix_length(300, np.repeat([1, 50], [60, 240])) >= 1


def test_an_empty_table_gives_no_rows(spark):
    assert overlapping_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
