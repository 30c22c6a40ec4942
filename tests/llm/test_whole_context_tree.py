"""Scores from a context tree that is spread over blocks."""

from __future__ import annotations

import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tiermart.llm import context_tree
from tiermart.llm.context_tree import DEPTH, ContextTree, byte_strings, score_texts
from tiermart.llm.text import text_bytes


def test_scores_use_every_string(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "BUNDLE", 300_000)
    draw = np.random.Generator(np.random.PCG64(9))
    texts = ["".join(draw.choice(list("abcdefghijklmnop "), 100_000)) for _ in range(12)]
    strings, rows = byte_strings(*text_bytes(pa.array(texts)))
    trained = np.array([zlib.crc32(str(i).encode()) % 5 != 1 for i in range(12)])
    tables = [np.unique(strings[trained[rows]] & np.uint64((1 << 8 * (d + 1)) - 1), return_counts=True) for d in range(DEPTH + 1)]
    assert len(tables[-1][0]) > 1 << 19
    want = np.bincount(rows, ContextTree.build(tables)._decide(strings))
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert np.allclose([got[i] for i in range(12)], want, rtol=1e-6)


def _bundle(n_texts, n_words):
    draw = np.random.Generator(np.random.PCG64(5))
    words = ["".join(draw.choice(list("aeinorstl"), k)) for k in draw.integers(2, 9, 400)]
    texts = [" ".join(draw.choice(words, n_words)) for _ in range(n_texts)]
    return pa.table({"doc_id": range(n_texts), "text": texts, "held_out": [False] * n_texts, "bundle": [0] * n_texts})


def _peak(run):
    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_bundle_is_read_in_little_memory():
    bundle = _bundle(80, 20_000)
    counted, counting = _peak(lambda: pa.Table.from_batches(list(context_tree._string_counts(bundle.to_batches()))))
    asked, asking = _peak(lambda: context_tree._questions(1)(bundle))
    assert max(counting, asking) < 80_000_000
    top = SimpleNamespace(value=context_tree.ContextTree.mixed([np.zeros(0, np.uint64)] * 3, [np.zeros((2, 0))] * 3, np.zeros(0), None))
    answered = context_tree._answers(top)(asked, counted.slice(0, 0))
    scored, scoring = _peak(lambda: context_tree._scores(1, 80, 0, 80)(bundle, answered))
    assert scored.num_rows == 80
    assert scoring < 80_000_000


def test_pieces_of_a_block_give_what_the_whole_gives(monkeypatch):
    bundle = _bundle(3, 2_000)
    counted = pa.Table.from_batches(list(context_tree._string_counts(bundle.slice(0, 2).to_batches())))
    asked = context_tree._questions(1)(bundle)
    strings, n = counted.column("string").to_numpy().view(np.uint64), counted.column("n").to_numpy()
    tables = [context_tree._sums(strings & np.uint64((1 << 8 * (d + 1)) - 1), n) for d in range(context_tree.TOP + 1)]
    top = SimpleNamespace(value=ContextTree.build([(found, total.astype(np.int64)) for found, total in tables]))

    def results():
        weights = context_tree._branch_weights(counted).group_by("node").aggregate([(c, "sum") for c in ("zeros", "ones", "below")]).sort_by("node")
        return [c.to_numpy() for c in weights.columns], np.frombuffer(context_tree._answers(top)(asked, counted).column("logs")[0].as_py(), np.float32)

    whole, logs = results()
    monkeypatch.setattr(context_tree, "PIECE", 100)
    assert len(list(context_tree._pieces(strings))) > 10
    parts, part_logs = results()
    assert all(np.allclose(a, b) for a, b in zip(whole, parts, strict=True))
    assert np.array_equal(logs, part_logs)
