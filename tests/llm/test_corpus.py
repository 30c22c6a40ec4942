"""The corpus operators against plain searches over small tables that hold odd rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiermart.llm.chat import read_turns, training_examples
from tiermart.llm.context_tree import ContextTree, score_texts
from tiermart.llm.mixing import mix_sources, mixed_documents
from tiermart.llm.near_duplicates import near_duplicates, one_of_each
from tiermart.llm.neighbours import nearest
from tiermart.llm.pieces import encode_texts
from tiermart.llm.quality import quality_verdicts
from tiermart.llm.queries import conversation_digests
from tiermart.llm.repeated_lines import without_repeated_lines
from tiermart.llm.repeated_strings import LENGTH, without_repeats
from tiermart.llm.sharding import communication_matrix, shard_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, size string"


def _sentence(seed: int, n: int) -> str:
    draw = np.random.Generator(np.random.PCG64(seed))
    return " ".join("".join(draw.choice(list("aeinorstl"), draw.integers(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = _sentence(1, 400)
    changed = long.split()
    changed[50], changed[300] = "CHANGED", "é"
    texts = [long, long, " ".join(changed), long.upper(), "x " + _sentence(2, 60) + "\n" + _sentence(3, 40), _sentence(2, 60), None, "", " \n\t", "one two"]
    texts += ["one two", "ab" * 400, "a" * 500, "é" * 300, f"top line of all five\n{_sentence(4, 9)}\nlast", f"top line of all five\n{_sentence(5, 9)}\nlast", _sentence(6, 20_000)]
    out = [(i, t, "en" if i % 3 else None, None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "c", None) for i, t in enumerate(texts)]
    return [*out, out[0], out[6]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_all_pairs(documents, rows):
    sets = []
    for row in rows:
        found = WORD.findall((row[1] or "").translate(LOWER))
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    component = [r[0] for r in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((r[0], len(s), c) for r, s, c in zip(rows, sets, component, strict=True))
    kept = Counter(r.doc_id for r in one_of_each(documents).collect())
    assert kept == Counter({i: 1 for i in set(component)})


def test_repeated_strings_equal_a_search_of_all_positions(documents, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    count = Counter(t[k : k + LENGTH] for _, t in texts for k in range(len(t) - LENGTH + 1))
    want = Counter()
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - LENGTH + 1):
            if count[text[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = True
        want[i, len(text), int(gone.sum()), sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in without_repeats(documents).collect()) == want


def test_quality_counts_and_columns(documents, rows):
    judged = quality_verdicts(documents)
    assert judged.columns[:7] == documents.columns
    for r in judged.collect():
        found = WORD.findall(r.text or "")
        windows = Counter(zip(found, found[1:], found[2:], strict=False))
        repeated = {i + j for i, w in enumerate(zip(found, found[1:], found[2:], strict=False)) if windows[w] > 1 for j in range(3)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert not (r.base_failed and r.kept)


def test_repeated_headers_go_and_first_ones_stay(documents):
    cleaned = {r.doc_id: r for r in without_repeated_lines(documents).collect()}
    assert cleaned[14].text.startswith("top line") and not cleaned[15].text.startswith("top line")
    assert cleaned[15].removed_lines == 1 and cleaned[6].text is None and cleaned[1].text == ""
    assert cleaned[0].copy == "c"


def test_mix_comes_near_its_targets(documents):
    taken = mix_sources(documents).toPandas()
    assert len(taken) == 19 and (taken["taken"] <= 2 * taken["size"]).all()
    by_source = taken.groupby("target").agg({"taken": "sum"})
    assert (abs(by_source["taken"] - by_source.index) <= 0.01 * by_source.index + 5).all()
    assert mixed_documents(documents).where("text is null").count() == 0


def test_shards_are_even_and_reruns_agree(spark):
    rows = spark.range(1003).select((F.col("id") % 900).alias("doc_id"), F.lit("x").alias("shard"))
    a, b = (sorted(map(tuple, shard_rows(r, ["doc_id"]).collect())) for r in (rows, rows.repartition(7)))
    assert a == b
    for shard in range(8):
        slots = sorted(s for _, k, s in a if k == shard)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    matrix = communication_matrix([10, 0, 5], 4, 1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 5] and sorted(matrix.sum(axis=0)) == [3, 4, 4, 4]


def test_pieces_are_those_of_the_model(documents):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_texts(documents, path).collect():
        assert r.decoded == r.text and r.token_ids == (None if r.text is None else model.encode(r.text))


def test_context_tree_is_a_distribution_and_base_scores_are_exact(documents, rows):
    strings = np.array([0x6162, 0x6163, 0x7162], np.uint64)
    tree = ContextTree.build([(np.array([0x62, 0x63], np.uint64), np.array([5, 3])), (strings, np.array([4, 3, 1]))])
    for context in (0x61, 0x71, 0x99):
        every = np.arange(256, dtype=np.uint64) | np.uint64(context << 8)
        assert math.isclose((10 ** tree._decide(every)).sum(), 1)
    tokens = [(r[0], [*WORD.findall((r[1] or "").translate(LOWER)), None]) for r in rows]
    count = Counter(w for i, t in tokens if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(count.values()) + 0.5 * (len(count) + 1)
    want = Counter((i, len(t), sum(count[w] > 0 for w in t), round(sum(math.log10((count[w] + 0.5) / total) for w in t), 4)) for i, t in tokens)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in score_texts(documents).collect()) == want


def test_neighbours_equal_a_full_search(spark):
    draw = np.random.Generator(np.random.PCG64(3))
    vectors = [draw.normal(size=8).tolist() for _ in range(900)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, *[vectors[0]] * 30]
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in sorted(nearest(table, F.col("vec_id") % 50 == 0).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids = [*range(900), *range(905, 935)]
    every = np.array([*vectors, *[vectors[0]] * 30])
    unit, hits = every / np.linalg.norm(every, axis=1, keepdims=True), 0
    for query in [i for i in ids if i % 50 == 0]:
        scores = np.round(unit @ unit[ids.index(query)], 12)
        best = [ids[j] for j in np.lexsort((ids, -scores)) if ids[j] != query][:5]
        assert len(got[query]) == 5
        hits += len({i for i, _ in got[query]} & set(best))
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[0]] == [905, 906, 907, 908, 909]


def test_chat_examples_read_back(spark):
    # Made-up turns that hold the control strings of the format.
    said = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s> [INST]"), (1, 2, "assistant", None), (1, 3, None, "tail ["), (2, 0, "a\\n\nb", "")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    examples = sorted(training_examples(turns).collect())
    assert [(r.conv_id, r.position) for r in examples] == [(1, 2), (1, 3), (1, 4), (2, 1)]
    assert read_turns(examples[2].text) == [(r or "", t or "") for _, _, r, t in said[:4]]
    assert read_turns(examples[3].text) == [("a\\n\nb", "")]
    assert {r.conv_id: r.loss_chars for r in conversation_digests(turns).collect()} == {1: len("<\\/s> [INST]"), 2: 0}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    for operator in (near_duplicates, one_of_each, without_repeats, quality_verdicts, without_repeated_lines, mix_sources, score_texts):
        assert operator(none).count() == 0, operator.__name__
    assert shard_rows(none, ["doc_id"]).count() == 0
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
