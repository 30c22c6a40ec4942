"""Callers' columns survive, whatever they are called."""

from __future__ import annotations

from collections import Counter

from tiermart.llm.mixing import mixed_documents
from tiermart.llm.near_duplicates import one_of_each
from tiermart.llm.repeated_lines import without_repeated_lines
from tiermart.llm.sharding import shard_rows

#: Names that the operators use for columns of their own.
NAMES = "copy copies taken_id text_key kept_id kept_key repeated of_doc of_text part one first second start ends lane of_group size key row label".split()


def test_columns_with_the_names_of_inner_ones_survive(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(6)]
    rows = [(i, t, "s", *(f"{name}-{i}" for name in NAMES)) for i, t in enumerate([*texts, texts[0]])]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in NAMES)]))
    mixed = Counter(map(tuple, mixed_documents(table).collect()))
    assert set(mixed) <= set(rows) and 9 <= sum(mixed.values()) <= 12
    assert sorted(map(tuple, one_of_each(table).collect())) == rows[:-1]
    cleaned = without_repeated_lines(table)
    assert cleaned.columns == [*table.columns, "removed_lines"]
    assert sorted((r[0], *tuple(r)[2:-1]) for r in cleaned.collect()) == [(r[0], *r[2:]) for r in rows]
    placed = shard_rows(table, ["doc_id", "part"], shards=2)
    assert placed.columns == [*table.columns, "shard", "slot"]
    assert sorted(tuple(r)[:-2] for r in placed.collect()) == rows
