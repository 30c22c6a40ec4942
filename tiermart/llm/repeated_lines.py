"""Removal of repeated runs of lines by winnowing.

A text is the sequence of its lines that hold a word, between a start and an end mark, so
that a header or footer which many texts share is a run too. Each window of `WINDOW`
neighbours selects its least line name, which guarantees that two texts with a run of that
length in common have selected the same line in it. Selected lines are joined across the
corpus; one that no other text has selected is done. At the others the match is
extended to both sides: every window around the line is named by its content, and the name's
first place in the corpus keeps its lines. Later places lose theirs. A long line is a passage
by itself: it is also a window of its own, whatever its neighbours are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.storage import checkpointed
from tiermart.llm.text import Spans, per_row, runs, sequence_names, slices, span_names, text_bytes, words
from tiermart.operators.skew import skew_safe_join

#: Neighbouring lines (or marks) that a repeated run has at least, and words in them.
WINDOW, MIN_WORDS = 2, 5
#: Words that make a single line a run.
LONG_LINE = 50
#: The marks have the greatest names, so that no window selects them before a line.
START, END = np.uint64(2**64 - 2), np.uint64(2**64 - 1)


def _selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each selected line its name and the windows that selected it."""
    for batch in slices(batches, "text"):
        n = batch.num_rows
        data, offsets = text_bytes(batch.column("text"))
        found, lines = words(data, offsets), runs(data != 10, offsets)
        held = per_row(np.ones(len(found.start)), np.searchsorted(lines.start, found.start, "right") - 1, len(lines.start))
        lines, held = Spans(*(part[held > 0] for part in lines)), held[held > 0]
        first = np.searchsorted(lines.row, np.arange(n)) + 2 * np.arange(n)
        place = np.arange(len(lines.row)) + 2 * lines.row + 1
        names, counts, row = np.full(len(held) + 2 * n, END), np.zeros(len(held) + 2 * n, int), np.repeat(np.arange(n), 2 + per_row(np.ones(len(held)), lines.row, n))
        names[first], names[place], counts[place] = START, span_names(data, lines.start, lines.end), held

        size = max(0, len(names) - WINDOW + 1)
        options = np.stack([names[i : i + size] for i in range(WINDOW)])
        least = options.argmin(axis=0) + np.arange(size)
        enough = np.sum([counts[i : i + size] for i in range(WINDOW)], axis=0) >= MIN_WORDS
        chosen, long = np.flatnonzero((row[:size] == row[WINDOW - 1 :]) & enough), np.flatnonzero(counts >= LONG_LINE)
        if not len(chosen):
            continue
        line, at = np.append(least[chosen], long), np.append(chosen, long)
        named = np.append(sequence_names(names, WINDOW)[chosen], sequence_names(names, 1)[long])
        width = np.repeat([WINDOW, 1], [len(chosen), len(long)]).astype(np.int32)
        order = np.argsort(line, kind="stable")
        line, at, named, width = line[order], at[order], named[order], width[order]
        begins = np.flatnonzero(np.append(True, np.diff(line) != 0))
        windows = pa.StructArray.from_arrays(
            [pa.array((at - first[row[at]]).astype(np.int32)), pa.array(width), pa.array(named.view(np.int64))], names=["at", "width", "name"]
        )
        own = pa.array(row[line[begins]])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(own),
                batch.column("text_key").take(own),
                pa.array(names[line[begins]].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.append(begins, len(line)).astype(np.int32)), windows),
            ],
            names=["doc_id", "text_key", "line", "windows"],
        )


def _without(text: str, windows: list[dict[str, int]]) -> str:
    """The text without the lines that the windows cover."""
    covered = {window["at"] + i for window in windows for i in range(window["width"])}
    kept, place = [], 0
    for line in text.split("\n"):
        # The separators of words are the ASCII ones only.
        held = bool(line.strip(" \t\v\f\r"))
        place += held
        if not held or place not in covered:
            kept.append(line)
    return "\n".join(kept)


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """`documents` (doc_id, text) with the repeated lines taken out of `text`.

    A line goes if it lies in `WINDOW` neighbouring lines, with `MIN_WORDS` words or more,
    that also stand earlier in the corpus: in a text of smaller doc_id, or further up in
    the same text. A line of `LONG_LINE` words or more goes if it stands earlier itself. The start and the end of a text count as neighbours. Rows are never
    dropped: a text that repeats others throughout becomes empty or keeps its blank lines.
    Null texts stay null. Repeated rows (same id and text) are one text here and keep the
    same lines. `removed_lines` tells how many went. Other columns are carried along.
    """
    keyed = documents.drop("removed_lines").withColumn("__key", F.xxhash64("text"))
    windows = "array<struct<at: int, width: int, name: long>>"
    selected = checkpointed(keyed.select("doc_id", F.col("__key").alias("text_key"), "text").mapInArrow(_selected, f"doc_id long, text_key long, line long, windows {windows}"))
    met = selected.groupBy("line").agg(F.count("*").alias("met")).where("met > 1").select(F.col("line").alias("of_line"))
    extended = checkpointed(skew_safe_join(selected, met, ["line"], ["of_line"], "inner").select("doc_id", "text_key", F.inline("windows")))
    place = F.struct("doc_id", "text_key", "at")
    firsts = extended.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select(F.col("name").alias("of_name"), "first")
    later = skew_safe_join(extended, firsts, ["name"], ["of_name"], "inner").where(~place.eqNullSafe(F.col("first")))
    by_text = later.groupBy(F.col("doc_id").alias("__of_doc"), F.col("text_key").alias("__of_key")).agg(F.collect_set(F.struct("at", "width")).alias("__repeated"))
    joined = keyed.join(by_text, F.col("doc_id").eqNullSafe(F.col("__of_doc")) & (F.col("__key") == F.col("__of_key")), "left")
    names = [c for c in documents.columns if c != "removed_lines"]
    joined = joined.select(*(F.col(f"`{c}`") for c in names), "__repeated")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "text"):
                texts, repeated = part.column("text").to_pylist(), part.column("__repeated").to_pylist()
                cleaned = [_without(t, r) if r else t for t, r in zip(texts, repeated, strict=True)]
                removed = [(t or "").count("\n") - (c or "").count("\n") + bool(t and not c) for t, c in zip(texts, cleaned, strict=True)]
                columns = [pa.array(cleaned, pa.string()) if c == "text" else part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], names=[*names, "removed_lines"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields[:-1])
    return joined.mapInArrow(clean, f"{fields}, removed_lines long")
