"""Quality rules: counts of each text, and its divergence from its language.

The corpus itself supplies the references. For each language the texts that pass the base
rules are averaged into two histograms: character classes, and common words (the words
with at least `COMMON` of the running text; all others share one bin). A text is kept if
both of its own histograms stay near those of its language by Jensen-Shannon distance.
Short texts differ from any reference by chance, so each distance is only judged from a
minimum length on and its limit allows for the spread that the length brings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.text import BASE, LOWER, Spans, mix, per_row, runs, sequence_names, slices, span_names, text_bytes, words

MIN_WORDS = 50
#: Percent of the words that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: Least share of a language's running words that makes a word common.
COMMON = 0.004
WORD_BINS = 4096
#: Fewest words for judging the common words, and the greatest distances.
WORDS_JUDGED = 50
CLASS_LIMIT, WORD_LIMIT = 0.28, 0.25
#: Reference texts that a language needs; texts of rarer ones are judged by the base rules alone.
REFERENCE_TEXTS = 20

#: Lower case, capitals, digits, spaces, line breaks, punctuation, symbols, controls, then characters of 2, 3 and 4 bytes.
CLASSES = 11
CLASS = np.full(256, 7)
CLASS[33:127] = 6
CLASS[97:123], CLASS[65:91], CLASS[48:58], CLASS[32], CLASS[10] = 0, 1, 2, 3, 4
CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 5
CLASS[128:192], CLASS[192:224], CLASS[224:240], CLASS[240:] = CLASSES, 8, 9, 10
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


class Measured(NamedTuple):
    """Counts of each text of a slice, and its histograms."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    base_failed: np.ndarray
    classes: np.ndarray
    bins: np.ndarray
    spans: Spans


def measure(column: pa.Array) -> Measured:
    """Count words, symbols, repeated lines and repeated words of every text."""
    data, offsets = text_bytes(column)
    n, row_of = len(column), np.repeat(np.arange(len(column)), np.diff(offsets))
    spans = words(data, offsets)
    names = span_names(data, spans.start, spans.end)
    n_words = per_row(np.ones(len(names)), spans.row, n)
    characters = np.cumsum(np.append(0, (data & 0xC0) != 0x80))
    word_chars = per_row(characters[spans.end] - characters[spans.start], spans.row, n)

    lines = runs(data != 10, offsets)
    lettered = np.isin(np.arange(len(lines.start)), np.searchsorted(lines.start, spans.start, "right") - 1)
    lines = Spans(*(part[lettered] for part in lines))
    _, first = np.unique(mix(span_names(data, lines.start, lines.end) + lines.row.astype(np.uint64) * BASE), return_index=True)
    again = np.ones(len(lines.start))
    again[first] = 0

    windows = sequence_names(names, 3)
    whole = np.flatnonzero(spans.row[: len(windows)] == spans.row[2:]) if len(windows) else np.zeros(0, int)
    _, kind, count = np.unique(mix(windows[whole] + spans.row[whole].astype(np.uint64) * BASE), return_inverse=True, return_counts=True)
    twice = whole[count[kind] > 1]
    repeated = np.zeros(len(names))
    for i in range(3):
        repeated[twice + i] = 1
    n_repeat = per_row(repeated, spans.row, n)

    classes = np.bincount(row_of * (CLASSES + 1) + CLASS[data], minlength=n * (CLASSES + 1)).reshape(n, -1)[:, :CLASSES]
    lower = span_names(LOWER[data], spans.start, spans.end)
    return Measured(
        n_words,
        word_chars,
        per_row(SYMBOL[data], row_of, n),
        per_row(again, lines.row, n),
        n_repeat,
        (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED * n_words),
        classes,
        (lower % np.uint64(WORD_BINS)).astype(np.int64),
        spans,
    )


def _reference_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, the sums of its texts' histograms; one row for each bin in use."""
    sums: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        got = measure(batch.column("text"))
        good = ~got.base_failed
        languages = np.array(batch.column("lang").to_pylist(), object)
        classes = got.classes / np.maximum(1, got.classes.sum(axis=1, keepdims=True))
        for language in {x for x in languages[good] if x is not None}:
            chosen = good & (languages == language)
            weights = np.where(chosen, 1 / np.maximum(1, got.n_words), 0)[got.spans.row]
            total = sums.setdefault(language, np.zeros(1 + CLASSES + WORD_BINS))
            total += np.concatenate([[chosen.sum()], classes[chosen].sum(axis=0), np.bincount(got.bins, weights, WORD_BINS)])
    for language, total in sums.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(total[used])], names=["lang", "bin", "total"])


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language: shares of the character classes, its common words' bins, and their shares.

    What comes to the driver is a few hundred numbers for each language.
    """
    sums = documents.select("lang", "text").mapInArrow(_reference_sums, "lang string, bin long, total double").groupBy("lang", "bin").agg(F.sum("total").alias("total"))
    texts = sums.where("bin = 0").select("lang", F.col("total").alias("texts")).where(F.col("texts") >= REFERENCE_TEXTS)
    shares = sums.join(texts, "lang").select("lang", "bin", (F.col("total") / F.col("texts")).alias("share"))
    found: dict[str, dict[int, float]] = {}
    for row in shares.where((F.col("bin") <= CLASSES) | (F.col("share") >= COMMON)).orderBy("lang", "bin").collect():
        found.setdefault(row["lang"], {})[row["bin"]] = row["share"]
    references = {}
    for language, share in found.items():
        common = np.array([b for b in share if b > CLASSES], int)
        references[language] = (np.array([share.get(i + 1, 0.0) for i in range(CLASSES)]), common - CLASSES - 1, np.array([share[b] for b in common]))
    return references


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of counts from the reference shares."""
    p = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    q = np.broadcast_to(reference / max(reference.sum(), 1e-12), p.shape)
    m = np.maximum((p + q) / 2, 1e-300)
    parts = np.where(p > 0, p * np.log2(np.maximum(p, 1e-300) / m), 0) + np.where(q > 0, q * np.log2(np.maximum(q, 1e-300) / m), 0)
    return np.sqrt(np.maximum(0, parts.sum(axis=1) / 2))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Add the counts, `base_failed`, both distances and `kept` to `documents` (text, lang).

    Rows and their other columns stay as they are; columns of the added names are replaced.
    Null and empty texts have no words and fail the base rules. A text is only held against
    the reference of its own language, or the nearest one if its language is null. Without
    such a reference the distances are null and the base rules decide alone.
    """
    references = language_references(documents)
    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, class_distance double, word_distance double, kept boolean"
    kept = documents.drop(*(part.split()[0] for part in added.split(", ")))
    names = kept.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            got, n = measure(batch.column("text")), batch.num_rows
            languages = np.array(batch.column("lang").to_pylist(), object)
            best = np.full((2, n), np.inf)
            for language, (classes, common, shares) in references.items():
                place = np.full(WORD_BINS, len(common))
                place[common] = np.arange(len(common))
                counts = np.bincount(got.spans.row * (len(common) + 1) + place[got.bins], minlength=n * (len(common) + 1)).reshape(n, -1)
                own = np.stack([distance(got.classes, classes), distance(counts, np.append(shares, max(0, 1 - shares.sum())))])
                # What the length alone brings, in squared distance.
                own[1] = np.sqrt(np.maximum(0, own[1] ** 2 - len(common) / (8 * np.log(2) * np.maximum(1, got.n_words))))
                known = np.array([x == language for x in languages])
                open_to_all = np.array([x is None for x in languages])
                best = np.where(known | (open_to_all & (own.sum(axis=0) < best.sum(axis=0))), own, best)
            near = (best[0] <= CLASS_LIMIT) & ((best[1] <= WORD_LIMIT) | (got.n_words < WORDS_JUDGED))
            verdict = ~got.base_failed & (near | np.isinf(best[0]))
            distances = [pa.array(d, mask=np.isinf(d)) for d in best]
            columns = [batch.column(c) for c in names] + [pa.array(c) for c in got[:6]] + distances + [pa.array(verdict)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *(part.split()[0] for part in added.split(", "))])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(judge, f"{fields}, {added}")
