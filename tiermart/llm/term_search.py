"""Ranked search for the documents that resemble given items, by scanning the texts.

All terms of the items form one Aho-Corasick automaton, which is broadcast. Texts are
normalised so that a blank stands before and after every term, and so does each term in the
automaton: only whole terms match. One pass over a text finds every occurrence of every
term, and the automaton's outputs lead to the items, so no index of the documents is built.

The texts are scanned twice: first for the number of documents that hold each term and the
corpus totals, then for the scores. Each task keeps its best documents per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm.text import slices

#: Documents returned for each item.
BEST = 10
#: Pairs of item and term that one scan looks for; larger sets of items take several scans.
LINKS_PER_SCAN = 2_000_000
#: Scores that are held at once: documents of a block times items.
SCORES = 2_000_000
#: Letters and digits in lower case, bytes of other alphabets as they are, and blanks for the rest.
WRITTEN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


class Terms:
    """The terms of a set of items: an automaton that numbers them, and the items that hold each."""

    def __init__(self, items: dict[int, list[str]]):
        held: dict[str, list[int]] = {}
        for item, terms in items.items():
            for term in terms:
                held.setdefault(term, []).append(item)
        self.count, self.items = len(held), len(items)
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(held):
            self.automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
        self.automaton.make_automaton()
        self.first = np.cumsum([0, *map(len, held.values())])
        self.holders = np.array([item for items in held.values() for item in items], np.int64)

    def occurrences(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of each text, and (text, term, occurrences) for the terms looked for."""
        texts = [text or b"" for text in column.cast(pa.binary()).to_pylist()]
        starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        written = (b" " + b" ".join(texts) + b" ").translate(WRITTEN)
        inside = np.frombuffer(written, np.uint8) != 32
        begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        lengths = np.bincount(np.searchsorted(starts, begins, "right") - 1, minlength=len(texts))
        found = np.fromiter(self.automaton.iter(written.decode("latin-1")), [("end", np.int64), ("term", np.int64)])
        # A match ends on the blank after its term, which is the text's own or the one behind it.
        row = np.searchsorted(starts, found["end"] - 1, "right") - 1
        keys, n = np.unique(row * self.count + found["term"], return_counts=True)
        return lengths, keys // max(1, self.count), keys % max(1, self.count), n

    def expanded(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place in `terms`, repeated once per item that holds the term, the place and the item."""
        n = self.first[terms + 1] - self.first[terms]
        place = np.repeat(np.arange(len(terms)), n)
        within = np.arange(len(place)) - np.repeat(np.cumsum(n) - n, n)
        return place, self.holders[self.first[terms][place] + within]


def _counted(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        held = np.zeros(terms.count, np.int64)
        documents = written = 0
        for batch in slices(batches, "text"):
            lengths, _, term, _ = terms.occurrences(batch.column("text"))
            held += np.bincount(term, minlength=terms.count)
            documents, written = documents + int((lengths > 0).sum()), written + int(lengths.sum())
        # The corpus totals travel as terms of their own.
        numbers, sums = [-2, -1, *np.flatnonzero(held).tolist()], [documents, written, *held[held > 0].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(sums, pa.int64())], names=["term", "n"])

    return count


class _Best:
    """The best documents for each item among those seen so far."""

    def __init__(self, items: int):
        self.floor = np.ones(items, np.int64)
        self.rows = pa.table({"item": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})

    def add(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        row, item = np.nonzero(scores >= self.floor)
        if not len(row):
            return
        found = pa.table({"item": pa.array(item), "doc_id": doc_ids.take(pa.array(row)), "score": pa.array(scores[row, item])})
        rows = pa.concat_tables([self.rows, found]).sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
        items = rows.column("item").to_numpy()
        place = np.arange(len(items)) - np.searchsorted(items, items)
        last = place == BEST - 1
        self.floor[items[last]] = rows.column("score").to_numpy()[last]
        self.rows = rows.filter(pa.array(place < BEST)).combine_chunks()


def _scored(shared, weights: np.ndarray, documents: int, written: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        best = _Best(terms.items)
        for batch in slices(batches, "text"):
            lengths, row, term, n = terms.occurrences(batch.column("text"))
            size = 10 + 90 * lengths.astype(np.int64) * documents // max(1, written)
            part = weights[term] * (1_000_000_000 * n // (1000 * n + 8 * size[row]))
            step = max(1, SCORES // terms.items)
            for at in range(0, batch.num_rows, step):
                stop = min(at + step, batch.num_rows)
                lo, hi = np.searchsorted(row, [at, stop])
                place, item = terms.expanded(term[lo:hi])
                # The sums stay far below 2^53, so doubles hold them exactly.
                cells = np.bincount((row[lo:hi][place] - at) * terms.items + item, part[lo:hi][place], (stop - at) * terms.items)
                best.add(cells.astype(np.int64).reshape(-1, terms.items), batch.column("doc_id").slice(at, stop - at))
        yield from best.rows.to_batches()

    return score


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms) with the distinct terms of all texts of an id."""
    lowered = F.translate("text", "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123))))
    found = F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    return items.select("item_id", F.explode(found).alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def _search(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The best documents for one scan's worth of items."""
    spark = documents.sparkSession
    rows = chosen.collect()
    shared = spark.sparkContext.broadcast(Terms({i: sorted(r.terms) for i, r in enumerate(rows)}))
    counts = documents.select("text").mapInArrow(_counted(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held = {r.term: r.n for r in counts.collect()}
    total, written = held.get(-2, 0), held.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(t, 0) + 1))) for t in range(shared.value.count)], np.int64)
    found = documents.select("doc_id", "text").mapInArrow(_scored(shared, weights, total, written), "item long, doc_id long, score long")
    ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {chosen.schema['item_id'].dataType.simpleString()}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= BEST)
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the BEST documents (doc_id, text) for each of `items` (item_id, text).

    A document scores for each distinct term of the item that it holds; rare terms weigh more,
    and repeated ones less each time and less in long documents. Documents that score nothing
    are left out, and equal scores rank by doc_id, a missing one first. Rows of `items` that share an id are one item. Items or documents
    without terms are in no row, and neither is anything if a table is empty. Repeated
    documents are ranked one by one. Other columns are not looked at.
    """
    terms = _item_terms(items)
    links = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    scans = 1 + links // LINKS_PER_SCAN
    if not links:
        return documents.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    scan = F.pmod(F.xxhash64("item_id"), F.lit(scans))
    return reduce(DataFrame.union, (_search(documents, terms.where(scan == i)) for i in range(scans)))
