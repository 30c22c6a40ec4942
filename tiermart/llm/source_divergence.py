"""How far the word use of each source lies from that of the other sources in its language.

Every text is cut into terms by one `bytes.translate`, which lowers A to Z and blanks
everything but letters, and one `bytes.split`. A counter per document gives the term
frequencies. Tasks add them up per language, source and term before Spark combines them, so
a source with most of the documents costs its tasks one row per term.

Two shares p and q of a term are compared by (p - q)^2 / (p + q) in whole numbers. Sums over
a language's whole vocabulary only visit the terms that both sources use: a term that one of
them lacks has the same small share there as all other missing terms, so such terms are
summed by their share.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm.storage import checkpointed
from tiermart.llm.text import slices

#: A language keeps the terms that this many of its documents hold.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TERMS = 10
#: Shares are counted in parts of this number.
UNIT = 1_000_000_000
#: Entries that a task adds up before it passes them on.
ENTRIES = 1_000_000

#: Letters in lower case, bytes of other alphabets as they are, and blanks for the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
SCHEMA = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "documents": pa.int64()})


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(LETTERS).split()


def _rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (occurrences, documents) in groups.items():
        # The row without a term names a source whose texts may hold none.
        names, n, held = [None, *occurrences], [0, *occurrences.values()], [0, *documents.values()]
        columns = [pa.array([lang] * len(n)), pa.array([source] * len(n)), pa.array(names, pa.binary()).cast(pa.string()), pa.array(n), pa.array(held)]
        yield pa.RecordBatch.from_arrays(columns, schema=SCHEMA)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    for batch in slices(batches, "text"):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            counted = Counter(terms(text))
            occurrences, documents = groups[lang, source]
            # Both counters meet the terms in the same order, so their entries stay aligned.
            documents.update(counted.keys())
            for term, n in counted.items():
                occurrences[term] += n
        if sum(len(occurrences) for occurrences, _ in groups.values()) > ENTRIES:
            yield from _rows(groups)
            groups.clear()
    yield from _rows(groups)


def _share(n: Column | int, all_terms: str, kinds: str) -> Column:
    """The smoothed share of a term with `n` of `all_terms` occurrences among `kinds` terms, in parts of UNIT."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"), F.col(all_terms) + 2 * F.col(kinds)) + 1


def _distance(p: str, q: str) -> Column:
    p, q = F.col(p), F.col(q)
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_values(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways round."""
    # All terms of a source against one that the other source lacks, summed over equal shares.
    shares = cells.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("q"))
    lone = shares.join(others, "lang").where("source != item").groupBy("lang", "source", "item").agg(F.sum(F.col("n") * _distance("p", "q")).alias("lone"))
    # What the terms that both use differ from that.
    right = cells.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("q0"))
    met = cells.withColumnRenamed("absent", "p0").join(right, ["lang", "term"]).where("source < item")
    change = _distance("p", "q") - _distance("p", "q0") - _distance("p0", "q") + _distance("p0", "q0")
    met = met.groupBy("lang", "source", "item").agg(F.sum(change).alias("both"))
    sides = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("q0"), F.col("used").alias("used_q"))
    pairs = groups.withColumnRenamed("absent", "p0").join(sides, "lang").where("source < item")
    back = lone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("lone").alias("lone_back"))
    key = ["lang", "source", "item"]
    pairs = pairs.join(lone, key, "left").join(back, key, "left").join(met, key, "left").na.fill(0, ["lone", "lone_back", "both"])
    value = F.col("lone") + F.col("lone_back") + F.col("both") + (F.col("kinds") - F.col("used") - F.col("used_q")) * _distance("p0", "q0")
    found = pairs.select(*key, F.when(F.col("kinds") > 0, value).otherwise(0).alias("value"))
    return found.union(found.select("lang", "item", "source", "value"))


def source_divergence(documents: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of `documents` (text, lang, source).

    Part `pair` compares the source with each other source of its language, over all terms
    the language keeps, most distant first. Part `term` names the terms that the source uses
    more than its language does, the TERMS most telling ones. Equal values rank by item. A
    null language, source or text is an empty one. Sources without terms take part in the
    pairs; a source that is alone in its language has none. Repeated rows count as often as they occur. An
    empty table gives no rows. Other columns are not looked at.
    """
    read = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = read.mapInArrow(_term_counts, "lang string, source string, term string, n long, documents long")
    counted = checkpointed(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = (
        counted.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .drop("documents")
    )
    used = checkpointed(counted.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"))
    languages = used.groupBy("lang").agg(F.count_distinct("term").alias("kinds"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    groups = counted.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.na.fill(0, ["total", "used", "kinds", "lang_total"])
    # Without kept terms there is no share to speak of.
    absent = F.when(F.col("kinds") > 0, _share(0, "total", "kinds")).otherwise(1)
    groups = checkpointed(groups.select("*", absent.alias("absent")))
    cells = used.join(groups, ["lang", "source"]).select("*", _share(F.col("n"), "total", "kinds").alias("p"))
    pairs = _pair_values(groups, cells.select("lang", "source", "term", "p", "absent"))
    telling = cells.select("*", _share(F.col("lang_n"), "lang_total", "kinds").alias("q")).where("p > q")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank"))
    telling = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
    return pairs.union(telling.select("*", ranked.alias("rank")).where(F.col("rank") <= TERMS))
