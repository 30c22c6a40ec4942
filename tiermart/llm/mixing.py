"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equal numbers of words. Each block goes to the source
with the highest quotient of its target by 2 * (blocks it has) + 1, which gives every
output shard a whole number of blocks from each source. A source lines its documents up in a
seeded order and gives its blocks from the front; one that must give more than it has starts
again, so no document is taken more than `MOST` times.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.ordering import LANE_ROWS, running_start, seeded_key
from tiermart.llm.storage import checkpointed
from tiermart.llm.text import per_row, slices, text_bytes, words

WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus, and of a source for each of its own.
SHARE, MOST = 1.5, 2
#: Blocks of the source with the smallest target, so that rounding stays small for every source.
LEAST_BLOCKS = 2000
SHARDS = 8


def word_counts(documents: DataFrame, *kept: str) -> DataFrame:
    """The columns `kept`, and `size`: the number of words in the text (null: 0)."""
    chosen = documents.select(*kept, "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row = words(*text_bytes(batch.column("text"))).row
            sizes = per_row(row >= 0, row, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sizes)], names=[*kept, "size"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(count, f"{fields}, size long")


def target_sizes(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """The words that each source is to give.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on again, and share
    `SHARE` times all words. None gives more than `MOST` times its size: what is above that is
    shared by weight among the others, until none is above.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    full: set[str | None] = set()
    while True:
        left = SHARE * sum(sizes.values()) - sum(MOST * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        targets = {s: float(MOST * sizes[s]) if s in full else left * weight[s] / total for s in names}
        above = {s for s in names if s not in full and targets[s] > MOST * sizes[s]}
        if not above:
            return targets
        full |= above


def apportion(targets: dict[str | None, float], blocks: int, shards: int) -> list[dict[str | None, int]]:
    """Whole blocks of each source for every shard, each block to the highest quotient."""
    ends = [_first_blocks(targets, -(-blocks * (s + 1) // shards)) for s in range(shards)]
    return [{s: end[s] - start[s] for s in targets} for start, end in zip([dict.fromkeys(targets, 0), *ends], ends)]


def _first_blocks(targets: dict[str | None, float], blocks: int) -> dict[str | None, int]:
    """How many of the first `blocks` blocks each source gets.

    Targets rounded by one common divisor are what the highest quotients give. The divisor
    leaves no more blocks open than there are sources; these are dealt one by one.
    """
    exact = [Fraction(t) for t in targets.values()]
    given, rounded = [0] * len(exact), blocks - Fraction(len(exact), 2)
    total = sum(exact)
    if not total:
        return dict.fromkeys(targets, 0)
    if rounded > 0:
        given = [math.floor(t * rounded / total + Fraction(1, 2)) for t in exact]
    queue = [(-t / (2 * n + 1), i) for i, (t, n) in enumerate(zip(exact, given, strict=True)) if t > 0]
    heapq.heapify(queue)
    for _ in range(blocks - sum(given)):
        i = queue[0][1]
        given[i] += 1
        heapq.heapreplace(queue, (-exact[i] / (2 * given[i] + 1), i))
    return dict(zip(targets, given, strict=True))


def mix_sources(documents: DataFrame, seed: int = 1, shards: int = SHARDS) -> DataFrame:
    """Per row of `documents` (doc_id, text, source), what the mix takes of it.

    Columns: doc_id, size, source_size, target (of its source), taken (words, repeats
    counted, at most twice the size) and source_blocks (the source's blocks in each output
    shard). A text without words has size 0 and gives nothing; documents without a source
    form a source of their own. The same rows and seed give the same result; repeated rows
    are documents of their own. The driver keeps one number for each source.
    """
    sized = checkpointed(word_counts(documents, "doc_id", "source").withColumn("key", seeded_key(seed, "doc_id")))
    totals = {r["source"]: (r["size"], r["rows"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    sizes = {s: n for s, (n, _) in totals.items()}
    targets = target_sizes(sizes)
    wanted = sum(targets.values())
    smallest = min((t for t in targets.values() if t > 0), default=1)
    blocks = max(1, min(int(wanted), math.ceil(LEAST_BLOCKS * wanted / smallest)))
    quotas = apportion(targets, blocks, shards)
    plan = [
        (s, sizes[s], targets[s], min(MOST * sizes[s], round(sum(q[s] for q in quotas) * wanted / blocks)), [q[s] for q in quotas])
        for s in targets
    ]
    plans = documents.sparkSession.createDataFrame(plan, "of_source string, source_size long, target double, quota long, source_blocks array<long>")
    lanes = 1 + max((rows for _, rows in totals.values()), default=0) // LANE_ROWS
    lined = running_start(sized, "source", "key", ["doc_id", "size"], "size", lanes)
    # Every full round takes the whole document; the last takes what lies before its end.
    rounds, rest = F.floor(F.col("quota") / F.greatest("source_size", F.lit(1))), F.expr("quota % greatest(source_size, 1)")
    last = F.greatest(F.lit(0), F.least("size", rest - F.col("start")))
    return lined.join(F.broadcast(plans), F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", (rounds * F.col("size") + last).cast("long").alias("taken"), "source_blocks"
    )


def mixed_documents(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    Whole documents are given: one that the mix takes in part counts as taken when it takes
    at least half. Rows that share an id are taken by the row with the most words taken.
    """
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mix_sources(documents, seed).groupBy(F.col("doc_id").alias("__id")).agg(F.max(copies).alias("__copies")).where("__copies > 0")
    joined = documents.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")))
    each = joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return each.select(*documents.columns)
