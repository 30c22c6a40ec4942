"""A uniform shuffle into shards whose row counts differ by one at most.

A communication matrix says how many rows each part of the input sends to each shard. It is
drawn from the multivariate hypergeometric distribution, as dealing out one shuffled deck
would give it, so the shard sizes are exact before any row moves. Each part then permutes its
rows and deals them by its row of the matrix, and each shard permutes what it receives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.ordering import running_start, seeded_key
from tiermart.llm.storage import checkpointed

#: Rows of a part of the input, on average.
PART_ROWS = 50_000


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard; shard totals are at most one apart.

    Parts are dealt one after the other from what the shards have left. From a billion rows
    on, where the exact sampler ends, a draw is a rounded normal one of the same mean and
    variance: shard sizes stay exact, but the distribution is an approximation.
    """
    draw, total = np.random.Generator(np.random.PCG64(seed)), sum(counts)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = np.zeros((len(counts), shards), np.int64)
    for part, count in enumerate(counts):
        for s in range(shards):
            others = int(left[s + 1 :].sum())
            need = count - int(matrix[part, :s].sum())
            matrix[part, s] = _hypergeometric(draw, int(left[s]), others, need)
        left -= matrix[part]
    return matrix


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of `n` rows dealt from `good + bad` are good."""
    if good + bad < 1_000_000_000:
        return int(draw.hypergeometric(good, bad, n)) if n else 0
    share = good / (good + bad)
    spread = (n * share * (1 - share) * (good + bad - n) / (good + bad - 1)) ** 0.5
    return int(min(good, n, max(0, n - bad, round(draw.normal(n * share, spread)))))


def shard_rows(rows: DataFrame, identity: list[str], shards: int = 8, seed: int = 1) -> DataFrame:
    """Add `shard` (from 0) and `slot` (gapless from 0 in each shard) to `rows`.

    The order is random but for the seed and the columns of `identity`, which decide it
    alone: reruns agree, however the input is split. Rows that are equal in these columns are
    placed one by one, and nulls in them are values like any other. Other columns are
    carried along; existing columns of the two names are replaced. Shards may be empty if
    there are fewer rows than shards.
    """
    names = rows.drop("shard", "slot").columns
    # Numbered names keep the caller's columns apart from those of the work.
    own = rows.drop("shard", "slot").toDF(*(f"_{i}" for i in range(len(names))))
    identity = [f"_{names.index(c)}" for c in identity]
    parts = 1 + own.count() // PART_ROWS
    # Repeated rows spread over the parts by a number that only evens out their size.
    keyed = own.withColumn("one", F.lit(1)).withColumn("first", seeded_key(seed, *identity)).withColumn("second", seeded_key(seed + 1, *identity))
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64(F.lit(seed + 2), *identity), F.lit(parts)))
    counts = {r["part"]: r["count"] for r in keyed.groupBy("part").count().collect()}
    present = sorted(counts)
    matrix = communication_matrix([counts[p] for p in present], shards, seed)
    ends = [(p, [int(x) for x in np.cumsum(row)]) for p, row in zip(present, matrix, strict=True)]
    dealt = rows.sparkSession.createDataFrame(ends, "of_part long, ends array<long>")
    local = running_start(keyed, "part", "first", identity, "one", 1)
    sent = local.join(dealt, F.col("part") == F.col("of_part")).withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("start"))))
    sent = checkpointed(sent.drop("start", "ends", "of_part", "part", "first"))
    placed = running_start(sent, "shard", "second", identity, "one", parts)
    return placed.select(*own.columns, "shard", "start").toDF(*names, "shard", "slot")
