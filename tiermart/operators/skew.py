"""Equi-joins that stay balanced when a few keys hold a large share of the rows.

A plain shuffle join sends every row of one key to one task, so a buyer with a
third of all orders makes one task do a third of the work. Here the left side is
sampled first; keys holding more than ``1/partitions`` of the sampled rows are
*hot*. Left rows of a hot key are spread over ``s`` salt values by a hash of the
row's content (deterministic, so a recomputed task yields the same salts), and
the right rows of that key are copied once per salt. Every left row still meets
every right row of its key exactly once, so the result equals the plain join.

The hot-key list is bounded by construction: at most ``partitions`` keys can each
hold more than ``1/partitions`` of the sample. It travels as a literal map inside
the plan, not as a broadcast table. Rows with a null key never match, so they are
always spread, which also removes the null-key hot spot of outer joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"

HotKeys = list[tuple[tuple, int]]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    *,
    partitions: int | None = None,
    fraction: float = 0.01,
    min_sample_rows: int = 20,
    seed: int = 17,
) -> HotKeys:
    """Non-null keys of ``df`` that hold more than ``1/partitions`` of a row sample.

    Returns ``[(key_tuple, salts)]``, where ``salts`` is the number of tasks the
    key's rows should be spread over (at most ``partitions``). A key must be seen
    ``min_sample_rows`` times, since fewer sightings may be chance.
    """
    parts = partitions or _shuffle_partitions(df)
    memo = (df.semanticHash(), tuple(keys), parts, fraction, min_sample_rows, seed)
    if memo not in _FOUND:
        _FOUND[memo] = _sample_hot_keys(df, keys, parts, fraction, min_sample_rows, seed)
    return list(_FOUND[memo])


# Hot keys already found, by query plan and parameters. Any list of
# hot keys gives the same join result, so a stale entry can only cost balance.
_FOUND: dict[tuple, HotKeys] = {}


def _sample_hot_keys(
    df: DataFrame, keys: Sequence[str], parts: int, fraction: float, min_sample_rows: int, seed: int
) -> HotKeys:
    sample = df.select(*keys).sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.groupBy(*keys).count().persist()
    try:
        total = counts.agg(F.sum("count")).first()[0] or 0
        if total == 0:
            return []
        share = total / parts
        floor = max(share, float(min_sample_rows))
        rows = counts.filter(F.col("count") > floor).collect()
    finally:
        counts.unpersist()
    hot: HotKeys = []
    for row in rows:
        key = tuple(row[k] for k in keys)
        if any(v is None for v in key):
            continue
        hot.append((key, max(2, min(parts, math.ceil(row["count"] / share)))))
    return hot


def _key_expr(cols: Sequence[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def _salt_map(hot: HotKeys, single: bool) -> Column:
    entries: list[Column] = []
    for key, salts in hot:
        entries.append(F.lit(key[0]) if single else F.struct(*[F.lit(v) for v in key]))
        entries.append(F.lit(salts))
    return F.create_map(*entries)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
    hot: HotKeys,
    *,
    partitions: int | None = None,
    null_safe: bool = False,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on equal keys, spreading the ``hot`` keys of ``left``.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``; the
    output columns are those of the plain join on the given key columns. With
    ``null_safe`` a null key matches a null key, and null-key rows are not spread.
    ``salt_by`` names the left columns hashed for the salt (all columns by
    default); columns that tell a hot key's rows apart make the hash cheaper.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for salting: {how}")

    def equal(a, b):
        return a.eqNullSafe(b) if null_safe else a == b

    if null_safe and not hot:
        return left.join(right, [equal(left[lk], right[rk]) for lk, rk in zip(left_keys, right_keys)], how)

    parts = partitions or _shuffle_partitions(left)
    single = len(left_keys) == 1
    salt_map = _salt_map(hot, single)

    lkey_cols = [F.col(f"`{k}`") for k in left_keys]
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in (salt_by or left.columns)])
    left_salts = F.try_element_at(salt_map, _key_expr(lkey_cols)) if hot else F.lit(None).cast("int")
    any_null = F.lit(False)
    if not null_safe:
        for c in lkey_cols:
            any_null = any_null | c.isNull()
    l_salted = left.withColumn(
        _SALT,
        F.when(any_null, F.pmod(row_hash, F.lit(parts)))
        .when(left_salts.isNotNull(), F.pmod(row_hash, left_salts))
        .otherwise(F.lit(0))
        .cast("int"),
    )

    rkey_cols = [F.col(f"`{k}`") for k in right_keys]
    right_salts = F.try_element_at(salt_map, _key_expr(rkey_cols)) if hot else F.lit(None).cast("int")
    r_salted = right.withColumn(
        _SALT,
        F.explode(
            F.when(right_salts.isNotNull(), F.sequence(F.lit(0), (right_salts - 1).cast("int"))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    rs = r_salted.withColumnRenamed(_SALT, _SALT + "_r")
    cond = [equal(l_salted[lk], rs[rk]) for lk, rk in zip(left_keys, right_keys)]
    cond.append(l_salted[_SALT] == rs[_SALT + "_r"])
    joined = l_salted.join(rs, cond, how)
    keep = [c for c in joined.columns if c not in (_SALT, _SALT + "_r")]
    return joined.select(*[F.col(f"`{c}`") for c in keep])


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    partitions: int | None = None,
    fraction: float = 0.01,
    min_sample_rows: int = 20,
    null_safe: bool = False,
) -> DataFrame:
    """``salted_join`` with hot keys found by sampling ``left`` unless given."""
    if hot is None:
        hot = find_hot_keys(
            left,
            left_keys,
            partitions=partitions,
            fraction=fraction,
            min_sample_rows=min_sample_rows,
        )
    return salted_join(
        left, right, left_keys, right_keys, how, hot, partitions=partitions, null_safe=null_safe
    )
