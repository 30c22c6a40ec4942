"""Model joins: a left join that keeps one key column and suffixes only colliding names.

Spark's own ``join(other, on, "left")`` moves the key to the front, and a
condition join keeps both colliding names, so later references become ambiguous.
``left_join_suffix`` gives the shape the modelling layers rely on: every left
column in place, then the right side's non-key columns in their order, a right
name that equals a left name taking the suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.operators.columns import ColumnNameError
from tiermart.operators.skew import HotKeys, find_hot_keys, salted_join


def _c(name: str):
    return F.col(f"`{name}`")


def left_join_suffix(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    suffix: str = "_right",
    *,
    how: str = "left",
    spread_hot_keys: bool | HotKeys = False,
) -> DataFrame:
    """Join ``right`` to ``left`` on equal ``on`` columns (nulls never match).

    By default Spark chooses the join: it broadcasts a side whose size statistics
    are under ``spark.sql.autoBroadcastJoinThreshold`` (and, with adaptive
    execution, re-checks measured sizes at run time), else it shuffles both.
    ``spread_hot_keys`` salts keys that dominate ``left`` (True samples for them, a
    list gives them) and spreads rows with a null key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for k in keys:
        if k not in left.columns or k not in right.columns:
            raise ColumnNameError(f"join key {k!r} must exist on both sides")
    rest = [c for c in right.columns if c not in keys]
    renamed = [c + suffix if c in left.columns else c for c in rest]
    out_names = list(left.columns) + renamed
    if len(set(out_names)) != len(out_names):
        raise ColumnNameError(f"suffix {suffix!r} does not resolve all name collisions")

    rkeys = [f"__rkey{i}" for i in range(len(keys))]
    r = right.select(
        *[_c(k).alias(a) for k, a in zip(keys, rkeys)],
        *[_c(c).alias(n) for c, n in zip(rest, renamed)],
    )
    if spread_hot_keys is False:
        joined = left.join(r, [left[k] == r[a] for k, a in zip(keys, rkeys)], how)
    else:
        hot = find_hot_keys(left, keys) if spread_hot_keys is True else list(spread_hot_keys)
        joined = salted_join(left, r, keys, rkeys, how, hot)
    return joined.select(*[_c(n) for n in out_names])
