"""Latest version per key: the core of upserting an extract into current state.

The winner of a key is its row with the greatest version column; ties between
distinct rows go to the row greatest in the remaining columns, in column order
(a null is below any value). Because "greatest" is a total order, merging is a
maximum: associative, commutative and idempotent. Batches can therefore be merged
in any grouping, and replaying a batch leaves the result unchanged.

The winner is the first row of a window over the key. Spark keeps only the first row of
each key in every task before the shuffle, so a key with many versions never gathers
them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_ROW = "__unmatched_row"


def latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key value (a null key is one value): the latest version's row."""
    rest = [c for c in df.columns if c not in keys and c != version]
    latest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in [version, *rest]])
    return df.withColumn(_RANK, F.row_number().over(latest_first)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_versions_matchable(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """``latest_versions`` for rows whose key has no null part; other rows are kept once each.

    A row with a null key part cannot be matched to an earlier version, so it
    stays as it is, exact copies collapsing to one row. Such rows are grouped by
    their whole content in the same aggregation, so the input is read once.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    whole_row = F.when(~complete, F.struct(*[F.col(c) for c in df.columns]))
    tagged = df.withColumn(_ROW, whole_row)
    return latest_versions(tagged, [*keys, _ROW], version).drop(_ROW)
