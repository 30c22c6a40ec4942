"""Rows whose key occurs more than once, every occurrence kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.operators.skew import skew_safe_join


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``df`` whose key value is shared with another row; nulls equal nulls.

    Keys are counted with a partial aggregation, then the repeated keys are
    semi-joined back, with hot keys salted, instead of a window over the key
    that would put a dominant key's rows into a single task.
    """
    keys = list(keys)
    aliases = [f"__dk{i}" for i in range(len(keys))]
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)])
    )
    return skew_safe_join(df, repeated, keys, aliases, "left_semi", null_safe=True)
