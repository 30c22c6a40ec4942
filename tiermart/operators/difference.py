"""The difference of two deliveries of a table whose rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_difference(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The distinct rows that ``old`` and ``new`` hold a different number of times.

    ``copies_change`` is the count in ``new`` minus that in ``old``. ``change`` is 'added' if
    only ``new`` has the row's key, 'removed' if only ``old`` has it, else 'changed'. Nulls
    equal each other, also in the key. Copies are counted in each task before the shuffle.
    """
    columns = old.columns
    both = old.select(*columns, F.lit(1).alias("o"), F.lit(0).alias("n"))
    both = both.union(new.select(*columns, F.lit(0).alias("o"), F.lit(1).alias("n")))
    counted = both.groupBy(*columns).agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
    keys = both.groupBy(F.col(key).alias("of")).agg(F.max("o").alias("in_old"), F.max("n").alias("in_new"))
    change = F.when(F.col("in_old") == 0, "added").when(F.col("in_new") == 0, "removed").otherwise("changed")
    differing = counted.where("o != n")
    joined = differing.join(keys, differing[key].eqNullSafe(keys["of"]))
    return joined.select(*columns, change.alias("change"), (F.col("n") - F.col("o")).alias("copies_change"))


def apply_difference(old: DataFrame, difference: DataFrame) -> DataFrame:
    """The delivery that ``difference`` leads to from ``old``, repeats included."""
    columns = old.columns
    counted = old.select(*columns, F.lit(1).cast("long").alias("copies"))
    counted = counted.union(difference.select(*columns, F.col("copies_change").cast("long")))
    copies = counted.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
    return copies.select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
