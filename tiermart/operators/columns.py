"""Column-name operators: prefix stripping and strict renames.

Both rename through ``DataFrame.toDF``, which maps names by position. Unlike
``withColumnsRenamed`` that never chains mappings (``a->b, b->c`` leaves ``a`` as
``b``), and a result with two equal names is rejected instead of producing
ambiguous references later.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame


class ColumnNameError(ValueError):
    """A rename would lose a column or create two columns with one name."""


def _require_unique(names: list[str], what: str) -> None:
    repeated = sorted(n for n, k in Counter(names).items() if k > 1)
    if repeated:
        raise ColumnNameError(f"{what} would give repeated column names: {repeated}")


def strip_column_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove ``prefix`` from every column name that starts with it; order and values unchanged."""
    names = [c[len(prefix):] if prefix and c.startswith(prefix) else c for c in df.columns]
    if any(n == "" for n in names):
        raise ColumnNameError(f"stripping {prefix!r} would leave an empty column name")
    _require_unique(names, f"stripping {prefix!r}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Rename by an explicit old-to-new mapping, each column at most once.

    With ``strict`` a mapped name missing from ``df`` is an error; otherwise it is
    ignored. A result with two equal names is always an error.
    """
    missing = [old for old in mapping if old not in df.columns]
    if strict and missing:
        raise ColumnNameError(f"columns to rename are absent: {missing}")
    names = [mapping.get(c, c) for c in df.columns]
    _require_unique(names, "renaming")
    return df.toDF(*names)


def standardise_names(df: DataFrame, prefix: str, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Strip the source prefix, then apply the layer's renames strictly."""
    out = strip_column_prefix(df, prefix)
    return rename_columns(out, renames or {}, strict=True)
