"""Reference SQL of the queries, kept beside them as ``.sql`` files.

Each file states in plain SQL over the raw extracts (as DuckDB reads them) what
one query returns. The test suite runs it on DuckDB and compares the result
with the Spark query, row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
