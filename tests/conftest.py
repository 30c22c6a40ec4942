"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "region_ref",
    "nation_ref",
    "buyers",
    "providers",
    "products",
    "part_supply",
    "purchase_orders",
    "order_lines",
    "run_metadata",
    "events",
]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tiermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per source table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        x, y = float(a), float(b)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(got: list, want: list, rel: float = 1e-9) -> None:
    """Order-insensitive comparison with a relative tolerance for doubles."""
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=_sort_key)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        assert len(x) == len(y), f"row {i}: {len(x)} columns against {len(y)}"
        for a, b in zip(x, y):
            assert same_value(a, b, rel), f"row {i} differs: {x} against {y}"
