"""Helpers shared by the tests: test-data folders, DuckDB views and row comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("office_extract", "office_snapshots", "office_list", "section_extract", "gdp_indicator", "country_meta")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def normal_rows(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in rows]


def _coarse(value):
    if isinstance(value, float):
        return float(f"{value:.5g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, repr(_coarse(v))) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False):
    """Rows equal as multisets (or lists), doubles compared to a relative 1e-9."""
    a = normal_rows(actual)
    e = normal_rows(expected)
    if not ordered:
        if Counter(a) == Counter(e):
            return
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"first differences (actual, expected): {bad[:3]}"
