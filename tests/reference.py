"""Run a job and its DuckDB reference statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def _flatten(value):
    if isinstance(value, dict):
        return tuple(_flatten(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_flatten(v) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(_flatten(v) for v in value)
    return value


def _key(value):
    """Sort key that ignores float noise below the sixth decimal."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value:.4f}"
    if isinstance(value, tuple):
        return tuple(_key(v) for v in value)
    return repr(value)


def rows(records) -> list:
    return sorted((_flatten(tuple(r)) for r in records), key=lambda r: repr(_key(r)))


def duckdb_rows(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows(con.execute(sql).fetchall())


def assert_same_rows(got: list, expected: list) -> None:
    """Equal row multisets; doubles compared to 1e-9 relative."""
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert _close(a, b), (a, b)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
