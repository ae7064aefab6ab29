"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("game_sales_raw", "game_sales_prior", "trip_records_raw", "taxi_zones")


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, bool):
            out.append((1, int(v), ""))
        elif isinstance(v, (int, float)):
            out.append((1, float(f"{v:.9g}"), ""))
        else:
            out.append((2, 0, str(v)))
    return tuple(out)


def _close(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, ordered: bool = False) -> None:
    """Rows of a Spark result (Rows or tuples) equal expected rows as a multiset."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ: {ra} vs {re_}"
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row {i} differs:\n  spark:  {ra}\n  duckdb: {re_}"


def assert_matches_sql(df, tables_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    assert_same_rows(df.collect(), duck_rows(tables_dir, sql), rel=rel, ordered=ordered)
