"""Run a query's SQL statement on DuckDB over the same Parquet tables and compare.

Rows are compared as multisets; doubles to a relative 1e-9, arrays and
structs element by element.
"""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("purchases", "products", "stores", "shoppers", "rec_requests")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple(repr(x) for x in row)


def assert_same(spark_df, folder: str, sql: str, close: float = 1e-9) -> int:
    cols, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for a, b in zip(g, e):
        if not _close(a, b, close):
            raise AssertionError(f"row differs: {a} != {b}")
    return len(got)


def _close(x, y, tol) -> bool:
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if len(x) == 2 and x[0] == "f" and y[0] == "f":
            return math.isclose(x[1], y[1], rel_tol=tol, abs_tol=1e-12)
        return all(_close(a, b, tol) for a, b in zip(x, y))
    return False
