"""Comparing a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, expect = duck_rows(folder, sql)
    expect = [tuple(_norm(v) for v in r) for r in expect]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(rows) == len(expect), (len(rows), len(expect))
    if not ordered:
        rows, expect = sorted(rows, key=_sort_key), sorted(expect, key=_sort_key)
    for got, want in zip(rows, expect):
        assert len(got) == len(want)
        assert all(_same(g, w) for g, w in zip(got, want)), (got, want)
    return len(rows)
