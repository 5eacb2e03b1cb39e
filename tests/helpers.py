"""Comparison helpers: DuckDB runs the reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

SHOP_TABLES = ["shop_categories", "shop_products", "shop_users", "shop_sessions",
               "shop_transactions", "raw_feed", "events"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False, places: int = 6,
                rel_tol: float = 1e-9):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s = [tuple(norm(x, places) for x in r) for r in s_rows]
    d = [tuple(norm(x, places) for x in r) for r in d_rows]
    if not ordered:
        s = sorted(s, key=sort_key)
        d = sorted(d, key=sort_key)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=max(rel_tol, 1e-6), abs_tol=10 ** -places), (a, b)
            else:
                assert x == y, (a, b)
