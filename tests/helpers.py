"""Comparison helpers for tests."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(tables_dir, sql: str, names=("inspection_records", "staged_inspections", "staged_violations", "api_pages")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    cur = con.execute(sql)
    return [tuple(norm(x) for x in r) for r in cur.fetchall()]


def key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def same_multiset(a, b):
    return sorted(a, key=key) == sorted(b, key=key)
