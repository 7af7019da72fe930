"""Comparison helpers for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def bag(rows) -> collections.Counter:
    """Rows as a multiset of normalised tuples (order-insensitive comparison)."""
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> collections.Counter:
    return bag(df.collect())


def duckdb_rows(sql: str, tables_dir: str):
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` as a view of its name."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
