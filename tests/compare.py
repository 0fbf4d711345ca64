"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["statement_sheet", "transaction_messages", "event_messages", "record_files",
          "raw_transactions", "ledger_upserts", "amount_upserts", "target_catalog"]


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, sql: str, table_dir: str) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows; returns the row count."""
    names, expected = duckdb_rows(sql, table_dir)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"rows differ:\n spark  {g}\n duckdb {w}"
    return len(got)
