"""Compare a Spark result with the same result stated in SQL over DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["hourly_lines", "view_messages", "daily_lines", "topic_requests", "news_responses",
          "crawled_pages", "news_articles", "attention_weights"]


def duck_rows(sql: str, tables_dir: str):
    """Column names and rows of the SQL result over the stored tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return float(v)
        f = float(f"{float(v):.9g}")
        return int(f) if f.is_integer() and abs(f) < 2**53 else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, tables_dir: str, max_show: int = 5) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    got_cols, got = spark_df.columns, [tuple(r) for r in spark_df.collect()]
    want_cols, want = duck_rows(sql, tables_dir)
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    g, w = normalized(got), normalized(want)
    if g != w:
        gs, ws = set(map(repr, g)), set(map(repr, w))
        only_got = [r for r in g if repr(r) not in ws][:max_show]
        only_want = [r for r in w if repr(r) not in gs][:max_show]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected\nonly in result: {only_got}\n"
                             f"only in expected: {only_want}")
    return len(g)
