"""Order-insensitive comparison of query results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb

TABLES = [
    "topic_records", "offset_commits", "message_ledger", "dead_letters",
    "login_sessions", "logout_sessions", "consumer_log", "events", "orders",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
