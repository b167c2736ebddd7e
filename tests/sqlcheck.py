"""Run a job's SQL statement on DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("subscriber_extract", "subscriber_staging", "subscriber_changes")


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(columns, rows, skip):
    keep = [i for i, c in enumerate(columns) if c not in skip]
    return sorted((tuple(_norm(r[i]) for i in keep) for r in rows), key=repr)


def compare(spark_df, sql: str, tables_dir: str, skip=()):
    skip = set(skip)
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck(sql, tables_dir)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    a = rows_of(s_cols, s_rows, skip)
    b = rows_of(d_cols, d_rows, skip)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = sorted(sa - sb, key=repr)[:5]
        only_d = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} sql rows; spark only {only_s}; sql only {only_d}")
