"""Comparison of Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(source_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(source_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(source_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def assert_same(spark_df, source_dir: str, sql: str):
    cols, drows = duck(source_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    s = rows_of([r.asDict() for r in spark_df.collect()], spark_df.columns)
    d = rows_of([dict(zip(spark_df.columns, r)) for r in drows], spark_df.columns)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    if s != d:
        ds = set(d)
        diff = [r for r in s if r not in ds][:5]
        raise AssertionError(f"rows differ, e.g. spark-only {diff}")
