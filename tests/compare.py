"""Comparing a Spark result with the same query's reference SQL in DuckDB."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of `location`."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(location, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree, else a short description."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    res = con.sql(sql)
    want_rows = res.fetchall()
    if list(spark_df.columns) != list(res.columns):
        return f"columns differ: {spark_df.columns} vs {res.columns}"
    got, want = norm_rows(got_rows), norm_rows(want_rows)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"rows {len(got_rows)} vs {len(want_rows)}; only in spark {extra}; only in sql {missing}"
