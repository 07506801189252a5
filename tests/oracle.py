"""Compare a Spark result with expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, digits: int = 6) -> None:
    """Same column names and the same multiset of rows (floats rounded)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only sql: {only_d}"
