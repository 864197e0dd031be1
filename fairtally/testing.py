"""Helpers to compare a job's DataFrame with a plain-SQL statement of its result.

The statement runs in DuckDB over the same Parquet tables, registered as
views under their table names. Rows are compared as multisets; doubles match
within a relative tolerance, and nested values compare element by element.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

TABLES = ("item_lines", "stream_runs", "points", "point_lines", "clustering_runs")


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables under ``base``; returns (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if type(v).__name__ == "Decimal":
        return _norm(float(v), digits)
    return v


def normalized(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def diff(spark_rows, sql_rows, digits: int = 12, show: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    a, b = normalized(spark_rows, digits), normalized(sql_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return (f"{len(only_a)} rows only in job, {len(only_b)} only in SQL; "
            f"job: {only_a[:show]} sql: {only_b[:show]}")


def compare_job(df, sql: str, base: str, digits: int = 12) -> str:
    """Compare a job's DataFrame with its SQL statement; '' when they agree."""
    cols, sql_rows = duckdb_rows(sql, base)
    if list(df.columns) != cols:
        return f"columns differ: job {df.columns} sql {cols}"
    return diff([tuple(r) for r in df.collect()], sql_rows, digits)
