"""Row-set comparison of Spark results with DuckDB results, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row

from tabscore.schemas import TABLES


def normalize(value):
    """Nested structs and maps become key-sorted (name, value) pairs, lists become tuples."""
    if isinstance(value, Row):
        return tuple(sorted((k, normalize(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, bool):
        return int(value)
    return value


def sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan") if math.isnan(v) else (1, f"{round(v, 4):+.4f}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (1, str(v))
    return tuple(k(v) for v in row)


def same(a, b, tol=1e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def normalize_row(row) -> tuple:
    """A result row (Spark Row or DuckDB tuple) as a tuple of normalised column values."""
    return tuple(normalize(v) for v in row)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [normalize_row(r) for r in cur.fetchall()]


def mismatches(spark_rows, duck_rows, tol=1e-6, limit=5) -> list[str]:
    left = sorted((normalize_row(r) for r in spark_rows), key=sort_key)
    right = sorted(duck_rows, key=sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if not same(a, b, tol):
            problems.append(f"spark {a!r}\n  sql {b!r}")
            if len(problems) >= limit:
                break
    return problems
