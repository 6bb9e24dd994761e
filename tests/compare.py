"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` registered as a view."""
    import glob
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_rows: list, sql_rows: list, digits: int = 6, rel: float = 1e-6) -> str | None:
    """None when the two multisets of rows agree (floats to ``digits`` decimals), else a message."""
    left = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v, digits) for v in r) for r in sql_rows), key=_key)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        if not close(a, b, rel):
            return f"first difference: spark {a} vs sql {b}"
    return None
