"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("txn_ledger", "receiver_registry", "fx_rates", "txn_feed")


def duckdb_rows(sql: str, source_dir: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (float, decimal.Decimal)) and not isinstance(v, bool):
        f = float(v)
        return (2, f)
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (4, tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return (4, tuple(_norm(x) for x in v.asDict().values()))
    return (5, str(v))


def _sort_key(row):
    # Sort on everything but with floats rounded coarsely so near-equal
    # values from the two engines line up.
    def k(n):
        kind, val = n
        if kind == 2:
            return (kind, float(f"{val:.6g}"))
        if kind == 4:
            return (kind, tuple(k(x) for x in val))
        return n
    return tuple(k(n) for n in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    ka, va = a
    kb, vb = b
    if ka != kb:
        return False
    if ka == 2:
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_)
    if ka == 4:
        return len(va) == len(vb) and all(_close(x, y, rel, abs_) for x, y in zip(va, vb))
    return va == vb


def compare(spark_rows, duck_rows, rel=1e-9, abs_=1e-6):
    """Return None when equal as multisets, else a short description."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return f"row {i} differs:\n spark {a}\n   ref {b}"
    return None
