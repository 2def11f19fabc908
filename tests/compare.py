"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from cropsignal.sources.tables import INPUT_TABLES


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def duck_columns(con, sql: str):
    return [d[0] for d in con.execute(sql).description]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v, 5))) for v in row)


def assert_same_rows(got, want, context: str = "", rel: float = 1e-7):
    """Same multiset of rows, floats equal to a relative tolerance."""
    if len(got) != len(want):
        extra = list((Counter(got) - Counter(want)).elements())[:3]
        missing = list((Counter(want) - Counter(got)).elements())[:3]
        raise AssertionError(f"{context}: {len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        if not _close(g, w, rel):
            raise AssertionError(f"{context}: row {g} differs from expected {w}")
