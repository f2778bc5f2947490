"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb


def duckdb_rows(sql: str, folder: str, tables: Iterable[str]) -> list[tuple]:
    """Run DuckDB SQL over views of the named Parquet tables in ``folder``."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def same_value(a, b, rel: float = 1e-9) -> bool:
    a, b = norm(a), norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_value(a[k], b[k], rel) for k in a)
    return a == b


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence],
                     key: Sequence[int] | None = None) -> None:
    """Rows equal as multisets, by ``key`` positions when given."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    if key is None:
        sort = lambda rows: sorted((tuple(map(repr, map(norm, r))), r) for r in rows)
        pairs = zip([r for _, r in sort(actual)], [r for _, r in sort(expected)])
    else:
        index = {tuple(norm(r[i]) for i in key): r for r in expected}
        assert len(index) == len(expected), "expected rows repeat a key"
        pairs = [(r, index.get(tuple(norm(r[i]) for i in key))) for r in actual]
    bad = [(a, e) for a, e in pairs if e is None or not all(same_value(x, y) for x, y in zip(a, e))]
    assert not bad, bad[:5]
