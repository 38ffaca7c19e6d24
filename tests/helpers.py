"""Helpers for comparing Spark results with DuckDB statements and hand-written rows."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb

from dimforge.sources.manifest import SOURCE_NAMES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each source registered as a view under its name."""
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        return (2, f"{v:.6e}")
    if isinstance(v, (int,)):
        return (2, f"{float(v):.6e}")
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, repr([_key(x) for x in v]))
    return (5, str(v))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], *, ordered: bool = False) -> None:
    """Equal as bags of rows (or as sequences), with a tolerance on doubles."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: [_key(v) for v in r])
        e = sorted(e, key=lambda r: [_key(v) for v in r])
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"row {i} differs:\n  {x}\n  {y}"
