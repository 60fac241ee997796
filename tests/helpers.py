"""Comparison helpers: run SQL in DuckDB over a table folder, compare results as bags."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from orderlens.sources.tables import SCHEMAS


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            if v.is_integer() and abs(v) < 2 ** 53:
                out.append((1, f"{int(v):+021d}"))
            else:
                out.append((1, f"{v:+.6e}"))
        else:
            out.append((2, str(v)))
    return out


def same_bag(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row lists hold the same rows (order ignored), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9):
                    return f"rows differ: {ra} vs {rb}"
            elif va != vb:
                return f"rows differ: {ra} vs {rb}"
    return None
