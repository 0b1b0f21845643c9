"""Helpers for comparing Spark results with DuckDB reference SQL or hand results."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bars", "ticks", "bar_requests", "bar_pages", "author_queries", "author_hits", "work_pages",
          "trading_sessions"]


class Rows:
    """Query result as column names and Python rows; keeps null and NaN apart."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self):
        return len(self.rows)

    def col(self, name: str) -> list:
        i = self.columns.index(name)
        return [r[i] for r in self.rows]


def _from_arrow(tbl) -> Rows:
    cols = tbl.column_names
    data = [tbl.column(i).to_pylist() for i in range(len(cols))]
    return Rows(cols, list(zip(*data)) if cols else [])


def duck(root: str, sql: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return _from_arrow(con.sql(sql).to_arrow_table())


def collect(df) -> Rows:
    return _from_arrow(df.toArrow())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (v - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64").item()
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]").astype("int64").item()
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return str(v)[:26]
    if v is pd.NA:
        return None
    return v


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(res: Rows, cols: list[str]) -> list[tuple]:
    idx = [res.columns.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in res.rows]


def assert_frames_match(got: Rows, want: Rows, key: list[str] | None = None,
                        rel: float = 1e-6, abs_: float = 1e-9) -> None:
    cols = list(want.columns)
    assert set(cols) <= set(got.columns), f"missing columns: {set(cols) - set(got.columns)}"
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sk(r):
        return tuple((r[i] is None, str(r[i])) for i in idx)

    g.sort(key=sk)
    w.sort(key=sk)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
