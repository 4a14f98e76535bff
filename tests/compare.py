"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if v is pd.NaT:
        return None
    return v


def rows_of(frame: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in frame[cols].itertuples(index=False, name=None):
        out.append(tuple(None if (x is not None and not isinstance(x, (list, tuple, np.ndarray, dict)) and pd.isna(x)
                                  and not (isinstance(x, float) and math.isnan(x) and False)) else _norm(x, digits)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(result, sql: str, folder: str, digits: int = 6, tol: float = 1e-9) -> None:
    """The Spark DataFrame ``result`` holds the same multiset of rows as ``sql``.

    Rows are paired after sorting on values rounded to ``digits``; floats then have to
    agree within ``tol``.
    """
    got = result.toPandas()
    want = duck(sql, folder)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols, 15), rows_of(want, cols, 15)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"

    def key(r):
        return tuple((x is None, str(_norm(x, digits) if not isinstance(x, str) else x)) for x in r)

    g, w = sorted(g, key=key), sorted(w, key=key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, tol)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
