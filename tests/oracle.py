"""Compare a job's DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(sf_dir: str, sql: str) -> pd.DataFrame:
    return duck(sf_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b)
        )
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None, tol: float = 1e-6) -> None:
    """Same columns in the same order, same row count, and equal rows matched by ``key``."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows = rows_of(actual, cols)
    e_rows = rows_of(expected, cols)
    if key:
        idx = [cols.index(k) for k in key]
        sort_key = lambda r: tuple((x is None, x) for x in (r[i] for i in idx))
    else:
        sort_key = lambda r: tuple((x is None, str(x)) for x in r)
    a_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    for a, e in zip(a_rows, e_rows):
        bad = [(c, x, y) for c, x, y in zip(cols, a, e) if not _close(x, y, tol)]
        assert not bad, (bad, a)
