"""Comparison helpers: Spark results against DuckDB statements over the same files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["order_feed", "orders_loaded", "orders_flat", "region_map", "employees", "job_requests"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _canon_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon_value(x) for x in v)
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return "<null>"
    if isinstance(v, (float, np.floating)):
        r = round(float(v), 6)
        return int(r) if r.is_integer() else r
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.date, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    return v


def canonical_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(str(_canon_value(v)) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = canonical_rows(got), canonical_rows(expected)
    if a != b:
        extra = [r for r in set(a) - set(b)][:5]
        missing = [r for r in set(b) - set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in result: {extra}; "
                             f"only expected: {missing}")


def close(a: float, b: float, tol: float = 1e-6) -> bool:
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
