"""Compare a Spark job's result with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "daily_quotes",
    "instruments",
    "exchanges",
    "basket_closes",
    "watchlists",
]


def data_dir(name: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, str):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _date_like(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same multiset of rows; floats equal within ``tol``; column names must match."""
    assert list(spark_df.columns) == list(ref_df.columns), (
        list(spark_df.columns),
        list(ref_df.columns),
    )
    cols = list(spark_df.columns)
    a = sorted((tuple(_date_like(v) for v in r) for r in _rows(spark_df, cols)), key=_key)
    b = sorted((tuple(_date_like(v) for v in r) for r in _rows(ref_df, cols)), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, cols):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
            else:
                ok = x == y
            if not ok:
                bad.append((c, ra, rb))
                break
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
