"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "bond_register", "fx_feed", "holding_lots", "portfolio_uploads", "auction_pages", "auction_notices",
    "purchase_scenarios",
]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"columns missing from the result: {missing}"
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n  got      {ra}\n  expected {re_}")
