"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["shoppers", "products", "purchases", "order_requests", "feedback", "seen_offers", "products_history"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        text = str(pd.Timestamp(v))
        return text[:10] if text.endswith(" 00:00:00") else text
    if isinstance(v, dt.date):
        return str(v)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df: pd.DataFrame, ref_df: pd.DataFrame, tol: float = 1e-6) -> list[str]:
    """Human-readable differences (empty when equal up to ``tol`` on numbers)."""
    problems = []
    if list(spark_df.columns) != list(ref_df.columns):
        problems.append(f"columns {list(spark_df.columns)} != {list(ref_df.columns)}")
        return problems
    a, b = rows_of(spark_df, list(spark_df.columns)), rows_of(ref_df, list(ref_df.columns))
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    mismatches = 0
    for ra, rb in zip(a, b):
        if not _close(ra, rb, tol):
            mismatches += 1
            if mismatches <= 3:
                problems.append(f"{ra} != {rb}")
    if mismatches:
        problems.append(f"{mismatches} mismatching rows")
    return problems


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
