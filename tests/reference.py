"""Run a job's reference SQL on DuckDB over the raw export files and compare with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from tillcast.plans.reference_sql import reference_sql

TABLES = ("order_headers", "order_rows", "contacts", "product_export", "product_templates", "stock_levels")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_reference(name: str, folder: str) -> pd.DataFrame:
    return duck(folder).execute(reference_sql(name)).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if len(str(a)) > 10 and len(str(b)) > 10 else str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None) -> None:
    columns = list(columns or expected.columns)
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    a = sorted(_rows(actual, columns), key=_sort_key)
    e = sorted(_rows(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"row differs:\n spark     {ra}\n reference {re_}")


def check_against_reference(spark_df, name: str, folder: str) -> int:
    expected = run_reference(name, folder)
    actual = spark_df.toPandas()
    assert_same_rows(actual, expected, list(spark_df.columns))
    return len(expected)
