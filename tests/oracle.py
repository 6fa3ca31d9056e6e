"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((1, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((0, f"{float(x):+.6e}" if x < 0 else f"{float(x):.6e}"))
        else:
            out.append((0, repr(x)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    num = (int, float)
    if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Spark rows equal DuckDB rows as multisets (floats within tolerance)."""
    got = spark_df.toPandas()
    exp = duckdb_result(tables_dir, sql)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    g = sorted(rows_of(got), key=_key)
    e = sorted(rows_of(exp), key=_key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(g)
