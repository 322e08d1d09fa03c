"""Compare a Spark result with an SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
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
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = _rows(got, cols), _rows(want, cols)
    assert len(a) == len(b), f"rows: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)
