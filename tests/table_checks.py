"""Comparison of Spark results with DuckDB over the test tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame, tol: float = 1e-6) -> None:
    """Both results hold the same rows (doubles compared within ``tol``)."""
    cols = list(duck_df.columns)
    got = spark_df.select(*cols).toPandas()
    a, b = rows(got, cols), rows(duck_df, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and abs(u - v) <= tol * max(1.0, abs(v)), (c, x, y)
            else:
                assert u == v, (c, x, y)
