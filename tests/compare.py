"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "sheet_rows", "model_params", "segment_rules"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, key=None, rel=1e-9, abs_=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    sort_cols = key or cols
    g = sorted((tuple(_norm(x) for x in row) for row in got[cols].astype(object).itertuples(index=False)),
               key=lambda r: tuple((x is None, str(type(x)), x) for x in (r[cols.index(c)] for c in sort_cols)))
    e = sorted((tuple(_norm(x) for x in row) for row in expected[cols].astype(object).itertuples(index=False)),
               key=lambda r: tuple((x is None, str(type(x)), x) for x in (r[cols.index(c)] for c in sort_cols)))
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, rg, re_)
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (c, rg, re_)
            else:
                a2 = a.to_pydatetime() if hasattr(a, "to_pydatetime") else a
                b2 = b.to_pydatetime() if hasattr(b, "to_pydatetime") else b
                assert a2 == b2, (c, rg, re_)
