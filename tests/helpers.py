"""Comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]").astype(str)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64")
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    out = out.astype(object).where(out.notna(), None)
    key = out.map(lambda v: "\x00" if v is None else str(v))
    order = key.sort_values(list(key.columns)).index
    return out.loc[order].reset_index(drop=True)


def assert_same_rows(spark_df, sql: str, tables_dir: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _normal(got, digits), _normal(want, digits)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for c in g.columns:
        gc, wc = g[c].tolist(), w[c].tolist()
        if gc != wc:
            bad = [i for i, (a, b) in enumerate(zip(gc, wc)) if a != b][:5]
            raise AssertionError(f"column {c} differs at rows {bad}: "
                                 f"{[gc[i] for i in bad]} vs {[wc[i] for i in bad]}")
    return len(g)
