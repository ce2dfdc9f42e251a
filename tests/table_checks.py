"""Helpers of the tests: input folders, DuckDB views over the same tables, a comparer of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9,
                     abs_: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows as multisets, doubles within a tolerance."""
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    exp_df = con.execute(sql).fetchdf()
    assert list(exp_df.columns) == cols, (list(exp_df.columns), cols)
    exp = [tuple(_norm(v) for v in row) for row in exp_df.astype(object).itertuples(index=False)]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
