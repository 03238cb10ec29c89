"""Comparing a Spark result with a DuckDB reference query over the same stored tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-9) -> None:
    """Same columns (by name) and the same multiset of rows, floats compared with tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    order = keys or cols
    idx = [cols.index(k) for k in order]
    g = sorted(_rows(got, cols), key=lambda r: _key([r[i] for i in idx]))
    e = sorted(_rows(expected, cols), key=lambda r: _key([r[i] for i in idx]))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            assert _close(a, b, rel), f"column {c}: {a!r} != {b!r} in row {rg} vs {re_}"
