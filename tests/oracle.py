"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ma.MaskedArray):
        return tuple(None if m else _norm(x) for x, m in zip(v.data.tolist(), np.ma.getmaskarray(v).tolist()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def assert_same(spark_df, sql_df: pd.DataFrame, key: list[str], rel: float = 1e-6, abs_tol: float = 1e-6):
    """Equal row sets, matched by ``key``; floats within tolerance, nulls equal."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(sql_df.columns), (cols, list(sql_df.columns))
    g = {tuple(r[: len(key)]): r for r in rows(got, key + [c for c in cols if c not in key])}
    e = {tuple(r[: len(key)]): r for r in rows(sql_df, key + [c for c in cols if c not in key])}
    assert len(g) == len(got), "duplicate keys in result"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, (f"missing {list(missing)[:5]}", f"extra {list(extra)[:5]}")
    bad = []
    for k, er in e.items():
        gr = g[k]
        if not all(_close(a, b, rel, abs_tol) for a, b in zip(gr, er)):
            bad.append((k, gr, er))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
