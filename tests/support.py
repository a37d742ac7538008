"""Helpers shared by the tests: data folders, DuckDB runs of expected-result SQL and
order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trade_messages", "socket_lines", "mysql_changes", "oracle_changes", "pipeline_specs", "side_lines"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    """Run expected-result SQL on DuckDB over the tables of ``data_dir``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, np.ma.MaskedArray):
        v = [None if m else x for x, m in zip(v.data, np.ma.getmaskarray(v))]
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isnan(f):
            return None
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return round(f, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)), cols


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, limit: int = 5) -> str | None:
    """None when both hold the same rows (as multisets) with the same columns; else a description."""
    a, ca = rows_of(spark_pdf)
    b, cb = rows_of(duck_pdf)
    if ca != cb:
        return f"columns differ: {ca} vs {cb}"
    if a == b:
        return None
    from collections import Counter
    ca_, cb_ = Counter(a), Counter(b)
    only_a = list((ca_ - cb_).elements())[:limit]
    only_b = list((cb_ - ca_).elements())[:limit]
    return (f"rows differ: spark {len(a)} vs sql {len(b)}\n only spark: {only_a}\n only sql: {only_b}")
