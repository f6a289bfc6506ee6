"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_frame(sql: str, table_dir: str) -> pd.DataFrame:
    """Run ``sql`` in an in-process DuckDB with every ``*.parquet`` of ``table_dir`` as a view."""
    con = duckdb.connect()
    try:
        for path in glob.glob(os.path.join(table_dir, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v, digits: int):
    """A comparable form: NaN/NaT as None, dates as midnight timestamps, integral floats as ints."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time()).isoformat(sep=" ")
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(frame: pd.DataFrame, digits: int) -> Counter:
    frame = frame.astype(object).where(pd.notna(frame), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in frame.itertuples(index=False, name=None))


def differences(spark_df: DataFrame, sql: str, table_dir: str, digits: int = 6) -> dict:
    """Multiset difference between the Spark rows and the reference rows (column names must agree)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, table_dir)
    if list(got.columns) != list(want.columns):
        return {"columns": (list(got.columns), list(want.columns))}
    g, w = rows_of(got, digits), rows_of(want, digits)
    missing, extra = w - g, g - w
    return {"rows": (sum(g.values()), sum(w.values())), "missing": list(missing.items())[:5],
            "extra": list(extra.items())[:5]} if missing or extra else {}
