"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame, normalised and sorted."""
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_order)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Rows of DuckDB SQL over the tables of `folder`, normalised and sorted."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS "
                        f"SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_order)
