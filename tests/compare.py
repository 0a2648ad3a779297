"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("trips_jan", "trips_feb", "zone_lookup", "weather_hourly")


def duckdb_rows(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _rows(records, digits):
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in records),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """Same columns and the same multiset of rows, floats rounded to ``digits``."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got = _rows([tuple(r) for r in spark_df.collect()], digits)
    pdf = expected.astype(object).where(expected.notna(), None)
    want = _rows([tuple(r) for r in pdf.itertuples(index=False)], digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
