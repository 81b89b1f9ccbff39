"""Comparing a Spark result with rows from DuckDB or a brute-force version."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "meter_exports", "series_files", "property_logs", "notifications", "places",
    "entity_docs", "subscriptions", "model_registry",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def canon(v):
    """A hashable, tolerance-free form of a cell: floats to 9 significant digits."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return canon(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out: Counter = Counter()
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out[tuple(None if (x is pd.NaT) else canon(x) for x in rec)] += 1
    return out


def assert_same_rows(spark_df, other: pd.DataFrame, label: str = "") -> None:
    """Same columns (by name) and the same multiset of rows."""
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(other.columns), (label, list(got.columns), list(other.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(other, cols)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{label}: {sum((a - b).values())} rows only in Spark, e.g. {only_a}; "
                             f"{sum((b - a).values())} only in the other, e.g. {only_b}")
