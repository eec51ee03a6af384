"""Comparison helpers: run expected-result SQL in DuckDB and compare results as bags."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("inspection_feed_a", "inspection_feed_b", "pt_curve", "feed_files", "refrigerant_curve")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, digits) + 0.0
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, dt.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int = 6) -> Counter:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None))


def _close(x, y) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def _pair_within_tolerance(missing: Counter, extra: Counter):
    """Match leftover rows whose numbers differ only by floating-point rounding."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if len(row) == len(other) and all(_close(x, y) for x, y in zip(row, other)):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same_bag(spark_df, expected: pd.DataFrame, digits: int = 6, show: int = 5):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, got.columns, digits), rows_of(expected, expected.columns, digits)
    missing, extra = b - a, a - b
    missing, extra = _pair_within_tolerance(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"missing e.g. {list(missing)[:show]}; unexpected e.g. {list(extra)[:show]}")
    return len(got)
