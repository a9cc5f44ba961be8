"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ["user_click_order", "user_profile", "user_labels", "category_dim", "feature_dict",
               "train_samples", "app_log_raw", "customer", "orders", "lineitem", "part"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    """A hashable, order-free form of a value; floats rounded to ``digits`` significant digits."""
    if v is None:
        return None
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), digits) for x in v.toArray())
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted(((norm(k), norm(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=9):
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def rows_of_sql(con, sql, digits=9):
    return Counter(tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits: int = 9):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
                             f"unexpected: {extra}\nmissing: {missing}")
