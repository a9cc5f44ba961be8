"""Reusable reporting operators: top-k, rolling day windows, key skew, column quality.

All of them aggregate before any per-group window, so a window partition holds
one row per (group, day) or (group, value), not raw events, and no group's
raw rows are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rnk") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties broken by the order list).

    Spark applies the rank limit per partition before the window's exchange
    (WindowGroupLimit), so only the top rows of each group are shuffled.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rnk") -> DataFrame:
    """The first n rows by ``order``, numbered 1..n.

    ``orderBy().limit()`` runs as a top-k: each task keeps its n best rows and
    only those reach the final single-task merge.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rolling_day_sum(daily: DataFrame, keys: list[str], day: str, value: str, days: int,
                    out: str) -> DataFrame:
    """Sum of ``value`` over the ``days`` calendar days ending on each row's day.

    ``daily`` holds one row per (keys, day); missing days count 0. The frame
    is a range over day numbers, so gaps need no filling.
    """
    day_no = F.datediff(F.to_date(F.col(day)), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*keys).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn(out, F.sum(value).over(w))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, nulls included as their own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("actions"))


def text_column_quality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, nulls, blanks (empty after trimming) and distinct non-null values.

    One aggregate pass over the table; the one-row result is turned into one
    row per column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n{i}"),
                 F.count(F.when(F.col(c).isNotNull() & (F.trim(F.col(c)) == ""), 1)).alias(f"__b{i}"),
                 F.countDistinct(F.col(c)).alias(f"__d{i}")]
    one = df.agg(*aggs)
    parts = ", ".join(f"'{c}', __rows, __n{i}, __b{i}, __d{i}" for i, c in enumerate(columns))
    return one.selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, rows, nulls, blanks, distinct_values)")
