"""Day comparisons and daily decay weights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def day_of(col: str | Column) -> Column:
    """The calendar day of a date, timestamp or ISO date text column; null for malformed text.

    Malformed text yields null rather than failing the whole job, so such a
    row is simply not in any day range.
    """
    return F.try_to_date(F.col(col) if isinstance(col, str) else col)


def after_day_filter(df: DataFrame, column: str, after: str) -> Column:
    """Rows whose ``column`` falls on a day strictly after ``after``.

    For ISO ``yyyy-MM-dd`` text a later day is also a larger string, so the
    plain string comparison is added as well: unlike ``to_date`` it reaches the
    Parquet reader as a pushed filter and lets row groups be skipped. The
    by-day comparison keeps the result exact.
    """
    day = dt.date.fromisoformat(after)
    exact = day_of(column) > F.lit(day)
    if isinstance(df.schema[column].dataType, T.StringType):
        return (F.col(column) > F.lit(after)) & exact
    return exact


def on_or_before_day_filter(df: DataFrame, column: str, day: str) -> Column:
    d = dt.date.fromisoformat(day)
    exact = day_of(column) <= F.lit(d)
    if isinstance(df.schema[column].dataType, T.StringType):
        nxt = (d + dt.timedelta(days=1)).isoformat()
        return (F.col(column) < F.lit(nxt)) & exact
    return exact


def decay_weight(column: str | Column, factor: float, as_of: dt.date) -> Column:
    """``factor ** d`` where d is the number of days from the row's day to ``as_of``.

    Days after ``as_of`` get weights above 1; the weight filters nothing.
    """
    return F.pow(F.lit(float(factor)), F.datediff(F.lit(as_of), day_of(column)).cast("double"))
