"""Row preparation and the measure operator: one sum per measure per cell.

A cell is one observed (entity, dimension value). Cells are formed with a
plain ``groupBy``, so Spark aggregates partially on the map side and shuffles
cells rather than raw events; a hot entity's rows collapse into at most one
row per dimension value per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.functions.dates import after_day_filter, decay_weight
from cellforge.spec import FeatureSpec

WEIGHT = "__weight"


def prepare_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Only the spec's columns, rows in range, null keys dropped, decay weight added."""
    spec.validate()
    rows = df.select(*spec.columns())
    cond = None
    for k in spec.keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    if spec.range is not None:
        cond = cond & after_day_filter(rows, spec.range.column, spec.range.after)
    rows = rows.where(cond)
    if spec.range is not None and spec.range.decays:
        rows = rows.withColumn(WEIGHT, decay_weight(spec.range.column, spec.range.factor,
                                                    spec.range.as_of_day()))
    return rows


def measure_value(rows: DataFrame, measure: str) -> Column:
    """The measure as a summable value, weighted when the rows carry a decay weight.

    Integers stay exact (long), numeric text is cast to double (malformed text
    raises under ANSI mode), doubles and decimals pass through.
    """
    t = rows.schema[measure].dataType
    c = F.col(measure)
    if isinstance(t, T.StringType):
        x = F.trim(c).cast("double")
    elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        x = c.cast("long")
    elif isinstance(t, T.DecimalType):
        x = c
    elif isinstance(t, (T.FloatType, T.DoubleType)):
        x = c.cast("double")
    else:
        raise TypeError(f"measure {measure!r} has type {t.simpleString()}, which cannot be summed")
    if WEIGHT in rows.columns:
        x = x.cast("double") * F.col(WEIGHT)
    return x


def sum_agg(rows: DataFrame, measure: str) -> Column:
    """Cell sum of a measure; null measures add 0."""
    return F.coalesce(F.sum(measure_value(rows, measure)), F.lit(0))


def cell_sums(rows: DataFrame, keys: list[str] | tuple[str, ...], dimension: str | Column,
              measures: dict[str, str], dim_name: str | None = None) -> DataFrame:
    """(keys..., dimension, one sum per output name) for every observed cell.

    ``measures`` maps output column names to measure columns. Rows with a null
    dimension form their own cell; callers drop it when it must not count.
    """
    dim = F.col(dimension) if isinstance(dimension, str) else dimension
    if dim_name is not None:
        dim = dim.alias(dim_name)
    return rows.groupBy(*keys, dim).agg(*[sum_agg(rows, m).alias(name) for name, m in measures.items()])
