"""Dimension operators: the column, or bin number, that divides an entity's rows.

A categorical dimension is a column used as is. A binned dimension assigns a
numeric value to one of ``bins`` equal-width bins whose edges are fitted on
the whole table (every date and entity): e_i = min + i * (max - min) / bins,
rounded to two decimals half away from zero on the double's shortest text.
Bins are right-closed and the outer bins are open-ended, so every non-null
value lands in a bin: bin = number of interior edges e_1..e_{bins-1} strictly
below the value.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_edges(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """(idx int, edge double) for idx 0..bins, from one global min/max pass.

    Rows with a null value are ignored. Equal rounded edges are kept as they
    are; a constant column gives bins + 1 equal edges.
    """
    x = F.col(column).cast("double")
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    return (bounds
            .select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins))).alias("idx"))
            .select(F.col("idx").cast("int").alias("idx"),
                    F.round(F.col("lo") + F.col("idx") * (F.col("hi") - F.col("lo")) / F.lit(bins), 2)
                    .alias("edge")))


def fit_edges(df: DataFrame, column: str, bins: int = 10) -> list[float]:
    """The bins + 1 edges as Python floats (a fitted parameter of bounded size); none if every value is null."""
    rows = equal_width_edges(df, column, bins).orderBy("idx").collect()
    return [r["edge"] for r in rows if r["edge"] is not None]


def bin_of(value: str | Column, edges: list[float]) -> Column:
    """Right-closed bin index of ``value``; null stays null, and without edges every value has a null bin.

    One comparison per interior edge, so the expression stays inside
    whole-stage code generation and needs no join with the edges.
    """
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    if not edges:
        return F.lit(None).cast("int")
    interior = edges[1:-1]
    if not interior:
        return F.when(x.isNotNull(), F.lit(0))
    count = reduce(add, [(x > F.lit(float(e))).cast("int") for e in interior])
    return F.when(x.isNotNull(), count)
