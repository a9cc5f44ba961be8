"""Statistic operators over an entity's cell sums v_1..v_n.

Each statistic is an aggregate over cells (rows of one entity, each holding
one dimension value ``d`` and its sum ``v``) plus, for the list statistics, a
projection after the aggregate:

* sum: sum of v, 0 without cells;
* mean: sum of v / n, null without cells;
* cells: n, the number of observed cells;
* rate: map d -> v / sum of v, or d -> v when the sum is 0; empty without cells;
* concat: map d -> v; empty without cells;
* percentile: for each probability p, sorted(v)[ceil((n - 1) * p)], zero-based
  and not interpolated, ranks in exact integer arithmetic; zeros without cells.

``present`` marks the cells that count (for example a non-null dimension), so
an entity whose rows all lack the dimension still gets a row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_agg(v: Column, present: Column) -> Column:
    return F.coalesce(F.sum(F.when(present, v)), F.lit(0))


def cells_agg(present: Column) -> Column:
    return F.count(F.when(present, F.lit(1)))


def pairs_agg(d: Column, v: Column, present: Column) -> Column:
    """Unsorted array<struct<d, v>> of the present cells (nulls are skipped)."""
    return F.collect_list(F.when(present, F.struct(d.alias("d"), v.alias("v"))))


def mean_of(total: Column, cells: Column) -> Column:
    return F.when(cells > 0, total.cast("double") / cells.cast("double"))


def rate_of(pairs: Column, total: Column) -> Column:
    """Map d -> v / total (or v when total is 0), keys in ascending order."""
    t = total.cast("double")
    shares = F.transform(F.array_sort(pairs), lambda p: F.struct(
        p.getField("d").alias("key"),
        F.when(t == 0, p.getField("v").cast("double"))
         .otherwise(p.getField("v").cast("double") / t).alias("value")))
    return F.map_from_entries(shares)


def concat_of(pairs: Column) -> Column:
    """Map d -> v, keys in ascending order."""
    return F.map_from_entries(F.transform(F.array_sort(pairs), lambda p: F.struct(
        p.getField("d").alias("key"), p.getField("v").cast("double").alias("value"))))


def sorted_values(pairs: Column) -> Column:
    return F.array_sort(F.transform(pairs, lambda p: p.getField("v").cast("double")))


def percentiles_of(sorted_vals: Column, probabilities: tuple[Fraction, ...]) -> Column:
    """array<double>: sorted_vals[ceil((n - 1) * p)] per p; zeros when empty."""
    n = F.size(sorted_vals).cast("long")
    out = []
    for p in probabilities:
        rank = exact_rank(n, p.numerator, p.denominator)
        out.append(F.when(n > 0, F.element_at(sorted_vals, (rank + 1).cast("int")))
                   .otherwise(F.lit(0.0)))
    return F.array(*out)


def exact_rank(n: Column, a: int, b: int) -> Column:
    """ceil((n - 1) * a / b) for n >= 1, as an exact integer.

    The numerator (n - 1) * a + b - 1 is reduced to a multiple of b before the
    division, so the quotient is an exact integer for any realistic n.
    """
    numer = (n - F.lit(1)) * F.lit(a).cast("long") + F.lit(b - 1).cast("long")
    whole = numer - F.pmod(numer, F.lit(b).cast("long"))
    return (whole / F.lit(b).cast("long")).cast("long")


def ranked_value_agg(v: Column, rank: Column, n: Column, p: Fraction, present: Column) -> Column:
    """Aggregate picking sorted(v)[ceil((n - 1) * p)] from cells ranked 0..n-1 by v.

    ``rank`` and ``n`` come from a window over the entity's present cells;
    the result is 0.0 when the entity has no cell.
    """
    target = exact_rank(n.cast("long"), p.numerator, p.denominator)
    return F.coalesce(F.max(F.when(present & (rank == target), v.cast("double"))), F.lit(0.0))
