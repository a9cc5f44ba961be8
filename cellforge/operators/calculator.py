"""Feature calculators: the two-level aggregation behind every feature.

Level one sums each measure per (entity, dimension value); level two
summarises an entity's cell sums with the task statistics. Several
calculators over one source share a single scan: their cells are formed in
one ``groupingSets`` aggregate (one exchange) and summarised in one
``groupBy`` over the entity (a second exchange), whatever the number of
calculators and tasks. Both exchanges move partially aggregated cells, never
raw events. The map statistics (rate, concat) hold one entry per dimension
value, so their size is bounded by the dimension's cardinality, not by the
entity's row count; percentiles without such a map rank the cells with a
sorted, spillable window instead of a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.operators import stats
from cellforge.operators.cells import prepare_rows, sum_agg
from cellforge.operators.dimensions import bin_of, fit_edges
from cellforge.spec import Calculator, FeatureSpec

GID = "__gid"


def _dim_col(i: int) -> str:
    return f"__dim{i}"


def _sum_col(j: int) -> str:
    return f"__sum{j}"


def _task_col(i: int, name: str) -> str:
    return f"__c{i}__{name}"


def dimension_expr(df: DataFrame, calc: Calculator, edges: list[float] | None = None) -> Column:
    if not calc.binned:
        return F.col(calc.dimension)
    if edges is None:
        edges = fit_edges(df, calc.dimension, calc.bins)
    return bin_of(calc.dimension, edges)


def compute_features(df: DataFrame, spec: FeatureSpec,
                     edges: dict[str, list[float]] | None = None) -> DataFrame:
    """Keys plus every task of every calculator, columns named ``__c<i>__<task>``.

    Bin edges are fitted on ``df`` before the range filter, unless given per
    calculator label in ``edges``.
    """
    spec.validate()
    edges = edges or {}
    keys = list(spec.keys)
    rows = prepare_rows(df, spec)
    calcs = spec.calculators
    for i, c in enumerate(calcs):
        rows = rows.withColumn(_dim_col(i), dimension_expr(df, c, edges.get(c.label)))
    measures = list(dict.fromkeys(m for c in calcs for m in c.measures))
    sums = [sum_agg(rows, m).alias(_sum_col(j)) for j, m in enumerate(measures)]
    n = len(calcs)
    dims = [_dim_col(i) for i in range(n)]
    if n == 1:
        cells = rows.groupBy(*keys, dims[0]).agg(*sums).withColumn(GID, F.lit(0))
        gids = [0]
    else:
        sets = [[*keys, d] for d in dims]
        cells = rows.groupingSets(sets, *keys, *dims).agg(*sums, F.grouping_id().alias(GID))
        full = (1 << n) - 1
        gids = [full ^ (1 << (n - 1 - i)) for i in range(n)]

    # A per-entity list of cells is built only where the output is such a list
    # (rate, concat); a percentile then reads it sorted. Other percentiles
    # rank the entity's cells with a window, a sorted and spillable pass, so a
    # percentile over a high-cardinality dimension never holds all of a hot
    # entity's cells in memory. The cells are then moved to their entity once,
    # and the window and the summary both use that partitioning.
    listed = {(i, t.column) for i, c in enumerate(calcs) for t in c.tasks if t.stat in ("rate", "concat")}
    ranked = [(i, measures.index(m)) for i, c in enumerate(calcs)
              for m in dict.fromkeys(t.column for t in c.tasks if t.stat == "percentile")
              if (i, m) not in listed]
    if ranked:
        cells = cells.repartition(*keys)
        for i, j in ranked:
            part = Window.partitionBy(*keys, GID, F.col(_dim_col(i)).isNull())
            cells = (cells.withColumn(f"__r{i}_{j}", F.row_number().over(part.orderBy(_sum_col(j))) - 1)
                     .withColumn(f"__m{i}_{j}", F.count(F.lit(1)).over(part)))

    aggs, staged, post = [], [], []
    for i, c in enumerate(calcs):
        present = (F.col(GID) == gids[i]) & F.col(_dim_col(i)).isNotNull()
        cells_name = f"__n{i}"
        aggs.append(stats.cells_agg(present).alias(cells_name))
        for m in c.measures:
            j = measures.index(m)
            v = F.col(_sum_col(j))
            aggs.append(stats.total_agg(v, present).alias(f"__t{i}_{j}"))
            if (i, m) in listed:
                aggs.append(stats.pairs_agg(F.col(_dim_col(i)), v, present).alias(f"__p{i}_{j}"))
                if any(t.stat == "percentile" and t.column == m for t in c.tasks):
                    # Sorted once per entity as its own column; every percentile reads it.
                    staged.append(stats.sorted_values(F.col(f"__p{i}_{j}")).alias(f"__s{i}_{j}"))
        for t in c.tasks:
            j = measures.index(t.column)
            total, pairs, count = F.col(f"__t{i}_{j}"), F.col(f"__p{i}_{j}"), F.col(cells_name)
            if t.stat == "sum":
                e = total.cast("double")
            elif t.stat == "mean":
                e = stats.mean_of(total, count)
            elif t.stat == "cells":
                e = count
            elif t.stat == "rate":
                e = stats.rate_of(pairs, total)
            elif t.stat == "concat":
                e = stats.concat_of(pairs)
            elif (i, t.column) in listed:
                e = stats.percentiles_of(F.col(f"__s{i}_{j}"), t.probabilities)
            else:
                names = []
                for k, p in enumerate(t.probabilities):
                    name = f"__q{i}_{j}_{t.name}_{k}"
                    aggs.append(stats.ranked_value_agg(
                        F.col(_sum_col(j)), F.col(f"__r{i}_{j}"), F.col(f"__m{i}_{j}"), p, present).alias(name))
                    names.append(name)
                e = F.array(*[F.col(nm) for nm in names])
            post.append(e.alias(_task_col(i, t.name)))
    summary = cells.groupBy(*keys).agg(*aggs)
    if staged:
        summary = summary.select("*", *staged)
    return summary.select(*keys, *post)


def calculator_view(features: DataFrame, spec: FeatureSpec, label: str) -> DataFrame:
    """One calculator's dataset: the keys, then its features sorted by name."""
    for i, c in enumerate(spec.calculators):
        if c.label == label:
            names = sorted(t.name for t in c.tasks)
            return features.select(*spec.keys, *[F.col(_task_col(i, nm)).alias(nm) for nm in names])
    raise KeyError(f"no calculator named {label!r}")


def feature_calculator(df: DataFrame, spec: FeatureSpec,
                       edges: dict[str, list[float]] | None = None) -> DataFrame:
    """Features of a one-calculator spec: key columns, then tasks sorted by name."""
    if len(spec.calculators) != 1:
        raise ValueError("feature_calculator takes a spec with exactly one calculator")
    return calculator_view(compute_features(df, spec, edges), spec, spec.calculators[0].label)


def all_features(df: DataFrame, spec: FeatureSpec,
                 edges: dict[str, list[float]] | None = None) -> DataFrame:
    """Every calculator's features side by side, one row per entity, in one pass.

    Task names must be distinct across calculators.
    """
    names = [t.name for c in spec.calculators for t in c.tasks]
    if len(set(names)) != len(names):
        raise ValueError("task names repeat across calculators; use calculator_view per calculator")
    feats = compute_features(df, spec, edges)
    cols = []
    for i, c in enumerate(spec.calculators):
        cols += [F.col(_task_col(i, t.name)).alias(t.name) for t in c.tasks]
    return feats.select(*spec.keys, *cols)
