"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from vectors that fall on the same side of random planes.
It is then refined: whoever is near a vector's neighbour is probably near the
vector, so the neighbours of each vector are compared with each other and every
vector keeps its nearest ones.

Edges at or above the threshold are confirmed in double precision; their
components are the groups. Within a group all vectors are compared, in pairs of
blocks, so link counts do not depend on how long the lists are. Lists full of a
vector's own group may have missed links to others. So all vectors are compared
again under new planes, now only with vectors outside their group, until that finds
no link and an audit, which compares a sample with all vectors, finds hardly any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.llm.components import connected_components
from cellforge.llm.durable import durable
from cellforge.llm.texts import read_table

SIMILARITY = 0.95
NEIGHBOURS = 8
#: Independent sets of planes for the first graph.
PLANE_SETS = 12
#: Vectors compared with each other at a time.
GROUP = 64
#: Vectors in a block when a group of near-duplicates is compared completely.
BLOCK = 512
#: Rounded vectors can be off by this much; edges from here on are confirmed exactly.
ROUNDING = 0.03
#: Refinement ends when fewer than this share of the graph's edges change.
SETTLED = 0.002
AUDIT_VECTORS, AUDIT_RECALL = 256, 0.99
#: Searches for links between groups before giving up with an error.
SEARCHES = 20


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Columns node (smallest vec_id), vector and copies: distinct vectors that have a direction."""
    x = F.transform("embedding", lambda value: value.cast("double"))
    finite = F.forall("embedding", lambda value: F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False)))
    nonzero = F.exists("embedding", lambda value: value != 0)
    return (vectors.where(F.col("vec_id").isNotNull() & finite & nonzero).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"))
            .groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))


def unit_rows(rows: pa.Array, dim: int) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision; scaling first keeps squares in range."""
    matrix = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rounded_with_sides(vectors: DataFrame, n_vectors: int, search: int = 0) -> DataFrame:
    """Columns node, small (the vector in one byte a component) and sides (its side of each set of planes, as a number).

    Each ``search`` has planes of its own.
    """
    planes_in_set = max(1, int(np.log2(1 + n_vectors / 16)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("vector").value_lengths())
            for dim in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dim))
                unit = unit_rows(part.column("vector"), dim)
                planes = np.random.default_rng([int(dim), search]).normal(size=(dim, PLANE_SETS * planes_in_set))
                above = (unit @ planes > 0).reshape(len(unit), PLANE_SETS, planes_in_set)
                sides = (above * (1 << np.arange(planes_in_set))).sum(2) + (int(dim) << 32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array([row.tobytes() for row in np.rint(unit * 127).astype("i1")]), pa.array(sides.tolist(), pa.list_(pa.int64()))],
                    ["node", "small", "sides"])

    return vectors.select("node", "vector").mapInArrow(run, "node long, small binary, sides array<long>")


def compared(members: DataFrame, key: Column, k: int) -> DataFrame:
    """Compare the members that share a key; each gets its k nearest among them that beat its ``floor``.

    ``members`` has node, small, floor and own; those with the same ``own`` are not
    compared. Many members are dealt into smaller groups.
    Returns node, other, similarity.
    """
    keyed = members.withColumn("key", key)
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    group = F.pmod(F.xxhash64("node", "key"), 1 + F.floor((F.col("size") - 1) / GROUP))
    groups = keyed.join(sizes, "key").groupBy("key", group.alias("group")).agg(
        F.collect_list(F.struct("node", "small", "floor", "own")).alias("rows")).select("rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows in batch.column("rows"):
                nodes, floor, own = (rows.values.field(name).to_numpy(zero_copy_only=False) for name in ("node", "floor", "own"))
                small = rows.values.field("small").to_pylist()
                if len(nodes) < 2 or len(set(map(len, small))) > 1:
                    continue
                matrix = np.frombuffer(b"".join(small), dtype="i1").reshape(len(nodes), -1).astype("f4")
                matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
                similar = matrix @ matrix.T
                similar[own[:, None] == own] = -2
                best = np.argsort(-similar, axis=1)[:, :k]
                values = np.take_along_axis(similar, best, 1)
                row, column = np.nonzero((values > floor[:, None]) & (values > -2))
                found.append((nodes[row], nodes[best[row, column]], values[row, column]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["node", "other", "similarity"])

    return groups.mapInArrow(run, "node long, other long, similarity float")


def nearest(edges: DataFrame, k: int) -> DataFrame:
    """Each node's k most similar partners; ``fresh`` says whether a partner was not in the graph before."""
    once = edges.groupBy("node", "other").agg(F.max("similarity").alias("similarity"), F.min("fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("similarity"), "other"))
    return once.withColumn("place", place).where(F.col("place") <= k)


def refined(graph: DataFrame, rounded: DataFrame, k: int) -> DataFrame:
    """One round: compare the neighbours, in both directions, of every node whose surroundings changed."""
    floors = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= k, F.min("similarity")).otherwise(-1.5).alias("floor"))
    members = rounded.select("node", "small").join(floors, "node", "left").withColumn("floor", F.coalesce("floor", F.lit(-1.5).cast("double"))).withColumn("own", F.col("node"))
    both = graph.select(F.col("node").alias("centre"), F.col("other").alias("node"), "fresh").union(
        graph.select(F.col("other").alias("centre"), "node", "fresh"))
    changed = both.where("fresh").select("centre").distinct()
    around = both.join(changed, "centre", "left_semi").select("centre", "node").distinct().join(members, "node")
    found = compared(around, F.col("centre"), k).withColumn("fresh", F.lit(True))
    return nearest(graph.select("node", "other", "similarity", F.lit(False).alias("fresh")).union(found), k)


def descend(graph: DataFrame, rounded: DataFrame, k: int) -> DataFrame:
    """Refine until hardly any edge changes."""
    while True:
        graph = durable(refined(graph, rounded, k))
        total, fresh = graph.agg(F.count(F.lit(1)), F.count(F.when(F.col("fresh"), 1))).first()
        if fresh <= SETTLED * total:
            return graph


def confirmed(edges: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """The edges (node, other) whose cosine reaches the threshold in double precision."""
    a, b = (vectors.select(F.col("node").alias(name), F.col("vector").alias(f"{name}_vector")) for name in ("node", "other"))
    pairs = edges.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct().join(a, "node").join(b, "other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("node_vector").value_lengths())
            for dim in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dim))
                cosine = (unit_rows(part.column("node_vector"), dim) * unit_rows(part.column("other_vector"), dim)).sum(1)
                yield part.select(["node", "other"]).filter(pa.array(cosine >= similarity))

    return pairs.mapInArrow(run, "node long, other long")


def links_between(vectors: DataFrame, groups: DataFrame, n_vectors: int, search: int, similarity: float, k: int) -> DataFrame:
    """Links (node, other) between different groups, found by comparing all vectors under new planes."""
    rounded = durable(rounded_with_sides(vectors, n_vectors, search).join(groups, "node", "left"))
    members = rounded.select("node", "small", F.lit(similarity - ROUNDING).alias("floor"), F.coalesce("component", "node").alias("own"),
                             F.posexplode("sides").alias("set", "side"))
    return confirmed(compared(members, F.struct("set", "side"), k), vectors, similarity)


def link_counts(vectors: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Columns node and links: for each grouped vector, how many rows other than its copies it links with.

    Every pair of a group is compared, block by block; only counts leave a task.
    """
    blocks = groups.groupBy("component").agg((1 + F.floor((F.count(F.lit(1)) - 1) / BLOCK)).alias("blocks"))
    placed = vectors.join(groups, "node").join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    cells = (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .groupBy("component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
             .agg(F.collect_list(F.struct("node", "vector", "copies", "block")).alias("rows")).select("a", "b", "rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, rows in zip(*(batch.column(name) for name in ("a", "b", "rows"))):
                node, copies, block = (rows.values.field(name).to_numpy() for name in ("node", "copies", "block"))
                unit = unit_rows(rows.values.field("vector"), len(rows.values.field("vector")[0]))
                linked = (unit @ unit.T >= similarity) & (node[:, None] != node)
                if a.as_py() != b.as_py():
                    linked &= block[:, None] != block
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array((linked * copies).sum(1))], ["node", "links"])

    return cells.mapInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def audited_recall(vectors: DataFrame, groups: DataFrame, similarity: float) -> float:
    """Share of a vector's links that lie within its group, on average over sampled vectors that have any.

    AUDIT_VECTORS vectors are compared with all: half of them drawn from all
    vectors, half from different groups, so that large groups do not outweigh small ones.
    """
    one_each = groups.groupBy("component").agg(F.min_by("node", F.xxhash64("node")).alias("node")).select("node")
    drawn = [rows.orderBy(F.xxhash64("node")).limit(AUDIT_VECTORS // 2) for rows in (vectors.select("node"), one_each)]
    sample = vectors.join(drawn[0].union(drawn[1]).distinct(), "node").select("node", "vector").collect()
    by_length: dict[int, list] = {}
    for row in sample:
        by_length.setdefault(len(row["vector"]), []).append(row)
    queries = {dim: (np.array([row["node"] for row in rows]), unit_rows(pa.array([row["vector"] for row in rows]), dim)) for dim, rows in by_length.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("vector").value_lengths())
            for dim in set(lengths.tolist()) & set(queries):
                part = batch.filter(pa.array(lengths == dim))
                ids, unit = queries[dim]
                row, query = np.nonzero(unit_rows(part.column("vector"), dim) @ unit.T >= similarity)
                nodes = part.column("node").to_numpy()[row]
                other = nodes != ids[query]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(ids[query][other])], ["node", "query"])

    links = vectors.select("node", "vector").mapInArrow(run, "node long, query long")
    a, b = groups.toDF("node", "a"), groups.toDF("query", "b")
    within = F.coalesce(F.col("a") == F.col("b"), F.lit(False)).cast("double")
    recall = links.join(a, "node", "left").join(b, "query", "left").groupBy("query").agg(F.avg(within).alias("recall"))
    return recall.agg(F.coalesce(F.avg("recall"), F.lit(1.0))).first()[0]


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, k: int = NEIGHBOURS) -> DataFrame:
    """Per row: vec_id, n_links, component_id (smallest vec_id reachable by links) and kept (whether it is that one).

    Two vectors link if their cosine is at least ``similarity``. Vectors that are
    null, zero or empty, or hold null or non-finite components, link with nothing;
    so do vectors of different lengths. Copies link with each other. Rows without
    an id are kept, with null component_id. Rows that repeat an id count as copies.
    Fails if too many links stay undiscovered.
    """
    distinct = durable(usable_vectors(vectors))
    n_vectors = distinct.count()
    rounded = durable(rounded_with_sides(distinct, n_vectors))
    start = rounded.select("node", "small", F.lit(-1.5).alias("floor"), F.col("node").alias("own"), F.posexplode("sides").alias("set", "side"))
    graph = durable(nearest(compared(start, F.struct("set", "side"), k).withColumn("fresh", F.lit(True)), k))
    graph = descend(graph, rounded, k)
    links = durable(confirmed(graph.where(F.col("similarity") >= similarity - ROUNDING), distinct, similarity))
    for search in range(1, SEARCHES + 1):
        groups = durable(connected_components(links))
        missed = durable(links_between(distinct, groups, n_vectors, search, similarity, k))
        if missed.isEmpty() and audited_recall(distinct, groups, similarity) >= AUDIT_RECALL:
            break
        links = links.union(missed)
    else:
        raise RuntimeError(f"near-duplicate vectors: links between groups are still missing after {SEARCHES} searches")
    counted = distinct.join(groups, "node", "left").join(link_counts(distinct, groups, similarity), "node", "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.join(counted, F.col("vector") == F.col("same"), "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings whose cosine is at least 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
