"""Near-duplicate documents: MinHash candidates, confirmed on full shingle sets.

1. Each document's distinct word shingles are hashed by many universal hash
   functions; the minima are its signature. Documents with equal sets are one class.
2. Classes whose signatures agree on a whole band are candidates. Each links to the
   smallest id of its band bucket, and the components of these links are families.
3. Within a family all pairs are compared. A family is dealt into blocks, and every
   pair of blocks is a task's work of its own, so no family is gathered whole.
   Signatures rule out pairs that are far apart; the rest is decided on full sets.
   A pair of blocks reports a spanning forest of its links, not every pair.
4. The components of the confirmed links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.components import connected_components
from cellforge.llm.durable import durable
from cellforge.llm.few import split_by_id
from cellforge.llm.shingles import mixed, shingle_sets
from cellforge.llm.texts import few_rows, id_and_text, map_texts, read_table

#: 32 bands of 4 minima miss a pair of similarity 0.75 about five times in a million.
BANDS, ROWS = 32, 4
SIMILARITY_PERCENT = 75
#: Signatures this far below the threshold (6 standard deviations) rule a pair out.
SIGNATURE_MARGIN = 0.24
#: Classes in a block of a family.
BLOCK = 256
#: Shingles that a block comparison holds as columns at a time.
COLUMNS = 4096


def hash_family(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``n`` universal hash functions from 32 to 32 bits."""
    numbers = mixed(np.arange(1, 2 * n + 1, dtype="u8") + np.uint64(seed << 32))
    return numbers[:n] | np.uint64(1), numbers[n:]


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    multipliers, offsets = functions
    least = np.full(len(multipliers), np.iinfo("u8").max, dtype="u8")
    for start in range(0, len(shingles), 512):
        values = (shingles[start:start + 512, None] >> np.uint64(32)) * multipliers + offsets
        np.minimum(least, (values >> np.uint64(32)).min(0), out=least)
    return least.astype("<u4")


def sketches(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: n_shingles, set_id (equal for equal sets) and signature; the latter two are null without words."""
    def rows_of():
        functions = hash_family(bands * rows)

        def compute(texts: list[str]) -> dict[str, list]:
            columns: dict[str, list] = {"n_shingles": [], "set_id": [], "signature": []}
            for shingles in shingle_sets(texts):
                columns["n_shingles"].append(len(shingles))
                both = mixed(shingles), mixed(shingles + np.uint64(1))
                columns["set_id"].append(b"".join(half.sum().tobytes() for half in both) if len(shingles) else None)
                columns["signature"].append(signature(shingles, functions).tobytes() if len(shingles) else None)
            return columns
        return compute

    return map_texts(docs, rows_of, "n_shingles long, set_id binary, signature binary")


def candidate_families(classes: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Columns node and component: classes connected by agreeing on whole bands."""
    width = 4 * rows
    keys = F.array(*(F.xxhash64(F.lit(band), F.substring("signature", 1 + band * width, width)) for band in range(bands)))
    buckets = classes.select("doc_id", F.explode(keys).alias("bucket"))
    first = buckets.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return connected_components(buckets.join(first, "bucket").where("doc_id > first").select("doc_id", "first"))


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, label, len(label)).min(1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def similar_pairs(sets: list[np.ndarray], signatures: np.ndarray, percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """Matrix of pairs whose shared shingles are at least ``percent`` of their union."""
    n = len(sets)
    close = np.stack([(signatures == one).mean(1) for one in signatures]) >= percent / 100 - SIGNATURE_MARGIN
    close &= ~np.eye(n, dtype=bool)
    if not close.any():
        return close
    compared = np.flatnonzero(close.any(0))
    sizes = np.array([len(sets[i]) for i in compared])
    _, column, times = np.unique(np.concatenate([sets[i] for i in compared]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(compared)), sizes)
    shared = times[column] > 1
    order = np.argsort(column[shared], kind="stable")
    row, column = row[shared][order], column[shared][order]
    common = np.zeros((len(compared), len(compared)))
    start = 0
    while start < len(column):
        end = np.searchsorted(column, column[start] + COLUMNS)
        holds = np.zeros((len(compared), COLUMNS), dtype="f4")
        holds[row[start:end], column[start:end] - column[start]] = 1
        common += holds @ holds.T
        start = end
    union = sizes[:, None] + sizes - common
    linked = np.zeros_like(close)
    linked[np.ix_(compared, compared)] = 100 * common >= percent * union
    return linked & close


def confirmed_links(docs: DataFrame, members: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Links (doc_id, other) that connect all similar pairs within each family.

    ``members`` has doc_id, family and signature; ``docs`` the texts.
    """
    blocks = members.groupBy("family").agg((1 + F.floor((F.count(F.lit(1)) - 1) / BLOCK)).alias("blocks"))
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = [shingles.tobytes() for shingles in shingle_sets(batch.column("text").to_pylist())]
            names = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(sets, pa.binary())], [*names, "shingles"])

    texts = placed.join(split_by_id(id_and_text(docs), members)[0], "doc_id")
    sets = texts.select("doc_id", "family", "blocks", "block", "signature", "text").mapInArrow(
        with_sets, "doc_id long, family long, blocks long, block long, signature binary, shingles binary")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = (sets.withColumn("other", others)
             .groupBy("family", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
             .agg(F.collect_list(F.struct("doc_id", "signature", "shingles")).alias("rows")).select("rows"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column("rows"):
                ids = np.array(cell.values.field("doc_id"))
                order = np.argsort(ids)
                shingles, signatures = (cell.values.field(name).to_pylist() for name in ("shingles", "signature"))
                sets = [np.frombuffer(shingles[i], dtype="u8") for i in order]
                minima = np.stack([np.frombuffer(signatures[i], dtype="<u4") for i in order])
                first = _forest(similar_pairs(sets, minima, percent))
                linked = np.flatnonzero(first != np.arange(len(first)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[order][linked]), pa.array(ids[order][first[linked]])], ["doc_id", "other"])

    return cells.mapInArrow(compare, "doc_id long, other long")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id of its group) and kept (whether it is that one).

    Two documents are linked if their shared shingles are at least ``percent`` of
    all their shingles; links carry on. Documents without words link with nothing.
    Ids should be unique: rows that repeat an id and text are each returned, with
    the same result. Rows without an id stand alone, with a null component_id, and are kept.
    """
    sketched = durable(sketches(docs))
    classes = sketched.where(F.col("doc_id").isNotNull() & F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.min("doc_id").alias("first"))
    one_each = sketched.join(classes, (sketched["doc_id"] == classes["first"]) & (sketched["set_id"] == classes["set_id"])).select(
        "doc_id", "signature").distinct()
    one_each = durable(one_each)
    families = candidate_families(one_each)
    members = one_each.join(families, F.col("doc_id") == F.col("node")).select("doc_id", F.col("component").alias("family"), "signature")
    groups = connected_components(confirmed_links(docs, members, percent))
    class_groups = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first").alias("group"))
    component = F.coalesce("group", "doc_id")
    return sketched.join(class_groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
