"""Hard negatives for contrastive training: near misses for each anchor and positive.

An anchor's positives are its best-scoring rows of the same label; its hard
negatives are rows of other labels that score almost as well. Both are found by
threshold joins, which look only at pairs that can reach a score:

1. Vectors lie in blocks with an inverted index, which holds for each dimension the
   vectors that have an entry there. The dimensions with the least weight come
   first. As long as the norm of a vector's first dimensions is too small to lift
   any anchor of the block pair to its threshold, they are left out of the index.
2. The index is read from the heaviest dimension down. Partial scores are summed, and
   a vector is dropped as soon as its partial scores and the norms of what is
   missing show that no anchor can reach its threshold with it.
3. The vectors left are scored exactly.
4. Anchors whose windows are not full yet go on to a join with a lower threshold.

What leaves a task are at most the best few rows of each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.llm.durable import durable
from cellforge.llm.exact_topk import BLOCK, LARGEST, block_pairs, in_blocks, matrix, products, scaled_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Thresholds for positives, as parts of the largest score that an anchor could have.
POSITIVE_STEPS = (0.7, 0.4, 0.1, -1.0)
#: Thresholds for negatives, as parts of their window below its upper end; the last one is its lower end.
NEGATIVE_STEPS = (0.1, 0.4)
#: Dimensions summed between two looks at the bounds.
SLICE = 8
#: Bounds are widened by this part, so that rounding cannot drop a pair.
SLACK = 1e-9


def within_reach(queries, candidates, thresholds):
    """Numbers of the candidates that may reach the threshold of some query, found through an inverted index."""
    import numpy as np

    order = np.argsort(np.square(candidates).sum(0), kind="stable")
    queries, candidates = queries[:, order], candidates[:, order]
    n_dims = len(order)
    query_norms, norms = (np.sqrt(np.pad(np.square(rows).cumsum(1), ((0, 0), (1, 0)))) * (1 + SLACK) for rows in (queries, candidates))
    omitted = np.zeros(len(candidates), dtype="i8")
    if (thresholds > 0).all():
        omitted += (norms * (query_norms.T / thresholds).max(1) < 1).cumprod(1).sum(1) - 1
    indexed = np.where(np.arange(n_dims) >= omitted[:, None], candidates, 0)
    alive = np.flatnonzero(omitted < n_dims)
    sums = np.zeros((len(queries), len(alive)))
    for end in range(n_dims, 0, -SLICE):
        start = max(0, end - SLICE)
        sums += queries[:, start:end] @ indexed[alive, start:end].T
        missing = np.maximum(start, omitted[alive])
        bounds = sums + query_norms[:, missing] * norms[alive, missing]
        kept = (bounds + SLACK * query_norms[:, -1:] * norms[alive, -1] >= thresholds[:, None]).any(0)
        alive, sums = alive[kept], sums[:, kept]
    return alive


def best_in_windows(queries: DataFrame, candidates: DataFrame, n_blocks: int, n_query_blocks: int, same_label: bool, k: int) -> DataFrame:
    """The first k rows of each window: anchor, positive, vec_id and score.

    ``queries`` has vec_id, q, label and windows, an array of (positive, low, high):
    the scores that a window takes, and what it belongs to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            for i in range(batch.num_rows):
                query, candidate = (batch.column(name)[i].values for name in ("query_rows", "candidate_rows"))
                dim = len(query.field("q")[0])
                ids, labels, others, other_labels = (np.array(rows.field(name)) for rows in (query, candidate) for name in ("vec_id", "label"))
                anchors, vectors = matrix(query, dim), matrix(candidate, dim)
                windows = query.field("windows").to_pylist()
                reached = within_reach(anchors, vectors, np.array([min(window["low"] for window in own) for own in windows], dtype="f8"))
                reached = reached[np.argsort(others[reached], kind="stable")]
                if not len(reached):
                    continue
                others, own = others[reached], ids[:, None] == others[reached]
                scores = products(anchors, vectors[reached], own)
                wanted = ((labels[:, None] == other_labels[reached]) == same_label) & ~own
                found = []
                for row, own_windows in enumerate(windows):
                    usable = np.flatnonzero(wanted[row])
                    usable = usable[np.argsort(-scores[row, usable], kind="stable")]
                    falling = -scores[row, usable]
                    for window in own_windows:
                        first = np.searchsorted(falling, -window["high"])
                        last = min(first + k, np.searchsorted(falling, -window["low"], side="right"))
                        found += [(ids[row], window["positive"], others[j], scores[row, j]) for j in usable[first:last]]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], ["anchor", "positive", "vec_id", "score"])

    found = block_pairs(queries, candidates, n_blocks, n_query_blocks).mapInArrow(run, "anchor long, positive long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def filled_windows(queries: DataFrame, low: list[Column], join, k: int) -> DataFrame:
    """Lower the windows' thresholds step by step until each holds k rows or has reached its last threshold.

    ``queries`` has vec_id, q, label and windows with positive and high; ``low``
    gives a window's threshold at each step, from ``window`` and the query's columns.
    """
    results = []
    for step in low:
        lowered = queries.withColumn("windows", F.transform("windows", lambda window: F.struct(
            window["positive"].alias("positive"), step(window).alias("low"), window["high"].alias("high"))))
        found = durable(join(lowered, k))
        if step is low[-1]:
            return _union([*results, found])
        full = found.where(F.col("place") == k).select("anchor", "positive")
        results.append(found.hint("merge").join(full, ["anchor", "positive"], "left_semi"))
        done = full.groupBy(F.col("anchor").alias("vec_id")).agg(F.collect_set("positive").alias("done"))
        rest = F.filter("windows", lambda window: ~F.coalesce(F.array_contains("done", window["positive"]), F.lit(False)))
        queries = durable(queries.hint("merge").join(done, "vec_id", "left").withColumn("windows", rest).drop("done").where(F.size("windows") > 0))
        if queries.isEmpty():
            return _union(results)


def _union(parts: list[DataFrame]) -> DataFrame:
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score 50 to 95 percent of the positive's score.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors.
    Columns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. A score is the inner product of the vectors, scaled and rounded
    down to whole numbers; higher scores come first, ties by smaller id. Anchors
    with too few rows of their label or in a window get what there is. Rows take
    no part without an id or label, or if the vector is null, empty or has a null or
    non-finite component. Only vectors of one length are compared. Of rows with the
    same id, the one with the smallest label and vector counts.
    """
    labelled = scaled_vectors(vectors.where(F.col("label").isNotNull()), scale, F.col("label").cast("long").alias("label"))
    rows = durable(labelled.groupBy("vec_id").agg(F.min(F.struct("label", "q")).alias("row")).select("vec_id", "row.label", "row.q"))
    norm = F.sqrt(F.aggregate("q", F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) * (F.abs(x) + 1)))
    n_rows, n_anchors, longest = rows.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1)), F.max(norm)).first()
    n_blocks, n_query_blocks = 1 + n_rows // BLOCK, 1 + n_anchors // BLOCK
    candidates = in_blocks(rows, "candidate", n_blocks, F.col("vec_id"), "vec_id", "label", "q")

    def join(same_label: bool):
        return lambda queries, k: best_in_windows(queries, candidates, n_blocks, n_query_blocks, same_label, k)

    anchors = rows.where(is_anchor)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("positive"), F.lit(LARGEST).cast("long").alias("high")))
    lows = [lambda window, part=part: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), norm * F.lit((longest or 0.0) * part))).cast("long")
            for part in POSITIVE_STEPS]
    best = filled_windows(anchors.withColumn("windows", whole), lows, join(True), positives)
    best = durable(best.select("anchor", F.col("vec_id").alias("positive"), F.col("score").alias("positive_score")))

    # 95 and 50 percent of a score in whole numbers; below 0 there is no score between the two.
    high, floor = F.expr("positive_score - (positive_score + 19) div 20"), F.expr("(positive_score + 1) div 2")
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor").alias("vec_id")).agg(
        F.collect_list(F.struct("positive", high.alias("high"), floor.alias("floor"))).alias("windows"))
    lows = [*(lambda window, part=part: F.greatest(window["floor"], window["high"] - F.ceil((window["high"] - window["floor"]) * F.lit(part)))
              for part in NEGATIVE_STEPS), lambda window: window["floor"]]
    found = filled_windows(anchors.hint("merge").join(windows, "vec_id"), lows, join(False), negatives)
    return found.hint("merge").join(best, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
