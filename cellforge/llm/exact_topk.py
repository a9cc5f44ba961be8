"""Exact top-k inner products by distributed histogram selection.

Every query is scored against every vector, in blocks. The scores are integers,
and what leaves a task is not scores but counts of them in the bins of a
histogram. Summed over all blocks, the counts tell which bin holds a query's kth
score; the next pass splits that bin, until it is one score wide. A last pass
then keeps the scores above the kth value and as many ties as are missing, those
with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.llm.durable import durable
from cellforge.llm.texts import read_table

SCALE = 64
BINS = 256
#: Vectors in a block: a pair of blocks makes a score matrix of 8 MB.
BLOCK = 1024
#: Scores have to stay below this; larger ones stop the search.
LARGEST = 2 ** 62


def scaled_vectors(vectors: DataFrame, scale: int = SCALE, *columns: str) -> DataFrame:
    """Columns vec_id, q (each component times ``scale``, still to be rounded down) and the given ones.

    Vectors take no part if they are null or empty, or hold a null or non-finite
    component; neither do rows without an id.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("q"), *columns))


def in_blocks(rows: DataFrame, name: str, n_blocks: int, key: Column, *columns: str) -> DataFrame:
    """Rows dealt into ``n_blocks`` blocks by their id; a block holds vectors of one length only."""
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")
    return (rows.groupBy(block.alias(name), F.size("q").alias("dim"))
            .agg(F.collect_list(F.struct(*columns)).alias(f"{name}_rows")))


def block_pairs(queries: DataFrame, candidates: DataFrame, n_candidate_blocks: int, n_query_blocks: int) -> DataFrame:
    """Each query block, with all columns of ``queries``, beside each candidate block of the same vector length.

    Both sides are shuffled: Spark takes an array for one number when it estimates
    sizes, and would send all vectors through the driver as a small table.
    """
    blocks = in_blocks(queries, "query", n_query_blocks, F.col("vec_id"), *queries.columns)
    everywhere = blocks.withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(n_candidate_blocks - 1))))
    return everywhere.hint("merge").join(candidates, ["candidate", "dim"]).select("query_rows", "candidate_rows")


def matrix(rows: pa.StructArray, dim: int):
    """The vectors of a block, rounded down to whole numbers."""
    import numpy as np

    return np.floor(rows.field("q").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim))


def _modulo(numbers):
    """Whole numbers of any size modulo 2 ** 64."""
    import numpy as np

    rest = np.fmod(numbers, 2.0 ** 64)
    return np.where(rest < 0, -(-np.minimum(rest, 0)).astype("u8"), np.maximum(rest, 0).astype("u8"))


def products(queries, candidates, own):
    """Exact inner products of vectors of whole numbers; those marked as ``own`` may be wrong.

    Floating point is used where it cannot round, else 64-bit arithmetic modulo
    2 ** 64, which is exact for every result that fits.
    """
    import numpy as np

    near = queries @ candidates.T
    if queries.shape[1] * float(np.abs(queries).max()) * float(np.abs(candidates).max()) < 2 ** 53:
        return near.astype("i8")
    if not (own | (np.abs(near) + np.abs(queries) @ np.abs(candidates).T * 2.0 ** -40 < LARGEST)).all():
        raise OverflowError("inner products of these vectors do not fit in 62 bits; scale them down")
    return (_modulo(queries) @ _modulo(candidates).T).view("i8")


def map_scores(pairs: DataFrame, rows_of: Callable, schema: str) -> DataFrame:
    """Run ``rows_of(query ids, low, above, candidate ids, scores, own)`` on each pair of blocks.

    ``own`` marks the scores between a query and rows of its own id.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query, candidate = (batch.column(name)[i].values for name in ("query_rows", "candidate_rows"))
                dim = len(query.field("q")[0])
                ids, low, above, others = (column.to_numpy(zero_copy_only=False) for column in (
                    query.field("vec_id"), query.field("low"), query.field("above"), candidate.field("vec_id")))
                own = ids[:, None] == others[None, :]
                columns = rows_of(ids, low, above, others, products(matrix(query, dim), matrix(candidate, dim), own), own)
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return pairs.mapInArrow(run, schema)


def histogram_counts(span: int, width: int, k: int):
    """Per query: counts of its scores from ``low`` up to ``low + span``, in bins of ``width``.

    Bins below the one where a block alone has k scores cannot hold the kth.
    """
    def rows_of(ids, low, above, others, scores, own):
        import numpy as np

        height = scores - low[:, None]
        bins = np.where(own | (height < 0) | (height >= span), BINS, height // width)
        cells = np.arange(len(ids))[:, None] * (BINS + 1) + bins
        counts = np.bincount(cells.ravel(), minlength=len(ids) * (BINS + 1)).reshape(-1, BINS + 1)[:, :BINS]
        from_top = counts[:, ::-1].cumsum(1)[:, ::-1]
        row, kept = np.nonzero((counts > 0) & (from_top - counts < k))
        return ids[row], kept, counts[row, kept]
    return rows_of


def best_of_block(k: int):
    """Per query: its scores above the kth value ``low``, and the smallest ids that tie with it."""
    def rows_of(ids, low, above, others, scores, own):
        import numpy as np

        order = np.argsort(others, kind="stable")
        scores, own, others = scores[:, order], own[:, order], others[order]
        tie = (scores == low[:, None]) & ~own
        kept = (scores > low[:, None]) & ~own | tie & (tie.cumsum(1) <= (k - above)[:, None])
        row, column = np.nonzero(kept)
        return ids[row], others[column], scores[row, column]
    return rows_of


def narrowed(counts: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """Move each query's ``low`` to the bin with its kth score; ``above`` counts the scores over that bin.

    Queries with fewer than k scores end at their lowest one.
    """
    summed = counts.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
    over = F.sum("n").over(Window.partitionBy("vec_id").orderBy(F.desc("bin"))) - F.col("n")
    bins = summed.withColumn("over", over).join(queries, "vec_id").where(F.col("over") + F.col("above") < k)
    lowest = F.min(F.struct("bin", "over"))
    moved = bins.groupBy("vec_id").agg(lowest.alias("found"))
    return (queries.hint("merge").join(moved, "vec_id")
            .select("vec_id", "q", (F.col("low") + F.col("found.bin") * width).alias("low"),
                    (F.col("above") + F.col("found.over")).alias("above")))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k best-scoring other rows of each query row: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the query rows. Ties
    go to the smaller id; queries with fewer than k candidates get them all. Only
    vectors of the same length are compared. An exact repeat of a row counts once.
    Scores of 2 ** 62 and more raise an error.
    """
    rows = durable(scaled_vectors(vectors).distinct())
    n_rows, n_queries, square = rows.agg(
        F.count(F.lit(1)), F.count(F.when(is_query, 1)),
        F.max(F.aggregate("q", F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) * (F.abs(x) + 1)))).first()
    largest = int(min(square or 0, LARGEST - 2)) + 1
    n_blocks, n_query_blocks = 1 + n_rows // BLOCK, 1 + n_queries // BLOCK
    candidates = in_blocks(rows, "candidate", n_blocks, F.col("vec_id"), "vec_id", "q")
    queries = rows.where(is_query).withColumns({"low": F.lit(-largest).cast("long"), "above": F.lit(0).cast("long")})
    span = 2 * largest + 1
    while span > 1:
        width = -(-span // BINS)
        counts = map_scores(block_pairs(queries, candidates, n_blocks, n_query_blocks),
                            histogram_counts(span, width, k), "vec_id long, bin long, n long")
        queries = durable(narrowed(counts, queries, width, k))
        span = width
    best = map_scores(block_pairs(queries, candidates, n_blocks, n_query_blocks), best_of_block(k),
                      "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every embedding whose id is divisible by 20."""
    return exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
