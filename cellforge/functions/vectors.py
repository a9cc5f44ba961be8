"""ML vector columns built with Spark expressions.

``array_to_vector`` only makes dense vectors. A sparse vector is built as the
JSON form of ``VectorUDT``'s storage struct and read back with a vector
schema, which stays inside the JVM and needs no Python UDF.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VECTOR_HOLDER = T.StructType([T.StructField("v", VectorUDT())])

# Splits sparse "index:value" text into pairs: commas or any blanks.
PAIR_SEPARATORS = r"[,\s]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sparse_vector(size: int | Column, indices: Column, values: Column) -> Column:
    """A sparse vector from ascending int indices and double values."""
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    storage = F.struct(
        F.lit(0).cast("byte").alias("type"),
        size_col.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"))
    return F.from_json(F.to_json(F.struct(storage.alias("v"))), _VECTOR_HOLDER).getField("v")


def dense_vector(values: Column) -> Column:
    """A dense vector from an array of numbers."""
    return array_to_vector(values.cast("array<double>"))


def vector_values(vec: str | Column) -> Column:
    """All slots of a vector as array<double>."""
    return vector_to_array(_col(vec))


def pairs_to_sparse_vector(pairs: Column, size: int) -> Column:
    """Sparse vector from array<struct<i:int, v:double>>; the pairs are sorted here."""
    s = F.array_sort(pairs)
    return sparse_vector(size, F.transform(s, lambda p: p.getField("i")),
                         F.transform(s, lambda p: p.getField("v")))


def map_to_sparse_vector(m: str | Column, size: int) -> Column:
    """Sparse vector of ``size`` slots from a map of slot index to value.

    Keys outside 0..size-1 (for example an "unknown" category -1) are dropped;
    a null map gives the zero vector.
    """
    entries = F.coalesce(F.map_entries(_col(m)), F.array())
    pairs = F.transform(
        F.filter(entries, lambda e: (e.getField("key") >= 0) & (e.getField("key") < size)),
        lambda e: F.struct(e.getField("key").cast("int").alias("i"),
                           e.getField("value").cast("double").alias("v")))
    return pairs_to_sparse_vector(pairs, size)


def _not_finite(value: Column) -> Column:
    return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))


def sparse_pairs(text: Column) -> Column:
    """array<struct<x double, v double>> of the ``index:value`` tokens of trimmed text.

    A token that is not exactly two numbers gives nulls in its pair.
    """
    tokens = F.filter(F.split(text, PAIR_SEPARATORS), lambda s: s != F.lit(""))
    parts = F.transform(tokens, lambda tok: F.split(tok, ":"))
    return F.transform(parts, lambda p: F.struct(
        F.when(F.size(p) == 2, p[0].try_cast("double")).alias("x"),
        F.when(F.size(p) == 2, p[1].try_cast("double")).alias("v")))


def sparse_reason(pairs: Column, size: int) -> Column:
    """The first problem of parsed pairs: bad_pair, negative_index, index_out_of_range, repeated_index."""
    idx = F.transform(pairs, lambda p: p.getField("x"))
    return (F.when(F.exists(pairs, lambda p: _not_finite(p.getField("x")) | _not_finite(p.getField("v"))
                            | (p.getField("x") != F.floor(p.getField("x")))), F.lit("bad_pair"))
            .when(F.exists(idx, lambda x: x < 0), F.lit("negative_index"))
            .when(F.exists(idx, lambda x: x >= size), F.lit("index_out_of_range"))
            .when(F.size(F.array_distinct(idx)) != F.size(idx), F.lit("repeated_index")))


def sparse_from_pairs(pairs: Column, size: int) -> Column:
    typed = F.transform(pairs, lambda p: F.struct(p.getField("x").cast("int").alias("i"), p.getField("v").alias("v")))
    return pairs_to_sparse_vector(typed, size)


def dense_values(text: Column) -> Column:
    """array<double> of comma-separated numbers (null where a value does not parse)."""
    return F.transform(F.split(text, ","), lambda s: F.trim(s).try_cast("double"))


def dense_reason(text: Column, vals: Column, size: int | None) -> Column:
    reason = F.when(text.isNull() | (text == ""), F.lit("empty_text")).when(
        F.exists(vals, _not_finite), F.lit("bad_value"))
    if size is not None:
        reason = reason.when(F.size(vals) != size, F.lit("wrong_size"))
    return reason


def parse_sparse_text(text: str | Column, size: int) -> Column:
    """Parse zero-based ``index:value`` text into struct<vector, reason>.

    Pairs are split by commas or blanks and may come in any order; an index may
    be written as ``3.0``. Empty text is the zero vector. ``reason`` names the
    first problem (bad_pair, negative_index, index_out_of_range,
    repeated_index); the vector is null whenever reason is set. For whole
    tables prefer :func:`parse_feature_column`, which evaluates the token
    arrays once per row.
    """
    t = F.trim(_col(text))
    pairs = sparse_pairs(t)
    reason = F.when(t.isNull(), F.lit("null_text")).otherwise(sparse_reason(pairs, size))
    return F.struct(F.when(reason.isNull(), sparse_from_pairs(pairs, size)).alias("vector"),
                    reason.alias("reason"))


def parse_dense_text(text: str | Column, size: int | None = None) -> Column:
    """Parse comma-separated numbers into struct<vector, size, reason>.

    Blanks around values are ignored. With ``size`` given, another count of
    values is rejected as wrong_size.
    """
    t = F.trim(_col(text))
    vals = dense_values(t)
    reason = dense_reason(t, vals, size)
    return F.struct(F.when(reason.isNull(), dense_vector(vals)).alias("vector"),
                    F.size(vals).alias("size"), reason.alias("reason"))


def parse_feature_text(text: str | Column, size: int) -> Column:
    """Sparse parse for text with a colon or empty text, dense parse otherwise.

    Returns struct<vector, reason>.
    """
    t = F.trim(_col(text))
    sparse = parse_sparse_text(t, size)
    dense = parse_dense_text(t, size)
    is_sparse = t.contains(":") | (t == "")
    return F.when(t.isNull(), F.struct(F.lit(None).cast(VectorUDT()).alias("vector"),
                                       F.lit("null_text").alias("reason"))).when(
        is_sparse, sparse).otherwise(
        F.struct(dense.getField("vector").alias("vector"), dense.getField("reason").alias("reason")))


def parse_feature_column(df: DataFrame, text_col: str, size: int, *, keep: list[str] | None = None,
                         vector_col: str = "features", reason_col: str = "reason") -> DataFrame:
    """Add the parsed vector and reject reason of a feature text column to ``df``.

    Same rules as :func:`parse_feature_text`, staged in projections: the token
    arrays are computed once per row as columns, and the checks and the
    vector read those columns instead of re-splitting the text.
    """
    keep = list(df.columns if keep is None else keep)
    t = F.trim(F.col(text_col))
    is_sparse = t.contains(":") | (t == "")
    staged = df.select(*keep, t.alias("__t"), is_sparse.alias("__sparse"))
    staged = staged.select(
        *keep, "__t", "__sparse",
        F.when(F.col("__sparse"), sparse_pairs(F.col("__t"))).alias("__pairs"),
        F.when(~F.col("__sparse"), dense_values(F.col("__t"))).alias("__vals"))
    reason = (F.when(F.col("__t").isNull(), F.lit("null_text"))
              .when(F.col("__sparse"), sparse_reason(F.col("__pairs"), size))
              .otherwise(dense_reason(F.col("__t"), F.col("__vals"), size)))
    staged = staged.select(*keep, "__sparse", "__pairs", "__vals", reason.alias(reason_col))
    vector = F.when(F.col(reason_col).isNull(), F.when(
        F.col("__sparse"), sparse_from_pairs(F.col("__pairs"), size)).otherwise(dense_vector(F.col("__vals"))))
    return staged.select(*keep, vector.alias(vector_col), reason_col)


def rows_where_null(df: DataFrame, flag_col: str, keep: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``flag_col`` is null, with the ``keep`` columns.

    Written as a generator that emits each row zero or one times, not as a
    filter: the optimizer pushes filters below projections by inlining the
    projected expressions, which would re-run every parsing step inside the
    filter; a generator keeps the staged columns computed once.
    """
    one = F.when(F.col(flag_col).isNull(), F.array(F.struct(*[F.col(c) for c in keep])))
    return df.select(F.inline(F.coalesce(one, F.array().cast(
        T.ArrayType(T.StructType([df.schema[c] for c in keep]))))))
