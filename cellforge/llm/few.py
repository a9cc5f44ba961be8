"""Joins of a corpus with the few documents that something was found in.

An ordinary join would shuffle every text. Here the ids in question are first put
into a bitmap of fixed size, at most BITS / 8 bytes, which every task gets. Documents
whose bit is not set stay where they are; only the others are shuffled. When the
ids outgrow the bitmap, more documents are shuffled than needed, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.durable import durable

#: 8 MB: with a million ids, one unaffected document in 70 is shuffled too.
BITS = 2 ** 26
#: Bits in one of Spark's bitmaps.
WORD = 2 ** 15


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose doc_id may be among those of ``ids``, and the rows whose doc_id is not."""
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BITS))
    bitmaps = durable(ids.select(F.floor(place / WORD).alias("word"), (place % WORD).alias("bit")).groupBy("word").agg(
        F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring(bitmaps["bits"], F.floor(place % WORD / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    joined = docs.join(F.broadcast(bitmaps), F.floor(place / WORD) == bitmaps["word"], "left")
    return tuple(joined.where(kept).select(*(docs[name] for name in docs.columns)) for kept in (found, ~found))


def join_few(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` left-joined with ``found`` on doc_id; the other columns of ``found`` need names that ``docs`` lacks."""
    found = durable(found)
    affected, others = split_by_id(docs, found)
    added = [field for field in found.schema if field.name != "doc_id"]
    return affected.join(found, "doc_id", "left").select(*docs.columns, *(field.name for field in added)).union(
        others.select("*", *(F.lit(None).cast(field.dataType).alias(field.name) for field in added)))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
