"""Text operators hold few texts at a time, whatever the size of Spark's batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellforge.llm.texts import TEXTS_AT_ONCE, map_texts


def test_few_texts_at_once(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    rows = map_texts(docs, lambda: lambda texts: {"together": [len(texts)] * len(texts)}, "together long").collect()
    assert sorted(row.doc_id for row in rows) == list(range(3000))
    assert max(row.together for row in rows) <= TEXTS_AT_ONCE
