"""Shared pieces of the text operators: reading rows and mapping them by Arrow batch.

Python workers import nothing here at module level beyond Arrow, so each operator
pays only for the libraries it uses.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Spark's own batches hold 10,000 rows: with long texts, a large part of a worker's memory.
TEXTS_AT_ONCE = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes, from ``folder`` or the folder TOKENIZER_DIR names.

    Vocabularies have a fixed size of a few megabytes, so operators send the
    bytes along with their tasks; executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only doc_id and text, null text as empty: what a text operator reads of a corpus."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most TEXTS_AT_ONCE, so that few texts are Python objects at the same time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def map_texts(docs: DataFrame, rows_of: Callable[[], Callable[[list], dict[str, list]]], schema: str,
              keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add columns computed from each text to the columns named by ``keep``: one output row per document.

    ``rows_of()`` runs once per task and returns a function from a list of texts
    to the added columns, by name; ``schema`` declares them. State it keeps
    (such as a table of known words) therefore lives as long as the task.
    """
    added = to_arrow_schema(T.StructType.fromDDL(schema))
    texts = id_and_text(docs) if list(keep) == ["doc_id"] else docs.withColumn("text", F.coalesce("text", F.lit(""))).select(
        *dict.fromkeys([*keep, "text"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = rows_of()
        for batch in few_rows(batches):
            columns = compute(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), *(pa.array(columns[field.name], field.type) for field in added)],
                [*keep, *added.names])

    return texts.mapInArrow(run, T.StructType([*(texts.schema[name] for name in keep), *T.StructType.fromDDL(schema)]))
