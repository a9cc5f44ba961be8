"""The Encode job for any table: a spec lists the columns, the job writes one vector per row.

Encode job TOML layout::

    [Encode]
        table = "shop.customers_wide"   # catalog name
        id = "c_custkey"
        [[Encode.block]]
            column = "c_mktsegment"
            encoding = "value"          # a slot for every value that occurs
        [[Encode.block]]
            column = "c_acctbal"
            encoding = "bucket"         # a slot for every bucket that occurs
            splits = [0, 2500, 5000, 7500]

Each block is one-hot. Its slots are ordered by frequency, ties by the value's text
or by the lower bucket; one more slot, always the last, takes nulls, NaN and values
that the fit has not seen. Buckets include their lower bound, and the outer ones are
open-ended. The vector is all blocks in the order of the spec.

The fitted encoders hold everything that the vectors need, column conversions
included: a saved pipeline applies to any table with the same columns.
"""

from __future__ import annotations

import math
import tomllib
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.operators.encoding import assembler, frequency_indexer, one_hot
from cellforge.session import run_id, work_path
from cellforge.sources.tables import read_table

ENCODINGS = ("value", "bucket")


@dataclass(frozen=True)
class Block:
    """One column of the table and how it becomes slots of the vector."""

    column: str
    encoding: str = "value"
    splits: tuple[float, ...] = ()


@dataclass(frozen=True)
class EncodeSpec:
    table: str
    id: str
    blocks: tuple[Block, ...]

    @classmethod
    def from_toml(cls, text: str) -> "EncodeSpec":
        job = tomllib.loads(text).get("Encode")
        if not isinstance(job, dict) or not {"table", "id"} <= job.keys():
            raise ValueError("an encode spec needs an [Encode] table with table, id and blocks")
        blocks = []
        for entry in job.get("block", []):
            if unknown := entry.keys() - {"column", "encoding", "splits"}:
                raise ValueError(f"unknown keys in an encode block: {', '.join(sorted(unknown))}")
            if "column" not in entry:
                raise ValueError("an encode block names no column")
            blocks.append(Block(entry["column"], entry.get("encoding", "value"), tuple(map(float, entry.get("splits", ())))))
        return cls(job["table"], job["id"], tuple(blocks)).validate()

    def validate(self) -> "EncodeSpec":
        """Reject a spec that no table could fit."""
        if not self.blocks:
            raise ValueError("an encode spec needs at least one block")
        for block in self.blocks:
            if block.encoding not in ENCODINGS:
                raise ValueError(f"column {block.column!r}: unknown encoding {block.encoding!r}; use {' or '.join(ENCODINGS)}")
            if block.encoding == "value" and block.splits:
                raise ValueError(f"column {block.column!r}: only buckets have splits")
            if block.encoding == "bucket" and (not block.splits or not all(map(math.isfinite, block.splits))
                                               or list(block.splits) != sorted(set(block.splits))):
                raise ValueError(f"column {block.column!r}: splits must be finite, different and ascending")
        return self

    def check_table(self, schema: T.StructType) -> None:
        """Reject a table without the spec's columns, or with types that their encodings cannot take."""
        if missing := [name for name in dict.fromkeys([self.id, *(block.column for block in self.blocks)]) if name not in schema.names]:
            raise ValueError(f"table {self.table} has no column {', '.join(missing)}")
        for block in self.blocks:
            kind = schema[block.column].dataType
            if block.encoding == "bucket" and not isinstance(kind, T.NumericType):
                raise ValueError(f"column {block.column!r} is {kind.simpleString()}, but buckets need a number")
            if isinstance(kind, (T.ArrayType, T.MapType, T.StructType, T.UserDefinedType, T.BinaryType)):
                raise ValueError(f"column {block.column!r} is {kind.simpleString()} and has no text to encode")


def _label(block: Block, kind: T.DataType) -> str:
    """SQL for the text that stands for a row's slot: the value, or the bucket's number with leading zeros; null for null and NaN."""
    column = "`" + block.column.replace("`", "``") + "`"
    if block.encoding == "bucket":
        splits = ", ".join(f"{split!r}D" for split in block.splits)
        label = f"lpad(CAST(size(filter(array({splits}), split -> split <= CAST({column} AS DOUBLE))) AS STRING), 6, '0')"
    else:
        label = f"CAST({column} AS STRING)"
    missing = f"{column} IS NULL" + (f" OR isnan({column})" if isinstance(kind, (T.DoubleType, T.FloatType)) else "")
    return f"CASE WHEN {missing} THEN NULL ELSE {label} END"


def spec_pipeline(spec: EncodeSpec, schema: T.StructType) -> Pipeline:
    """Unfitted encoders from the table's columns to ``features``."""
    numbers = range(len(spec.blocks))
    labels, indexes, vectors = ([f"__{part}_{number}" for number in numbers] for part in ("label", "index", "block"))
    columns = ", ".join(f"{_label(block, schema[block.column].dataType)} AS {name}" for block, name in zip(spec.blocks, labels))
    row_id = "`" + spec.id.replace("`", "``") + "`"
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT {row_id}, {columns} FROM __THIS__"), frequency_indexer(labels, indexes),
                            one_hot(indexes, vectors), assembler(vectors, "features")])


def run_spec_encode_job(spark: SparkSession, spec: EncodeSpec, model_path: str, output_path: str) -> DataFrame:
    """Fit the spec's encoders on its table, save them, and write (id, features) as JSON lines, replacing earlier ones.

    The spec is checked against the table before anything is read. The vectors are
    returned as read back from the files.
    """
    spec.validate()
    table = spark.table(spec.table)
    spec.check_table(table.schema)
    rows = table.select(*dict.fromkeys([spec.id, *(block.column for block in spec.blocks)])).persist()
    try:
        model = spec_pipeline(spec, table.schema).fit(rows)
        model.write().overwrite().save(model_path)
        model.transform(rows).select(spec.id, "features").write.mode("overwrite").json(output_path)
    finally:
        rows.unpersist()
    return read_vectors(spark, output_path, spec.id, table.schema[spec.id].dataType)


def read_vectors(spark: SparkSession, path: str, id_column: str, id_type: T.DataType) -> DataFrame:
    return spark.read.schema(T.StructType([T.StructField(id_column, id_type), T.StructField("features", VectorUDT())])).json(path)


def encode_with_saved(table: DataFrame, model_path: str, id_column: str) -> DataFrame:
    """(id, features) of new rows from saved encoders; slots keep their meaning."""
    return PipelineModel.load(model_path).transform(table).select(id_column, "features")


CUSTOMER_SPEC = """
[Encode]
    table = "customers_wide"
    id = "c_custkey"
    [[Encode.block]]
        column = "c_mktsegment"
    [[Encode.block]]
        column = "c_nationkey"
    [[Encode.block]]
        column = "c_acctbal"
        encoding = "bucket"
        splits = [0, 2500, 5000, 7500]
    [[Encode.block]]
        column = "order_count"
        encoding = "bucket"
        splits = [0, 1, 3, 5, 7, 9]
"""


def spec_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the customers by segment, nation, balance and number of orders."""
    orders = read_table(spark, data_dir, "orders").groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.count(F.lit(1)).alias("order_count"))
    customers = read_table(spark, data_dir, "customer").join(orders, "c_custkey", "left")
    customers.withColumn("order_count", F.coalesce("order_count", F.lit(0))).createOrReplaceTempView("customers_wide")
    return run_spec_encode_job(spark, EncodeSpec.from_toml(CUSTOMER_SPEC), work_path(spark, "encoders", "customers"),
                               work_path(spark, "exports", f"customer_vectors_{run_id()}"))


# Reference SQL (DuckDB dialect): the vectors as lists of slots.
CUSTOMER_VECTORS_SQL = """
WITH n AS (SELECT o_custkey AS k, count(*) AS n FROM orders GROUP BY o_custkey),
w AS (SELECT c_custkey, c_mktsegment, c_nationkey, c_acctbal::DOUBLE AS bal, coalesce(n.n, 0) AS cnt
      FROM customer LEFT JOIN n ON n.k = c_custkey),
l AS (SELECT c_custkey, unnest([
        {'b': 0, 't': c_mktsegment, 'o': 0}, {'b': 1, 't': c_nationkey::VARCHAR, 'o': 0},
        {'b': 2, 't': CASE WHEN NOT isnan(bal) THEN 'x' END, 'o': len(list_filter([0, 2500, 5000, 7500], lambda s: s <= bal))},
        {'b': 3, 't': 'x', 'o': len(list_filter([0, 1, 3, 5, 7, 9], lambda s: s <= cnt))}], recursive := true) FROM w),
s AS (SELECT b, t, o, row_number() OVER (PARTITION BY b ORDER BY count(*) DESC, t, o) - 1 AS i
      FROM l WHERE t IS NOT NULL GROUP BY b, t, o),
z AS (SELECT b, (SELECT count(*) FROM s WHERE s.b = x.b) + 1 AS width FROM range(4) x(b)),
p AS (SELECT l.c_custkey, (SELECT coalesce(sum(width), 0) FROM z WHERE z.b < l.b) + coalesce(s.i, z.width - 1) AS slot
      FROM l JOIN z ON z.b = l.b LEFT JOIN s ON s.b = l.b AND s.t = l.t AND s.o = l.o)
SELECT c_custkey, list_transform(range((SELECT sum(width) FROM z)::BIGINT), lambda j: CASE WHEN list_contains(list(slot), j) THEN 1.0 ELSE 0.0 END) AS features
FROM p GROUP BY c_custkey
"""
