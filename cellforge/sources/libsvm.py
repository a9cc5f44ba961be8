"""LIBSVM text: labelled vectors with one-based indices of the non-zero slots.

Vectors are handled by their stored entries. A row costs what its non-zero slots
cost, whatever the vector's width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.functions.vectors import sparse_vector


def nonzero_entries(vector: str) -> Column:
    """The non-zero slots of a dense or sparse vector as an ascending array of structs: slot, value."""
    stored = F.unwrap_udt(vector)
    dense = F.transform(stored["values"], lambda value, slot: F.struct(slot.alias("slot"), value.alias("value")))
    sparse = F.zip_with(stored["indices"], stored["values"], lambda slot, value: F.struct(slot.alias("slot"), value.alias("value")))
    return F.filter(F.when(stored["type"] == 1, dense).otherwise(sparse), lambda entry: entry["value"] != 0.0)


def write_libsvm(df: DataFrame, path: str, label_col: str = "label", features_col: str = "features") -> str:
    """Write (label, features) as LIBSVM text, a line for each row in the order of the rows, replacing the folder."""
    pairs = F.transform(nonzero_entries(features_col), lambda entry: F.concat_ws(":", (entry["slot"] + 1).cast("string"), entry["value"].cast("string")))
    line = F.concat_ws(" ", F.col(label_col).cast("double").cast("string"), pairs)
    df.select(line.alias("value")).write.mode("overwrite").text(path)
    return path


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """(label, features) with zero-based indices and an explicit width."""
    return spark.read.format("libsvm").option("numFeatures", int(width)).load(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Columns line_no and value: the lines of all text files under ``path``, counted from 1 in order of file name.

    A piece of a file is read by one task, in order. So a line's number is its place
    in its piece plus the lines of all pieces before, which are counted first; the
    lines themselves are neither sorted nor shuffled.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("place"))
    pieces = lines.groupBy("file", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1))  # one row per piece
    offsets = pieces.select("file", "start", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, ["file", "start"]).select((F.col("place") + F.col("offset")).alias("line_no"), "value")


def read_numbered_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Columns line_no, label, features and entries (the number of index:value pairs).

    Line numbers tell equal rows apart and stay the same on every read. Blank lines
    and comments are counted, but give no row.
    """
    lines = numbered_lines(spark, path).select("line_no", F.trim("value").alias("line")).where("line <> '' AND NOT startswith(line, '#')")
    parts = F.split("line", r"\s+")
    pairs = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda pair: F.split(pair, ":"))
    rows = lines.select("line_no", parts[0].cast("double").alias("label"), pairs.alias("pairs"))
    vector = sparse_vector(width, F.transform("pairs", lambda pair: pair[0].cast("int") - 1), F.transform("pairs", lambda pair: pair[1].cast("double")))
    return rows.select("line_no", "label", vector.alias("features"), F.size("pairs").alias("entries"))


def libsvm_width(spark: SparkSession, path: str) -> int:
    """The largest index in the files."""
    last = F.element_at(F.split(F.trim("value"), r"\s+"), -1)
    return spark.read.text(path).select(F.max(F.regexp_extract(last, r"^(\d+):", 1).try_cast("int"))).first()[0] or 0
