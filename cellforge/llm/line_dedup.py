"""Remove lines that many documents repeat, such as notices, menus and footers.

What is known of the lines seen so far is kept in sorted runs of line hashes. The
corpus passes in batches, from the largest document ids to the smallest:

1. A batch's lines are reduced to one row per key, with the number of its
   documents and the largest of their ids.
2. These rows are merge-anti-joined with every run. The keys left over are new and
   become a run of their own. The other rows only add to the counts of known keys.
3. Whenever a level holds FANOUT runs, they are compacted into one run of the next
   level, so that a batch meets a number of runs that grows with the logarithm of
   the number of batches.

As later batches hold smaller ids only, a run's entry names the last document with
its line, which is the one that keeps it. Runs are bucketed by key: they are never
shuffled again, however often they are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.durable import durable
from cellforge.llm.texts import id_and_text, read_table
from cellforge.plans.etl import session_database
from cellforge.session import run_id, work_path

#: Shorter lines always stay: headings, list items and short answers repeat by chance.
MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 8
FANOUT = 4

BLANKS = " \t\n\v\f\r"


def line_key(line: str) -> bytes | None:
    """128 bits for a line without surrounding blanks and in lower case (A-Z); None if it is too short to count."""
    import xxhash

    stripped = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(stripped.encode().lower()) if len(stripped) >= MIN_CHARS else None


def without_lines(text: str, keys: list[bytes]) -> tuple[str, int]:
    """The text without its lines of these keys, and how many went."""
    lines, gone = text.split("\n"), set(keys)
    kept = [line for line in lines if line_key(line) not in gone]
    return "\n".join(kept), len(lines) - len(kept)


def line_keys(docs: DataFrame) -> DataFrame:
    """Columns doc_id and key: one row for each different line of a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = {line_key(line) for line in text.split("\n")} - {None}
                ids += [doc_id] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return docs.mapInArrow(run, "doc_id long, key binary")


class LineRuns:
    """The keys of all lines added so far, each in one of the runs, with ``docs`` and ``last`` from its first batch."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[str]] = []
        self.written = 0
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_runs_{run_id()}"
        self.table, self.repeats = f"{session_database(spark)}.{name}", work_path(spark, name)

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(table) for level in self.levels for table in level]

    def _write(self, rows: DataFrame, level: int) -> DataFrame:
        self.written += 1
        table = f"{self.table}_{self.written}"
        rows.write.bucketBy(self.buckets, "key").sortBy("key").saveAsTable(table)
        self.levels += [[]] * (level + 1 - len(self.levels))
        self.levels[level] = [*self.levels[level], table]
        return self.spark.table(table)

    def add(self, sightings: DataFrame) -> None:
        """Add a batch with one row per key: key, docs (number of documents) and last (the largest id).

        Ids have to be smaller than those of earlier batches.
        """
        new = sightings
        for run in self.runs():
            new = new.join(run, "key", "left_anti")
        own = self._write(new, 0)
        sightings.join(own, "key", "left_anti").write.mode("append").parquet(self.repeats)
        self.compact()

    def compact(self) -> None:
        """Merge the runs of each full level into one run of the next."""
        for level, tables in enumerate(self.levels):
            if len(tables) >= FANOUT:
                merged = self.spark.table(tables[0])
                for table in tables[1:]:
                    merged = merged.union(self.spark.table(table))
                self._write(merged, level + 1)
                self.levels[level] = []
                for table in tables:
                    self.spark.sql(f"DROP TABLE {table}")

    def common(self, min_docs: int) -> DataFrame:
        """Columns key and last of the lines found in at least ``min_docs`` documents."""
        repeats = self.spark.read.schema("key binary, docs long, last long").parquet(self.repeats).groupBy("key").agg(F.sum("docs").alias("more"))
        found = [run.join(repeats, "key", "left").where(F.col("docs") + F.coalesce("more", F.lit(0)) >= min_docs).select("key", "last")
                 for run in self.runs()]
        every = found[0]
        for keys in found[1:]:
            every = every.union(keys)
        return every


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Columns doc_id and keys: the line keys that a document loses, for documents that lose any.

    A line goes from all documents but the one with the largest id if at least
    ``min_docs`` documents have it. Rows that repeat an id count as a document
    each. Rows without an id are not searched and lose nothing; a null text is empty.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs).where(F.col("doc_id").isNotNull())
    path = work_path(spark, f"line-keys-{run_id()}")
    bounds = docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01)
    batch = sum((F.when(F.col("doc_id").cast("double") <= bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    line_keys(rows).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc_id long, key binary, batch int").parquet(path)
    runs = LineRuns(spark)
    for number in range(BATCHES):
        runs.add(lines.where(F.col("batch") == number).groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last")))
    common = durable(runs.common(min_docs))
    return lines.join(common, "key").where("doc_id < last").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the repeated lines taken out of text; null texts become empty."""
    @F.udf(returnType="string", useArrow=True)
    def kept(text: str, keys: list | None) -> str:
        return without_lines(text, keys)[0] if keys else text

    gone = repeated_lines(docs, min_docs)
    joined = docs.select(F.struct(*docs.columns).alias("row")).join(gone, F.col("row.doc_id") == gone["doc_id"], "left")
    text = kept(F.coalesce("row.text", F.lit("")), "keys").alias("text")
    return joined.select(*(text if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it has and loses, and a digest of what stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, digests = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("keys").to_pylist()):
                kept, dropped = without_lines(text, keys) if keys else (text, 0)
                n_lines.append(text.count("\n") + 1)
                n_dropped.append(dropped)
                digests.append(hashlib.sha256(kept.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    docs = read_table(spark, data_dir, "documents")
    return id_and_text(docs).join(repeated_lines(docs), "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(
        run, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
