"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, decides on all of them,
and is stored before the next one starts, so a failed stage can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.durable import durable
from cellforge.llm.few import free_name, split_by_id
from cellforge.llm.near_dedup import near_duplicates
from cellforge.llm.packing import pack_corpus
from cellforge.llm.quality import ACCEPT, fit_quality, held_out, quality_scores
from cellforge.llm.secrets import mask_secrets
from cellforge.llm.suffix_dedup import cut_repeats
from cellforge.llm.texts import read_table
from cellforge.session import run_id, work_path


#: About 50 words of five bytes each, blanks included: shorter repeats are often idioms, titles or quotations.
PASSAGE_BYTES = 250


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    score = free_name(docs, "score")
    return quality_scores(docs, model, docs.columns, score).where(F.col(score) >= ACCEPT).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates.

    Rows that repeat an id and its text become one, or the next stage would cut
    their text from each as a repeat of the other. Rows without an id all stay.
    """
    decided = near_duplicates(docs).where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    special = durable(decided.where(~F.col("kept") | (F.col("rows") > 1)))
    affected, unaffected = split_by_id(docs, special)  # most texts need no shuffle
    single = unaffected.union(affected.join(special, "doc_id", "left_anti").select(docs.columns))
    repeated = special.where("kept")
    if repeated.isEmpty():
        return single
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    once = affected.join(repeated, "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.min(F.struct("doc_id", *others)).alias("row"))
    return single.union(once.select(*(name if name in ("doc_id", "text") else f"row.{name}" for name in docs.columns)))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of PASSAGE_BYTES and more that occur more than once."""
    return _with_length(cut_repeats(docs, PASSAGE_BYTES), docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by the name of their kind."""
    others = [name for name in docs.columns if name != "text"]
    return _with_length(mask_secrets(docs, others), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and give each piece of a document its place in a training sequence."""
    return pack_corpus(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secret scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result stays in the run's folder."""
    folder = work_path(spark, f"corpus-{run_id()}")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
