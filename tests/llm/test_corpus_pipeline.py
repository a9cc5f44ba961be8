"""The stages on a table: what each one decides takes effect, and clean documents stay."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from cellforge.llm.near_dedup import near_duplicates
from cellforge.llm.secrets import find_secrets


def test_stages(spark, small_corpus, tmp_path):
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet")
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{small_corpus}/labels.parquet").collect()}
    tables = [docs]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, tables[-1], small_corpus).write.parquet(f"{tmp_path}/{number}")
        tables.append(spark.read.parquet(f"{tmp_path}/{number}"))
    assert all(table.columns == docs.columns for table in tables[:-1])
    ids = [{row.doc_id for row in table.select("doc_id").collect()} for table in tables]
    right = sum((i in ids[1]) == bool(label) for i, label in labels.items())
    assert right >= 0.95 * len(labels)
    assert ids[2] == {row.doc_id for row in near_duplicates(tables[1]).collect() if row.kept}
    assert ids[2] == ids[3] == ids[4] == ids[5]
    assert all(not row.spans for row in find_secrets(tables[4]).collect())
    assert {row.doc_id: len(row.text) for row in tables[4].collect()} == {row.doc_id: row.n_chars for row in tables[4].collect()}


def test_run(spark, small_corpus):
    assert corpus_pipeline.run(spark, small_corpus).where("offset + length > 2048").count() == 0


def test_stages_take_columns_of_any_name(spark, small_corpus):
    names = ["score", "repeated_spans", "spans", "kept", "rows", "word", "bits", "family", "signature"]
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet").withColumns({name: F.lit(name) for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_corpus)
        assert result.columns == docs.columns
        row = result.select(*names).first()
        assert row.asDict() == {name: name for name in names}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_corpus).count() > 0


def test_passages_of_fifty_words_are_cut(spark, small_corpus):
    # Made-up words: a passage of 55 words, under 400 bytes, in otherwise different documents.
    rng = random.Random(1)

    def words(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 7))) for _ in range(n))
    passage = words(55)
    docs = spark.createDataFrame([(i, f"{words(80)} {passage} {words(80)}", "en", "x", 0) for i in range(6)], spark.read.parquet(
        f"{small_corpus}/documents.parquet").schema)
    assert 250 < len(passage) < 400
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, small_corpus).collect()
    assert len(kept) == 6 and all(passage not in row.text and len(row.text.split()) >= 155 for row in kept)


def test_empty_and_odd_documents(spark, small_corpus):
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet")
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", None, None, 0), (None, "Fine.", None, None, None)], docs.schema)
    for table in (docs.limit(0), odd, odd.union(odd)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, small_corpus).collect()


def test_one_copy_of_a_repeated_row_stays(spark, small_corpus, tmp_path):
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet")
    good = spark.read.parquet(f"{small_corpus}/labels.parquet").where("quality = 1")
    row = docs.join(good, "doc_id", "left_semi").where("length(text) >= 1000").orderBy("doc_id").first()
    nameless = row.asDict() | {"doc_id": None}
    table = docs.union(spark.createDataFrame([row, row, tuple(nameless.values()), tuple(nameless.values())], docs.schema))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, table, small_corpus).write.parquet(f"{tmp_path}/{number}")
        table = spark.read.parquet(f"{tmp_path}/{number}")
        if number in (1, 2, 3):
            assert [len(kept.text) >= 400 for kept in table.where(F.col("doc_id") == row.doc_id).collect()] == [True]
            assert table.where("doc_id is null").count() == 2
    assert table.where(F.col("doc_id") == row.doc_id).count() > 0
