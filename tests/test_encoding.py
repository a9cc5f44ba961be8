"""Encoders: indexing order, buckets, one-hot sizes, vector text, vector indexing, assembly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from cellforge.functions.vectors import parse_feature_text, parse_sparse_text
from cellforge.operators.encoding import AGE_SPLITS, CLICK_COUNT_SPLITS, bucketizer, frequency_indexer, \
    vector_indexer
from cellforge.plans import encoding as eq


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", [
    (eq.profile_string_index, eq.PROFILE_INDEX_SQL),
    (eq.count_buckets, eq.COUNT_BUCKETS_SQL),
    (eq.encode_apply_saved, eq.ENCODE_APPLY_SAVED_SQL),
    (eq.dense_text_vectors, eq.DENSE_TEXT_SLOTS_SQL),
    (eq.assemble_feature_vector, eq.ASSEMBLED_SLOTS_SQL),
], ids=["string_index", "count_buckets", "apply_saved", "dense_text", "assembled"])
def test_encoding_query_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def test_index_order_frequency_then_binary_text(spark):
    df = spark.createDataFrame([("m",), ("f",), ("m",), ("f",), ("u",), (None,), (" f",)], "s string")
    out = frequency_indexer(["s"], ["i"]).fit(df).transform(df)
    got = {r.s: r.i for r in out.collect()}
    assert got == {"f": 0.0, "m": 1.0, " f": 2.0, "u": 3.0, None: 4.0}


def test_left_closed_buckets_and_nulls(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (4.0,), (5.0,), (30.0,), (float("inf"),), (None,)],
                               "x double")
    out = bucketizer(["x"], ["b"], [CLICK_COUNT_SPLITS]).transform(df)
    assert [r.b for r in out.collect()] == [0.0, 1.0, 2.0, 2.0, 3.0, 7.0, 7.0, None]
    ages = spark.createDataFrame([(14.99,), (15.0,), (70.0,), (150.0,)], "x double")
    assert [r.b for r in bucketizer(["x"], ["b"], [AGE_SPLITS]).transform(ages).collect()] == \
        [1.0, 2.0, 14.0, 14.0]


def test_one_hot_sizes(spark, sf001, con):
    rows = eq.profile_one_hot(spark, sf001).collect()
    k = {c: con.execute(f"SELECT count(DISTINCT {c}) FROM user_profile").fetchone()[0]
         for c in ("sex", "ip_area", "client_id")}
    assert {r.sex_vec.size for r in rows} == {k["sex"] + 1}
    assert {r.client_vec.size for r in rows} == {k["client_id"] + 1}
    assert all(r.sex_vec.numNonzeros() == 1 for r in rows)


def test_bucket_one_hot_has_no_empty_slot(spark, sf001):
    rows = eq.bucket_frequency_one_hot(spark, sf001).collect()
    buckets = eq.count_buckets(spark, sf001).collect()
    for vec_col, b_col in [("click_bucket_vec", "click_bucket"), ("age_bucket_vec", "age_bucket"),
                           ("order_bucket_vec", "order_bucket")]:
        distinct = {getattr(r, b_col) for r in buckets}
        assert {getattr(r, vec_col).size for r in rows} == {len(distinct)}
        used = {int(getattr(r, vec_col).indices[0]) for r in rows}
        assert used == set(range(len(distinct)))


def test_vector_indexer_maps_zero_first(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([-1, 1, 2]),), (Vectors.dense([0, 2, 2]),),
                                (Vectors.dense([5, 3, 7]),), (Vectors.dense([5, 4, 7]),)], ["v"])
    out = vector_indexer("v", "o", 3).fit(df).transform(df)
    assert [list(r.o) for r in out.collect()] == [[1, 1, 0], [0, 2, 0], [2, 3, 1], [2, 4, 1]]


def test_sparse_text_rules(spark):
    # Made-up feature text covering each parsing rule.
    texts = ["7:0.75,3:0.25", "3.0:0.5", "", "12:1.0", "1:1,1:2", "2:0.5 5:1", "-1:2", "x:1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_sparse_text("t", 12).alias("p"))
    got = {r.t: (r.p.vector, r.p.reason) for r in df.collect()}
    assert list(got["7:0.75,3:0.25"][0].indices) == [3, 7]
    assert list(got["7:0.75,3:0.25"][0].values) == [0.25, 0.75]
    assert got["3.0:0.5"][0][3] == 0.5
    assert got[""][0].size == 12 and got[""][0].numNonzeros() == 0
    assert got["12:1.0"] == (None, "index_out_of_range")
    assert got["1:1,1:2"] == (None, "repeated_index")
    assert got["-1:2"][1] == "negative_index"
    assert got["x:1"][1] == "bad_pair"
    assert list(got["2:0.5 5:1"][0].indices) == [2, 5]


def test_feature_text_dense_and_sparse(spark):
    # Made-up rows: one dense list, one sparse, one of the wrong width.
    df = spark.createDataFrame([("1.0, 2.0,3.0",), ("0:1 2:3",), ("1,2",)], "t string").select(
        parse_feature_text("t", 3).alias("p"))
    rows = [r.p for r in df.collect()]
    assert list(rows[0].vector) == [1.0, 2.0, 3.0]
    assert list(rows[1].vector) == [1.0, 0.0, 3.0]
    assert rows[2].vector is None and rows[2].reason == "wrong_size"


def test_sparse_vectors_have_dictionary_width(spark, sf001):
    rows = eq.sparse_text_vectors(spark, sf001).collect()
    assert rows and {r.features.size for r in rows} == {346}
    rejects = spark.table(f"{eq.session_database(spark)}.rejected_feature_text").collect()
    ids = {r.sample_id for r in rows}
    assert not ids & {r.sample_id for r in rejects}


def test_vector_json_round_trip(spark, sf001):
    back = {r.sample_id: r.features for r in eq.vector_json_export(spark, sf001).collect()}
    orig = {r.sample_id: r.features for r in eq.sparse_text_vectors(spark, sf001).collect()}
    assert back == orig


def test_saved_encoders_give_same_vectors(spark, sf001, tmp_path):
    wide = eq.profile_features(spark, sf001)
    first = {r.userid: r.features
             for r in eq.run_encode_job(wide, str(tmp_path / "enc"), str(tmp_path / "vec")).collect()}
    again = {r.userid: r.features for r in eq.apply_saved_encoders(wide, str(tmp_path / "enc")).collect()}
    assert first == again
    assert len({v.size for v in first.values()}) == 1


def test_apply_job_reuses_saved_encoders(spark, sf001):
    fitted = {r.userid: r.features for r in eq.encode_features_job(spark, sf001).collect()}
    applied = {r.userid: r.features for r in eq.encode_apply_job(spark, sf001).collect()}
    assert fitted == applied


def test_saved_encoders_score_new_data(spark, sf0001, sf001, tmp_path):
    """Encoders fitted on one table give every user of a larger one a vector of the same width."""
    model = str(tmp_path / "enc")
    fitted = eq.run_encode_job(eq.profile_features(spark, sf0001), model, str(tmp_path / "vec"), eq.dictionary_slots(spark, sf0001))
    scored = eq.apply_saved_encoders(eq.profile_features(spark, sf001), model).collect()
    assert len(scored) == spark.read.parquet(f"{sf001}/user_profile.parquet").count()
    assert {row.features.size for row in scored} == {fitted.first().features.size}


def test_categories_without_a_slot_are_not_lost(spark, sf0001, tmp_path):
    wide = eq.profile_features(spark, sf0001).withColumn(
        "category_click_rate", F.create_map(F.lit(334), F.lit(1.0)))
    with pytest.raises(ValueError, match="beyond"):
        eq.run_encode_job(wide, str(tmp_path / "a"), str(tmp_path / "b"), eq.dictionary_slots(spark, sf0001))
    assert eq.observed_slots(wide)[0] == 335
