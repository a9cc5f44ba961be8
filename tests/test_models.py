"""Training inputs, LIBSVM round trips, splits, tuning, scoring and saved models."""

from __future__ import annotations

import math

import pytest

from oracle import assert_same, duck
from cellforge.operators.training import auc_evaluator, binary_label, param_grid, split_part, typed_param
from cellforge.plans import models as mq


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_width_and_libsvm_lines_match_reference_sql(spark, sf001, con):
    assert_same(mq.dictionary_vector_width(spark, sf001), con, mq.DICTIONARY_WIDTH_SQL)
    assert_same(mq.libsvm_export(spark, sf001), con, mq.LIBSVM_LINES_SQL)


def test_libsvm_import_equals_text_training_set(spark, sf001):
    back = mq.libsvm_import_width(spark, sf001).collect()
    text = mq.training_set_from_text(spark, sf001).collect()
    assert {r.features.size for r in back} == {346}

    def key(r):
        return (r.label, tuple(float(x) for x in r.features.toArray()))
    assert sorted(map(key, back)) == sorted(map(key, text))


def test_labels_and_rejects(spark):
    # Made-up labels and feature text covering each acceptance rule.
    df = spark.createDataFrame([(" 1", "0:1"), ("1.0 ", "1:2"), ("0.0", ""), ("2", "0:1"), (None, "0:1"),
                                ("x", "0:1")], "label string, features string")
    assert [r.y for r in df.select(binary_label("label").alias("y")).collect()] == \
        [1.0, 1.0, 0.0, None, None, None]


def test_split_share_and_stability(spark, sf001):
    parts = mq.train_validation_split(spark, sf001).collect()
    n = len(parts)
    share = sum(1 for r in parts if r.part == "validation") / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
    ids = spark.range(0, 50000).withColumnRenamed("id", "sample_id")
    a = ids.repartition(7).select("sample_id", split_part("sample_id").alias("p"))
    b = ids.repartition(3).select("sample_id", split_part("sample_id").alias("p"))
    assert a.join(b, "sample_id").where(a.p != b.p).count() == 0


def test_exact_auc_with_ties(spark):
    # Hand-made scores: positives 3, 2, 2; negatives 2, 1. Pairs won: 2 + 1.5 + 1.5 = 5 of 6.
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 2.0), (1.0, 2.0), (0.0, 2.0), (0.0, 1.0)], "label double, s double")
    assert abs(auc_evaluator("s").evaluate(df) - 5 / 6) < 1e-12


def test_score_auc_matches_pair_count(spark, sf001, con):
    row = mq.score_auc(spark, sf001).first()
    pairs = con.execute("""
        WITH s AS (SELECT l.label, coalesce(sum(c.click), 0) AS sc FROM user_labels l
                   LEFT JOIN user_click_order c ON c.userid = l.userid GROUP BY l.userid, l.label)
        SELECT sum(CASE WHEN p.sc > n.sc THEN 1.0 WHEN p.sc = n.sc THEN 0.5 ELSE 0 END) / count(*),
               (SELECT count(*) FROM s WHERE label = 1), (SELECT count(*) FROM s WHERE label = 0)
        FROM s p, s n WHERE p.label = 1 AND n.label = 0""").fetchone()
    assert abs(row.auc - float(pairs[0])) < 1e-9
    assert (row.positives, row.negatives) == (pairs[1], pairs[2])


def test_grid_search_laws(spark, sf001):
    rows = mq.lr_grid_search(spark, sf001).collect()
    assert [(r.reg_param, r.elastic_net_param) for r in rows] == \
        [(0.01, 0.0), (0.01, 1.0), (0.1, 0.0), (0.1, 1.0), (10.0, 0.0), (10.0, 1.0)]
    assert rows[-1].val_auc == 0.5
    assert sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: r.val_auc)
    assert best.chosen


def test_scores_obey_logistic_laws(spark, sf001):
    for r in mq.lr_score_samples(spark, sf001).collect():
        e = math.exp(-r.raw_margin) if -r.raw_margin < 709 else math.inf
        assert abs(r.probability - 1.0 / (1.0 + e)) <= 1e-15
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_preview_takes_smallest_ids(spark, sf001):
    ids = [r.sample_id for r in mq.score_preview(spark, sf001).collect()]
    all_ids = sorted(r.sample_id for r in mq.training_set_from_text(spark, sf001).select("sample_id").collect())
    assert sorted(ids) == all_ids[:100]


def test_saved_model_scores_equal(spark, sf001):
    for r in mq.model_save_reload(spark, sf001).collect():
        assert r.probability_fitted == r.probability_loaded


def test_model_job_rejects_unknown_mode_and_type(spark):
    with pytest.raises(ValueError, match="mode"):
        mq.run_model_job(spark, mq.AlgoSpec("lr", "/nowhere"), "score", None, 3)
    with pytest.raises(ValueError, match="type"):
        typed_param("regParam", "float", "0.1")
    with pytest.raises(ValueError, match="parameter"):
        param_grid(mq.LogisticRegression(), {"noSuchParam": [1]})
    with pytest.raises(ValueError, match="algorithm"):
        mq.parse_algo_specs('[[Algo]]\nname = "svm"\nmodelpath = "/m"\n')


def test_train_then_predict(spark, sf001):
    cands = mq.lr_train_job(spark, sf001).collect()
    assert [r.reg_param for r in cands] == [10.0, 0.01]
    assert cands[0].val_auc == 0.5 and sum(r.chosen for r in cands) == 1
    preds = mq.lr_predict_job(spark, sf001)
    rows = preds.collect()
    assert len({r.sample_id for r in rows}) == len(rows)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_events_to_predictions_scores_unlabelled_profiles(spark, sf001, con):
    rows = mq.events_to_predictions(spark, sf001).collect()
    want = con.execute("SELECT count(*) FROM user_profile WHERE userid NOT IN (SELECT userid FROM user_labels)"
                       ).fetchone()[0]
    assert len(rows) == want == len({r.userid for r in rows})
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_model_job_from_libsvm_files(spark, sf001, tmp_path):
    data = mq.export_libsvm(spark, sf001)
    spec = mq.parse_algo_specs(f"""
[[Algo]]
    name = "lr"
    modelpath = "{tmp_path / 'model'}"
    datapath = "{data}"
    outPutTable = "libsvm_scores_{tmp_path.name}"
    [[Algo.Params]]
        name = "regParam"
        type = "double"
        value = "10,0.01"
    [[Algo.Params]]
        name = "elasticNetParam"
        type = "double"
        value = "1.0"
""")[0]
    trained = mq.run_model_job(spark, spec, "train")
    cands = trained.candidates.collect()
    assert [r.reg_param for r in cands] == [10.0, 0.01] and cands[0].val_auc == 0.5
    preds = mq.run_model_job(spark, spec, "predict").collect()
    n = mq.training_set_from_text(spark, sf001).count()
    assert len(preds) == n and all(0.0 <= r.probability <= 1.0 for r in preds)
