"""Purchase models and purchase vectors: laws of the jobs, and wide vectors that stay small."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from oracle import assert_same, duck
from cellforge.plans import models, purchase_models as pm
from cellforge.plans.encoding import profile_features
from cellforge.plans.model_inputs import training_table_job
from cellforge.plans.purchase_vectors import PURCHASE_VECTORS_SQL, numbered, purchase_vector_job
from cellforge.session import work_path
from cellforge.sources.libsvm import numbered_lines, read_numbered_libsvm, write_libsvm


def test_purchase_vectors_match_reference_sql(spark, sf001):
    assert_same(purchase_vector_job(spark, sf001), duck(sf001), PURCHASE_VECTORS_SQL)


def test_numbers_follow_the_order_of_keys(spark):
    keys = spark.range(0, 5000, 7, 9).select((F.col("id") * 7919 % 5003).alias("k"))
    assert [row.slot for row in numbered(keys, "k").orderBy("k").collect()] == list(range(keys.count()))


def test_saved_unit_scores_like_the_job(spark, sf001):
    scored = {row.userid: row for row in pm.encoded_vectors_train_job(spark, sf001).collect()}
    labels = dict(duck(sf001).execute("SELECT userid, label FROM user_labels").fetchall())
    assert {row.part for row in scored.values()} == {"train", "holdout", "unlabelled"}
    assert all(row.label == labels.get(user) and (row.part == "unlabelled") == (row.label is None) for user, row in scored.items())
    again = pm.score_wide_rows(profile_features(spark, sf001), work_path(spark, "models", "encoded_purchases")).collect()
    assert {row.userid: row.probability for row in again} == pytest.approx({user: row.probability for user, row in scored.items()})


def test_snapshots_know_only_what_had_arrived(spark):
    # Made-up rows: (user, orders, event day, arrival day).
    rows = [("a", 0, 1, 1), ("a", 1, 5, 5), ("a", 1, 5, 20), ("b", 0, 2, 12), ("c", 1, 24, 24), ("c", 0, 10, 10), ("c", 1, 25, 25)]
    log = spark.createDataFrame([(user, 1, 1, 1, orders, f"2026-08-{day:02}", dt.datetime(2026, 8, arrival)) for user, orders, day, arrival in rows],
                                "userid string, category int, cate_lv1 int, click int, order_num int, data_dt string, log_time timestamp_ntz")
    cutoff = dt.date(2026, 8, 10)
    days = pm.user_days(log)
    found = pm.labelled(pm.snapshots(days, [cutoff]), pm.ordered_after(days, [cutoff])).collect()
    assert {row.userid: row.label for row in found} == {"a": 0, "c": 1}
    before = pm.snapshots(pm.user_days(log.where("log_time < '2026-08-11'")), [cutoff]).collect()
    assert {row.userid: row.features for row in found} == {row.userid: row.features for row in before}


def test_late_rows_change_no_probability(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/user_click_order.parquet")
    log.where("log_time < '2026-08-16'").write.parquet(str(tmp_path / "user_click_order.parquet"))
    early = {row.userid: row.probability for row in pm.purchase_backtest_job(spark, str(tmp_path)).collect()}
    assert {row.userid: row.probability for row in pm.purchase_backtest_job(spark, sf001).collect()} == early


def test_model_job_trains_on_the_training_table(spark, sf001, tmp_path):
    table = training_table_job(spark, sf001)
    spark.read.parquet(f"{sf001}/feature_dict.parquet").createOrReplaceTempView("dictionary")
    database = models.session_database(spark)
    [spec] = models.parse_algo_specs(f"""
[[Algo]]
    name = "gbt"
    modelpath = "{tmp_path}/model"
    datapath = "{database}.purchase_training"
    format = "table"
    idColumn = "userid"
    dicTable = "dictionary"
    rejectTable = "{database}.bad_training_rows"
    [[Algo.Params]]
        name = "maxIter"
        type = "int"
        value = "2"
""")
    assert models.run_model_job(spark, spec, "train").rejected_count == 0
    assert models.run_model_job(spark, spec, "predict").count() == table.count()
    assert spark.table(f"{database}.bad_training_rows").columns == ["sample_id", "reason"]


def test_algorithms_are_compared_and_saved(spark, sf001):
    rows = models.multi_algorithm_train_job(spark, sf001).collect()
    assert [row.algorithm for row in rows] == ["lr", "rf", "gbt"] and sum(row.chosen for row in rows) == 1
    samples = models.accepted_samples(spark, sf001).limit(20)
    for spec in models.shop_algorithms(spark):
        scored = models.predictions(models.load_model(spark, spec.modelpath), samples).collect()
        assert len(scored) == 20 and all(0 <= row.probability <= 1 for row in scored)


def test_line_numbers_do_not_depend_on_files(spark, tmp_path):
    lines = [f"{i % 2}.0 {1 + i % 3}:0.5" for i in range(1000)]
    for name, cuts in (("a", [0, 1000]), ("b", [0, 10, 700, 700, 1000])):
        os.makedirs(tmp_path / name)
        for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
            (tmp_path / name / f"part-{number:03}").write_text("".join(f"{line}\n" for line in lines[start:end]))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
        got = {row.line_no: row.value for row in numbered_lines(spark, str(tmp_path / name)).collect()}
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert got == dict(enumerate(lines, 1))


def test_wide_vectors_cost_what_their_entries_cost(spark, tmp_path):
    width = 10_000_000
    vectors = [(1.0, Vectors.sparse(width, [0, 5, width - 1], [0.5, 0.0, 2.0])), (0.0, Vectors.sparse(width, [], [])), (1.0, Vectors.dense([0.0, 3.0]))]
    rows = spark.createDataFrame(vectors * 200, ["label", "features"])
    path = write_libsvm(rows, str(tmp_path / "wide"))
    assert {row.value for row in spark.read.text(path).collect()} == {f"1.0 1:0.5 {width}:2.0", "0.0", "1.0 2:3.0"}
    back = read_numbered_libsvm(spark, path, width).collect()
    assert len({row.line_no for row in back}) == 600
    assert {(row.label, row.entries, tuple(row.features.indices)) for row in back} == {(1.0, 2, (0, width - 1)), (0.0, 0, ()), (1.0, 1, (1,))}
