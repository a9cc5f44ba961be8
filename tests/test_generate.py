"""The Generate job: catalog source, one JSON dataset per calculator, replacement, typed read-back."""

from __future__ import annotations

import os

from cellforge.operators.calculator import calculator_view, compute_features
from cellforge.plans.etl import session_database
from cellforge.plans.generate import dataset_path, read_feature_dataset, run_feature_job
from cellforge.spec import FeatureSpec

# Made-up click rows for the job.
ROWS = [("u1", 1, 0, 2, 1, "2026-08-02"), ("u1", 2, 0, 3, 0, "2026-08-03"), ("u2", 1, 0, 1, 2, "2026-08-02"),
        ("u2", None, None, 5, 0, "2026-08-02"), ("u3", 4, 1, 1, 0, "2026-07-30")]
SCHEMA = "userid string, category int, cate_lv1 int, click int, order_num int, data_dt string"

SPEC = """
[Group]
    table = "{table}"
    column = ["userid"]
[Range]
    column = "data_dt"
    end = "2026-07-31"
[[Calculator]]
    dimension = "category"
    [[Calculator.task]]
        column = "click"
        name = "click_rate"
        stat = "rate"
    [[Calculator.task]]
        column = "click"
        name = "click_count"
        stat = "sum"
[[Calculator]]
    dimension = "cate_lv1"
    name = "lv1"
    [[Calculator.task]]
        column = "order_num"
        name = "order_per"
        stat = "percentile"
"""


def test_job_reads_catalog_table_and_writes_each_calculator(spark, tmp_path):
    db = session_database(spark)
    table = f"{db}.generate_source"
    spark.createDataFrame(ROWS, SCHEMA).write.mode("overwrite").saveAsTable(table)
    spec = FeatureSpec.from_toml(SPEC.format(table=table))
    root = str(tmp_path / "features")
    paths = run_feature_job(spark, spec, root)
    assert paths == {"category": dataset_path(root, spec, "category"), "lv1": dataset_path(root, spec, "lv1")}
    assert all(os.path.isdir(p) for p in paths.values())
    computed = compute_features(spark.table(table), spec)
    for label, path in paths.items():
        view = calculator_view(computed, spec, label)
        back = read_feature_dataset(spark, path, view.schema)
        assert back.columns == view.columns
        assert sorted(back.collect()) == sorted(view.collect())
    cat = {r.userid: r for r in read_feature_dataset(spark, paths["category"],
                                                     calculator_view(computed, spec, "category").schema).collect()}
    assert cat["u2"].click_rate == {1: 1.0} and cat["u2"].click_count == 1.0
    line = spark.read.text(paths["category"]).first().value
    assert line.index('"userid"') < line.index('"click_count"') < line.index('"click_rate"')

    # A second run replaces the datasets instead of adding to them.
    run_feature_job(spark, spec, root, source=spark.table(table).where("userid <> 'u1'"))
    assert {r.userid for r in spark.read.json(paths["category"]).collect()} == {"u2"}
