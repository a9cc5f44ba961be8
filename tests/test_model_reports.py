"""Reports on models, order attribution and user segments: reference SQL and the laws they follow."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from oracle import assert_same, duck
from cellforge.plans import attribution, model_reports, segments
from cellforge.plans.models import lr_predict_job


@pytest.mark.parametrize("query,sql", [
    (attribution.order_attribution_job, attribution.ORDER_ATTRIBUTION_SQL),
    (model_reports.feature_auc_report, model_reports.FEATURE_AUC_SQL),
], ids=["attribution", "feature_auc"])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_last_click_before_an_order(spark):
    # Made-up actions of two users: (log_id, user, category, act, day, second).
    rows = [(1, "a", 10, "click", 1, 5), (2, "a", 11, "click", 3, 9), (3, "a", 12, "click", 3, 9), (4, "a", 1, "order", 3, 9),
            (5, "a", 1, "order", 3, 8), (6, "a", 13, "view", 4, 0), (7, "a", 1, "order", 9, 0), (8, "b", 1, "order", 9, 0), (9, "b", 5, "click", 9, 1)]
    actions = spark.createDataFrame(
        [(i, user, category, act, 1.0, dt.datetime(2026, 8, day, 0, 0, second)) for i, user, category, act, day, second in rows],
        "log_id long, userid string, category int, act string, amt double, event_time timestamp_ntz")
    found = {row.log_id: (row.click_log_id, row.click_category, row.seconds) for row in attribution.last_clicks_before_orders(actions).collect()}
    assert found == {4: (3, 12, 0), 5: (1, 10, 2 * 86400 + 3), 7: (3, 12, 6 * 86400 - 9), 8: (None, None, None)}


def test_slot_aucs_count_pairs(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(-40, 60, (300, 3)) * (rng.random((300, 3)) < 0.7) / 8
    labels = rng.integers(0, 2, 300)
    samples = spark.createDataFrame([(float(y), Vectors.dense(row)) for y, row in zip(labels, values)], ["label", "features"])
    found = {row.slot: row for row in model_reports.slot_aucs(samples).collect()}
    swapped = {row.slot: row for row in model_reports.slot_aucs(samples.selectExpr("1 - label AS label", "features")).collect()}
    for slot in range(3):
        a, b = values[labels == 1, slot][:, None], values[labels == 0, slot]
        assert found[slot].auc == pytest.approx(((a > b) + (a == b) / 2).mean())
        assert swapped[slot].auc == pytest.approx(1 - found[slot].auc)
        assert found[slot].nonzero == (values[:, slot] != 0).sum()
    assert {row.auc for row in model_reports.slot_aucs(samples.where("label = 1")).collect()} == {None}


def test_reasons_add_up_to_the_score(spark, sf001):
    scores = {row.sample_id: row.probability for row in lr_predict_job(spark, sf001).collect()}
    rows = model_reports.score_reasons_job(spark, sf001).collect()
    assert {row.sample_id: row.probability for row in rows} == pytest.approx(scores)
    bases = [row.raw_margin - sum(row.contributions.values()) for row in rows]
    assert max(bases) - min(bases) < 1e-9
    for row in rows:
        assert row.probability == pytest.approx(1 / (1 + math.exp(-row.raw_margin)))
        assert len(row.reasons) == min(3, sum(part > 0 for part in row.contributions.values()))


def test_reasons_are_named_in_order(spark):
    train = [(1.0, Vectors.dense([1.0, 1.0, 0.0])), (0.0, Vectors.dense([0.0, 0.0, 1.0]))]
    model = LogisticRegression(regParam=0.1).fit(spark.createDataFrame(train, ["label", "features"]))
    samples = spark.createDataFrame([(1, Vectors.dense([1.0, 3.0, 0.0])), (2, Vectors.sparse(3, [], [])), (3, Vectors.dense([2.0, 2.0, 1.0]))], ["sample_id", "features"])
    rows = {row.sample_id: row for row in model_reports.explained_scores(model, samples, {0: "first", 2: "third"}).collect()}
    assert rows[1].reasons == ["1", "first"] and rows[2].reasons == [] and rows[2].contributions == {}
    assert set(rows[3].contributions) == {0, 1, 2} and rows[3].contributions[2] < 0


def test_segments_hold_the_nearest_users(spark, sf001):
    found = {row.userid: row.segment for row in segments.user_segment_job(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/user_click_order.parquet").where("userid IS NOT NULL AND cate_lv1 IS NOT NULL AND data_dt > '2026-07-31'")
    shares = {row.userid: row.features.toArray() for row in segments.click_shares(rows, list(range(-1, 12))).collect()}
    assert set(found) == set(shares) and set(found.values()) == set(range(12))
    assert all(sum(share) == pytest.approx(1) for share in shares.values())
    points, own = np.array([shares[user] for user in found]), np.array(list(found.values()))
    centres = np.array([points[own == segment].mean(0) for segment in range(12)])
    distances = ((points[:, None] - centres) ** 2).sum(2)
    assert (distances.min(1) < distances[np.arange(len(own)), own] - 1e-12).mean() <= 0.01
