"""Groupings of the click log run in parts that do not grow with it, after one shuffle."""

from __future__ import annotations

import pytest

from cellforge.operators import spread as module
from cellforge.plans import purchase_models
from cellforge.plans.features import click_log
from cellforge.plans.model_inputs import feature_snapshots
from cellforge.plans.reports import dedupe_click_log


def user_days(spark, data_dir):
    return purchase_models.user_days(click_log(spark, data_dir))


@pytest.mark.parametrize("query", [dedupe_click_log, feature_snapshots, user_days])
def test_parts_follow_the_number_of_rows(spark, sf0001, monkeypatch, query):
    rows = click_log(spark, sf0001).count()
    monkeypatch.setattr(module, "ROWS_PER_PART", rows // 20)
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert f", {1 + rows // (rows // 20)}), REPARTITION_BY_NUM" in plan
