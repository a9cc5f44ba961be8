"""Report queries at sf0.01 against reference SQL run by DuckDB, and approximate ones
against exact counts within their error bounds."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from cellforge.plans import reports as rq

CASES = [
    (rq.profile_activity_join, rq.PROFILE_ACTIVITY_SQL),
    (rq.inactive_profiles, rq.INACTIVE_PROFILES_SQL),
    (rq.category_day_rollup, rq.CATEGORY_DAY_ROLLUP_SQL),
    (rq.device_lv1_cube, rq.DEVICE_LV1_CUBE_SQL),
    (rq.user_top_categories, rq.USER_TOP_CATEGORIES_SQL),
    (rq.rolling_7day_clicks, rq.ROLLING_7DAY_CLICKS_SQL),
    (rq.top_categories_by_clicks, rq.TOP_CATEGORIES_SQL),
    (rq.clickers_without_orders, rq.CLICKERS_WITHOUT_ORDERS_SQL),
    (rq.users_in_both_logs, rq.USERS_IN_BOTH_LOGS_SQL),
    (rq.profile_text_normalize, rq.PROFILE_TEXT_NORMALIZE_SQL),
    (rq.late_arrival_report, rq.LATE_ARRIVAL_SQL),
    (rq.hot_entity_report, rq.HOT_ENTITY_SQL),
    (rq.profile_quality_report, rq.PROFILE_QUALITY_SQL),
    (rq.label_coverage, rq.LABEL_COVERAGE_SQL),
    (rq.multi_window_features, rq.MULTI_WINDOW_SQL),
    (rq.dedupe_click_log, rq.DEDUPE_CLICK_LOG_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def test_approx_distinct_users_within_bound(spark, sf001, con):
    got = {r.category: r.users_approx for r in rq.approx_category_distinct_users(spark, sf001).collect()}
    exact = dict(con.execute("SELECT category, count(DISTINCT userid) FROM user_click_order "
                             "WHERE category IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.08 * n


def test_approx_quantiles_rank_within_bound(spark, sf001, con):
    rows = rq.approx_amount_quantiles(spark, sf001).collect()
    groups = {}
    for lv1, amounts in con.execute("SELECT cate_lv1, list(amount ORDER BY amount) FROM user_click_order "
                                    "WHERE amount > 0 AND cate_lv1 IS NOT NULL GROUP BY 1").fetchall():
        groups[lv1] = amounts
    assert len(rows) == len(groups) * len(rq.APPROX_PROBABILITIES)
    for r in rows:
        vals = groups[r.cate_lv1]
        n = len(vals)
        lo = sum(1 for v in vals if v < r.amount)
        hi = sum(1 for v in vals if v <= r.amount)
        target = r.p * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_users_are_made_distinct_before_the_intersection(spark, sf001):
    """Raw log rows must not cross the join's exchange: both of its sides are aggregates."""
    plan = rq.users_in_both_logs(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and plan.count("Aggregate [") == 2
