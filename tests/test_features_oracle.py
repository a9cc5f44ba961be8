"""Feature queries at sf0.01 against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from cellforge.plans import features as fq

CASES = [
    (fq.click_log_in_range, fq.CLICK_LOG_IN_RANGE_SQL, 9),
    (fq.category_cell_sums, fq.CATEGORY_CELL_SUMS_SQL, 9),
    (fq.user_click_total, fq.USER_CLICK_TOTALS_SQL, 9),
    (fq.user_category_click_mean, fq.USER_CLICK_MEANS_SQL, 9),
    (fq.user_category_click_rate, fq.USER_CLICK_RATES_SQL, 9),
    (fq.user_category_click_concat, fq.USER_CLICK_CONCATS_SQL, 9),
    (fq.user_category_click_deciles, fq.USER_CLICK_DECILES_SQL, 9),
    (fq.compatibility_rank_deciles, fq.COMPATIBILITY_RANK_DECILES_SQL, 9),
    (fq.decay_weights, fq.DECAY_WEIGHTS_SQL, 9),
    (fq.decayed_category_cell_sums, fq.DECAYED_CELL_SUMS_SQL, 8),
    (fq.amount_bin_edges, fq.AMOUNT_BIN_EDGES_SQL, 9),
    (fq.amount_bin_cells, fq.AMOUNT_BIN_CELLS_SQL, 9),
    (fq.lv1_order_calculator, fq.LV1_ORDER_FEATURES_SQL, 9),
    (fq.device_click_calculator, fq.DEVICE_CALCULATOR_SQL, 9),
    (fq.decayed_feature_calculator, fq.DECAYED_CALCULATOR_SQL, 8),
    (fq.amount_bin_calculator, fq.AMOUNT_BIN_CALCULATOR_SQL, 9),
    (fq.composite_key_features, fq.COMPOSITE_KEY_SQL, 9),
    (fq.stay_time_calculator, fq.STAY_TIME_SQL, 8),
    (fq.wide_user_table, fq.WIDE_USER_TABLE_SQL, 9),
    (fq.feature_generate_job, fq.CATEGORY_FEATURES_SQL, 9),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, sf001, con, query, sql, digits):
    assert_same(query(spark, sf001), con, sql, digits)
