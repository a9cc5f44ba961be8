"""Click log validation and raw app log parsing."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same, duck
from cellforge.plans import ingest as iq
from cellforge.sources.applog import bad_lines, good_actions, parse_lines
from cellforge.sources.tables import APP_LOG_RAW_SCHEMA, CLICK_LOG_SCHEMA


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", [
    (iq.click_log_validate, iq.CLICK_LOG_QUARANTINE_SQL),
    (iq.app_log_parse, iq.APP_LOG_ACTIONS_SQL),
    (iq.app_log_category_features, iq.APP_LOG_CLICK_FEATURES_SQL),
], ids=["validate", "parse", "app_features"])
def test_ingest_query_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def test_clean_plus_quarantined_is_the_input(spark, sf001, con, tmp_path):
    log_df = spark.read.parquet(f"{sf001}/user_click_order.parquet")
    clean, bad = iq.validate_click_log(log_df, str(tmp_path / "v"))
    total = con.execute("SELECT count(*) FROM user_click_order").fetchone()[0]
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == total


def test_parse_rules(spark):
    # Made-up collector lines: good, padded, text category, truncated, missing uid, bad ts, a copy.
    t = dt.datetime(2026, 8, 2)
    lines = [
        (1, t, '{"uid":"u1","cat":3,"act":" Click","n":2,"amt":1.5,"stay":"7","os":"ios","ts":"2026-08-01 10:00:00"}'),
        (2, t, '   {"ts":"2026-08-01 11:00:00","uid":"u2","cat":"12","act":"view","n":null,"stay":"-"}  '),
        (3, t, '{"uid":"u3","cat":5,"act":"cl'),
        (4, t, '{"cat":5,"act":"click","ts":"2026-08-01 10:00:00"}'),
        (5, t, '{"uid":"u5","ts":"yesterday"}'),
        (1, t, '{"uid":"u1","cat":3,"act":" Click","n":2,"amt":1.5,"stay":"7","os":"ios","ts":"2026-08-01 10:00:00"}'),
        (6, t, '[1, 2]'),
        (7, t, '{"uid":"u7","ts":"2026-08-01 10:00:00"} xyz'),
        (8, t, '{"uid":"u8","ts":"2026-08-01 10:00:00"}}'),
        (9, t, '{"uid":"u9","ts":"2026-08-01 10:00:00"}{"uid":"u9"}'),
    ]
    raw = spark.createDataFrame(lines, "log_id long, recv_time timestamp_ntz, line string")
    parsed = parse_lines(raw)
    good = {r.log_id: r for r in good_actions(parsed).collect()}
    bad = {r.log_id: r.reason for r in bad_lines(parsed).collect()}
    assert set(good) == {1, 2}
    assert good[1].act == "click" and good[1].category == 3 and good[1].stay_sec == 7.0
    assert good[1].event_time == dt.datetime(2026, 8, 1, 10, 0, 0)
    assert good[2].category == 12 and good[2].n is None and good[2].stay_sec is None
    assert bad == {3: "not_json_object", 4: "missing_uid", 5: "bad_ts", **dict.fromkeys(range(6, 10), "not_json_object")}


def test_logs_without_bad_or_good_rows(spark, tmp_path):
    # Made-up rows: one clean click row; two collector lines that are not JSON.
    row = ("u1", 1, 0, 1, 0, 0.0, "5", "ios", "2026-08-01", dt.datetime(2026, 8, 1, 9))
    spark.createDataFrame([row], CLICK_LOG_SCHEMA).write.parquet(f"{tmp_path}/user_click_order.parquet")
    spark.createDataFrame([(i, dt.datetime(2026, 8, 1), "broken") for i in (1, 2)],
                          APP_LOG_RAW_SCHEMA).write.parquet(f"{tmp_path}/app_log_raw.parquet")
    assert iq.click_log_validate(spark, str(tmp_path)).count() == 0
    assert iq.app_log_parse(spark, str(tmp_path)).count() == 0
