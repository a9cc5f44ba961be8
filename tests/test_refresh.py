"""The current table and the daily refresh: equal to a full computation after every day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, rows_of_spark
from cellforge.plans import refresh
from cellforge.plans.refresh import FEATURES, REFRESHED_FEATURES_SQL, cell_features, feature_refresh_job, refresh_features, user_cells
from cellforge.sources import current
from cellforge.sources.current import CurrentTable


def test_current_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "COMPACT_AFTER", 3)
    table = CurrentTable(spark, str(tmp_path / "t"), ["k"])
    assert table.read() is None
    want = {}
    for step in range(1, 12):
        changed = {step % 4: step, step: -step}
        want |= changed
        assert table.write(spark.createDataFrame(list(changed.items()), "k long, v long"), step)
        assert {row.k: row.v for row in table.read().collect()} == want
    assert len(table.steps("base")) <= 2 and len(table.steps("changes")) <= 6
    assert not table.write(spark.createDataFrame([(1, 99)], "k long, v long"), 5)
    with pytest.raises(Exception, match="made to fail"):
        table.write(spark.range(5).select(F.col("id").alias("k"), F.raise_error(F.lit("made to fail")).cast("long").alias("v")), 12)
    assert {row.k: row.v for row in table.read().collect()} == want and table.last_step() == 11
    assert table.read("v").columns == ["k", "v"] and {row.k: row.v for row in table.read("v").collect()} == want
    table.compact()
    rows = table.read()
    assert rows.count() == len(want) and all("/base/" in name for name in rows.inputFiles())


def test_refresh_equals_full_run_after_every_day(spark, tmp_path):
    # Made-up rows: a user without a category, corrections that sum to zero, a day without rows, late days.
    rows = [("a", 1, 2, 1), ("a", 2, None, 1), ("b", None, 3, 1), ("a", 1, -2, 2), ("c", -1, 4, 2), ("b", 5, 1, 4), ("a", 1, 7, 5), ("a", 3, 1, 5)]
    log = spark.createDataFrame([(user, category, click, dt.datetime(2026, 8, day, 23, 59)) for user, category, click, day in rows],
                                "userid string, category int, click int, log_time timestamp_ntz")
    table = CurrentTable(spark, str(tmp_path / "t"), ["userid"])

    def full(day):
        cells = user_cells(log.where(F.to_date("log_time") <= F.lit(day)))
        return rows_of_spark(cells.select("userid", *cell_features(F.col("cells")), "refreshed_on"))
    for day in (1, 2, 5):  # day 4 is missed and caught up
        day = dt.date(2026, 8, day)
        assert refresh_features(spark, log, table, day)
        assert rows_of_spark(table.read().select("userid", *FEATURES, "refreshed_on")) == full(day)
        assert not refresh_features(spark, log, table, day)
    changed = spark.read.parquet(f"{table.path}/changes/step={dt.date(2026, 8, 2).toordinal()}")
    assert {row.userid for row in changed.collect()} == {"a", "c"}


def test_job_matches_reference_sql(spark, sf0001):
    assert_same(feature_refresh_job(spark, sf0001), duck(sf0001), REFRESHED_FEATURES_SQL)


def test_a_day_reads_only_its_own_rows(spark, sf0001, monkeypatch):
    days = []

    def refreshed(spark, rows, table, day):
        days.append(day)
        assert all(f"arrival_day={day}/" in name for name in rows.inputFiles())
        return len(days) > 2 or refresh_features(spark, rows, table, day)
    monkeypatch.setattr(refresh, "refresh_features", refreshed)
    feature_refresh_job(spark, sf0001)
    assert len(days) > 2 and days == sorted(days)
