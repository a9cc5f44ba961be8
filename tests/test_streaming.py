"""Streaming jobs: results equal batch aggregation, restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellforge.sources.tables import APP_LOG_RAW_SCHEMA, CLICK_LOG_SCHEMA
from cellforge.streaming.app_log_ingest import app_log_stream, read_app_actions, read_app_quarantine
from cellforge.streaming.common import run_to_end
from cellforge.streaming.category_cells import category_cells_stream, cell_totals, current_cells, read_category_cells
from cellforge.streaming.daily_clicks import daily_clicks_stream, read_closed_days, read_daily_clicks, \
    read_late_rows


def _row(user, cat, click, day, arrival):
    return (user, cat, 1 if cat is not None else None, click, 1, 1.0, "3", "ios", day,
            dt.datetime.fromisoformat(arrival))


# Made-up click log rows in arrival order: repeats, nulls, late rows, a hot user.
ROWS_PART1 = [
    _row("u1", 1, 2, "2026-08-01", "2026-08-01 10:00:00"),
    _row("u1", 1, 2, "2026-08-01", "2026-08-01 10:00:00"),
    _row("u1", 2, None, "2026-08-01", "2026-08-01 11:00:00"),
    _row("u2", None, 5, "2026-08-01", "2026-08-02 09:00:00"),
    _row(None, 3, 1, "2026-08-02", "2026-08-02 12:00:00"),
    _row("hot", 4, 1, "2026-08-02", "2026-08-03 12:00:00"),
]
ROWS_PART2 = [
    _row("hot", 4, 1, "2026-08-03", "2026-08-06 01:00:00"),
    _row("u1", 1, 7, "2026-08-01", "2026-08-06 02:00:00"),
    _row("u3", 2, 4, "2026-08-06", "2026-08-10 00:00:00"),
    _row("hot", 4, None, "2026-08-06", "2026-08-12 00:00:00"),
]


def _land(spark, path, rows, schema, files):
    spark.createDataFrame(rows, schema).repartition(files).write.mode("append").parquet(path)


def _cells_batch(df):
    return sorted(df.where(F.col("userid").isNotNull() & F.col("category").isNotNull())
                  .groupBy("userid", "category")
                  .agg(F.sum("click").alias("clicks"), F.sum("order_num").alias("orders"),
                       F.count(F.lit(1)).alias("actions"), F.max("log_time").alias("last_log_time"))
                  .collect())


def test_category_cells_resume_after_stop(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, src, ROWS_PART1, CLICK_LOG_SCHEMA, 3)
    run_to_end(category_cells_stream(spark, src, out, ckpt, max_files_per_trigger=1), 600)
    first = read_category_cells(spark, out)
    assert sorted(first.collect()) == _cells_batch(spark.createDataFrame(ROWS_PART1, CLICK_LOG_SCHEMA))
    _land(spark, src, ROWS_PART2, CLICK_LOG_SCHEMA, 2)
    run_to_end(category_cells_stream(spark, src, out, ckpt, max_files_per_trigger=1), 600)
    # A restart with nothing new must change nothing.
    run_to_end(category_cells_stream(spark, src, out, ckpt, max_files_per_trigger=1), 600)
    every = spark.createDataFrame(ROWS_PART1 + ROWS_PART2, CLICK_LOG_SCHEMA)
    assert sorted(read_category_cells(spark, out).collect()) == _cells_batch(every)
    table = current_cells(spark, out)
    table.compact()
    assert table.read().count() == len(_cells_batch(every)) and all("/base/" in name for name in table.read().inputFiles())


def test_category_cells_write_only_what_a_batch_adds(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in (ROWS_PART1, ROWS_PART2):
        _land(spark, src, part, CLICK_LOG_SCHEMA, 1)
        run_to_end(category_cells_stream(spark, src, out, ckpt), 600)
        assert sorted(spark.read.parquet(f"{out}/changes/step={int(part is ROWS_PART2)}").collect()) == _cells_batch(
            spark.createDataFrame(part, CLICK_LOG_SCHEMA))
    table = current_cells(spark, out)
    table.compact()
    again = spark.createDataFrame(ROWS_PART1, CLICK_LOG_SCHEMA)
    assert not table.write(cell_totals(again), 1)  # a batch that is run again adds nothing
    assert table.write(cell_totals(again.where("userid = 'u1'")), 2)
    every = spark.createDataFrame([*ROWS_PART1, *ROWS_PART2, *(row for row in ROWS_PART1 if row[0] == "u1")], CLICK_LOG_SCHEMA)
    assert sorted(table.read().collect()) == _cells_batch(every)


@pytest.mark.parametrize("per_trigger", [1, 10])
def test_daily_clicks_do_not_depend_on_batches(spark, tmp_path, per_trigger):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, src, ROWS_PART1, CLICK_LOG_SCHEMA, 2)
    _land(spark, src, ROWS_PART2, CLICK_LOG_SCHEMA, 2)
    run_to_end(daily_clicks_stream(spark, src, out, ckpt, max_files_per_trigger=per_trigger), 600)
    got = {r.data_dt: (r.actions, r.clicks, r.late) for r in read_daily_clicks(spark, out).collect()}
    # 2026-08-06 closes at 2026-08-10 00:00, so a row arriving exactly then is late.
    assert got == {"2026-08-01": (4, 9, 1), "2026-08-02": (2, 2, 0), "2026-08-03": (1, 1, 0),
                   "2026-08-06": (0, None, 2)}
    assert sorted(r.userid for r in read_late_rows(spark, out).collect()) == ["hot", "u1", "u3"]
    closed = read_closed_days(spark, out).collect()
    assert len(closed) == len({r.data_dt for r in closed})
    assert {r.data_dt for r in closed} == {"2026-08-01", "2026-08-02", "2026-08-03", "2026-08-06"}


def test_daily_clicks_keep_no_batch_in_memory(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch can be larger than the memory")

    for name in ("persist", "cache"):
        monkeypatch.setattr(type(spark.range(1)), name, refuse)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, src, ROWS_PART1, CLICK_LOG_SCHEMA, 1)
    run_to_end(daily_clicks_stream(spark, src, out, ckpt), 600)
    assert sorted(read_daily_clicks(spark, out).collect()) == [("2026-08-01", 4, 9, 0), ("2026-08-02", 2, 2, 0)]


def test_app_log_stream_dedupes_across_batches(spark, tmp_path):
    # Made-up collector lines; line 1 is re-sent in a later file.
    t = dt.datetime(2026, 8, 2)
    good = '{"uid":"u1","cat":3,"act":"click","n":2,"amt":0,"stay":"5","os":"ios","ts":"2026-08-01 10:00:00"}'
    part1 = [(1, t, good), (2, t, '{"uid":"u2","cat":4,"act":"vi')]
    part2 = [(1, t + dt.timedelta(days=9), good),
             (3, t, '{"uid":"u3","cat":"7","act":"Order","n":1,"ts":"2026-08-01 12:00:00"}')]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, src, part1, APP_LOG_RAW_SCHEMA, 1)
    run_to_end(app_log_stream(spark, src, out, ckpt), 600)
    _land(spark, src, part2, APP_LOG_RAW_SCHEMA, 1)
    run_to_end(app_log_stream(spark, src, out, ckpt), 600)
    actions = read_app_actions(spark, out).collect()
    assert sorted(r.log_id for r in actions) == [1, 3]
    assert [r.log_id for r in read_app_quarantine(spark, out).collect()] == [2]
