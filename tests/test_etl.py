"""The ETL runner: task order, create and replace rules, failures, JSON copies."""

from __future__ import annotations

import os
import tempfile

import pytest

from oracle import assert_same, duck
from cellforge.plans import etl_tasks
from cellforge.plans.etl import EtlBlock, EtlSpec, EtlTask, EtlTaskError, run_etl, run_task, \
    session_database


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", [
    (etl_tasks.etl_create_table, etl_tasks.CATEGORY_CLICKS_SQL),
    (etl_tasks.etl_replace_table, etl_tasks.DAILY_ACTIVITY_SQL),
    (etl_tasks.table_json_export, etl_tasks.DAILY_ACTIVITY_SQL),
    (etl_tasks.etl_task_chain, etl_tasks.USER_ACTIVITY_SQL),
    (etl_tasks.etl_sql_join, etl_tasks.SQL_JOIN_SQL),
    (etl_tasks.etl_sql_aggregate, etl_tasks.SQL_AGGREGATE_SQL),
    (etl_tasks.etl_sql_window, etl_tasks.SQL_WINDOW_SQL),
    (etl_tasks.etl_sql_sort_limit, etl_tasks.SQL_SORT_LIMIT_SQL),
    (etl_tasks.etl_sql_set_ops, etl_tasks.SQL_SET_OPS_SQL),
    (etl_tasks.etl_sql_scalars, etl_tasks.SQL_SCALARS_SQL),
], ids=["create", "replace", "json_export", "chain", "joins", "aggregates", "windows", "sort_limit",
        "set_ops", "scalars"])
def test_etl_query_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def _small(spark):
    spark.createDataFrame([("u1", 3), ("u2", 5)], "userid string, n int").createOrReplaceTempView("small")


def test_create_refuses_existing_table(spark):
    _small(spark)
    db = session_database(spark)
    task = EtlTask(output=f"{db}.once_only", sql="SELECT * FROM small", name="once")
    run_task(spark, task)
    with pytest.raises(EtlTaskError, match="once"):
        run_task(spark, task)


def test_replace_keeps_old_table_when_query_fails(spark):
    _small(spark)
    db = session_database(spark)
    good = EtlTask(output=f"{db}.kept", sql="SELECT * FROM small", drop=True, name="kept")
    run_task(spark, good)
    bad = EtlTask(output=f"{db}.kept", sql="SELECT no_such_column FROM small", drop=True, name="kept")
    with pytest.raises(EtlTaskError, match="kept"):
        run_task(spark, bad)
    assert sorted(r.n for r in spark.table(f"{db}.kept").collect()) == [3, 5]
    run_task(spark, EtlTask(output=f"{db}.kept", sql="SELECT userid, n * 2 AS n FROM small", drop=True))
    assert sorted(r.n for r in spark.table(f"{db}.kept").collect()) == [6, 10]


def test_failed_task_stops_the_rest_and_later_tasks_read_earlier_ones(spark):
    _small(spark)
    db = session_database(spark)
    spec = EtlSpec((
        EtlBlock((), (EtlTask(output=f"{db}.first", sql="SELECT * FROM small", drop=True),)),
        EtlBlock((), (EtlTask(output=f"{db}.second", sql=f"SELECT sum(n) AS s FROM {db}.first",
                              drop=True),)),
    ))
    assert run_etl(spark, spec) == [f"{db}.first", f"{db}.second"]
    assert spark.table(f"{db}.second").collect()[0].s == 8
    broken = EtlSpec((EtlBlock((), (
        EtlTask(output=f"{db}.third", sql="SELECT * FROM missing_view", name="broken"),
        EtlTask(output=f"{db}.fourth", sql="SELECT 1 AS x"))),))
    with pytest.raises(EtlTaskError, match="broken"):
        run_etl(spark, broken)
    assert not spark.catalog.tableExists(f"{db}.fourth")


def test_json_copy_round_trip(spark):
    _small(spark)
    db = session_database(spark)
    path = os.path.join(tempfile.mkdtemp(), "copy")
    run_task(spark, EtlTask(output=f"{db}.exported", sql="SELECT * FROM small", drop=True, jsonpath=path))
    back = spark.read.schema(spark.table(f"{db}.exported").schema).json(path)
    assert sorted(back.collect()) == sorted(spark.table(f"{db}.exported").collect())


def test_toml_spec_parses_blocks_in_order():
    text = """
[[ETL]]
    [[ETL.tmpTable]]
        format = "json"
        path = "${root}/a"
        tmpTable = "a"
    [[ETL.task]]
        output = "t1"
        sql = "SELECT 1"
[[ETL]]
    [[ETL.task]]
        output = "t2"
        drop = true
        sql = "SELECT 2"
"""
    spec = EtlSpec.from_toml(text, {"root": "/data"})
    assert [t.output for b in spec.blocks for t in b.tasks] == ["t1", "t2"]
    assert spec.blocks[0].views[0].path == "/data/a"
    assert spec.blocks[1].tasks[0].drop and not spec.blocks[0].tasks[0].drop
