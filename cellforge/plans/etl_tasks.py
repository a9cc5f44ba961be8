"""ETL task queries over the shop tables, each run through the ETL runner.

Tables go to a database of this Spark application located in the shared
folder (see ``cellforge.plans.etl.session_database``).
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cellforge.plans.etl import EtlBlock, EtlSpec, EtlTask, ViewSource, read_json_copy, run_etl, \
    session_database
from cellforge.session import run_id, work_path
from cellforge.sources.tables import table_path

# The task SQL sums rows per user before counting users, so no raw log row is
# expanded for a distinct count and a hot user reaches the final aggregate as
# one row per group.
CATEGORY_CLICKS_TASK_SQL = """
WITH u AS (
  SELECT category, userid, sum(click) AS clicks FROM log WHERE category IS NOT NULL
  GROUP BY category, userid),
c AS (SELECT category, sum(clicks) AS clicks, count(userid) AS users FROM u GROUP BY category)
SELECT c.category, d.cate_name, c.clicks, c.users
FROM c LEFT JOIN category d ON d.category = c.category
"""

DAILY_ACTIVITY_TASK_SQL = """
WITH u AS (
  SELECT data_dt, userid, count(*) AS actions, sum(click) AS clicks, sum(order_num) AS orders
  FROM log GROUP BY data_dt, userid)
SELECT data_dt, sum(actions) AS actions, sum(clicks) AS clicks, sum(orders) AS orders, count(userid) AS users
FROM u GROUP BY data_dt
"""


def _log_views(data_dir: str, *extra: tuple[str, str]) -> tuple[ViewSource, ...]:
    views = [ViewSource("parquet", table_path(data_dir, "user_click_order"), "log")]
    views += [ViewSource("parquet", table_path(data_dir, t), name) for t, name in extra]
    return tuple(views)


def etl_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new table of click totals and distinct users per category, with names.

    Each call creates a table of its own; the task refuses to overwrite one.
    """
    db = session_database(spark)
    task = EtlTask(output=f"{db}.category_clicks_{run_id()}", sql=CATEGORY_CLICKS_TASK_SQL,
                   name="category_clicks")
    spec = EtlSpec((EtlBlock(_log_views(data_dir, ("category_dim", "category")), (task,)),))
    (out,) = run_etl(spark, spec)
    return spark.table(out)


def daily_activity_task(db: str, jsonpath: str | None = None) -> EtlTask:
    return EtlTask(output=f"{db}.daily_activity", sql=DAILY_ACTIVITY_TASK_SQL, drop=True,
                   jsonpath=jsonpath, name="daily_activity")


def etl_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily activity table with drop=true, replacing it once the new result is ready."""
    db = session_database(spark)
    spec = EtlSpec((EtlBlock(_log_views(data_dir), (daily_activity_task(db),)),))
    (out,) = run_etl(spark, spec)
    return spark.table(out)


def table_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily activity table with a JSON copy; return the copy read back."""
    db = session_database(spark)
    jsonpath = work_path(spark, "exports", "daily_activity")
    spec = EtlSpec((EtlBlock(_log_views(data_dir), (daily_activity_task(db, jsonpath),)),))
    (out,) = run_etl(spark, spec)
    return read_json_copy(spark, out, jsonpath)


def shop_etl_spec(spark: SparkSession, data_dir: str) -> EtlSpec:
    text = resources.files("cellforge.plans").joinpath("etl_shop.toml").read_text()
    return EtlSpec.from_toml(text, {"data_dir": data_dir.rstrip("/"),
                                    "database": session_database(spark),
                                    "export_dir": work_path(spark, "exports")})


def etl_task_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop's two-block ETL spec; return user_activity as written."""
    outputs = run_etl(spark, shop_etl_spec(spark, data_dir))
    return spark.table(outputs[-1])


# Reference SQL (DuckDB dialect, tables as views under their names).

CATEGORY_CLICKS_SQL = """
SELECT l.category, d.cate_name, sum(l.click) AS clicks, count(DISTINCT l.userid) AS users
FROM user_click_order l LEFT JOIN category_dim d ON d.category = l.category
WHERE l.category IS NOT NULL GROUP BY l.category, d.cate_name
"""

DAILY_ACTIVITY_SQL = """
SELECT data_dt, count(*) AS actions, sum(click) AS clicks, sum(order_num) AS orders,
       count(DISTINCT userid) AS users
FROM user_click_order GROUP BY data_dt
"""

USER_ACTIVITY_SQL = """
WITH d AS (SELECT userid, data_dt, sum(click) AS clicks, sum(order_num) AS orders
           FROM user_click_order WHERE userid IS NOT NULL GROUP BY userid, data_dt)
SELECT p.userid, p.sex, count(d.userid) AS active_days, coalesce(sum(d.clicks), 0) AS clicks,
       coalesce(sum(d.orders), 0) AS orders
FROM user_profile p LEFT JOIN d ON d.userid = p.userid GROUP BY p.userid, p.sex
"""


# ETL tasks showing each class of SQL the runner carries: joins, aggregates,
# windows, sort and limit, set operations and scalar functions. Each reads the
# shop tables through views and writes a table of this application's database.

SQL_JOIN_TASK = """
WITH cells AS (
  SELECT userid, category, sum(click) AS clicks FROM log
  WHERE userid IS NOT NULL AND category IS NOT NULL GROUP BY userid, category),
days AS (
  SELECT category, data_dt, count(*) AS n FROM log
  WHERE userid IS NOT NULL AND category IS NOT NULL GROUP BY category, data_dt),
profiled AS (SELECT c.* FROM cells c LEFT SEMI JOIN profile p ON c.userid = p.userid),
unprofiled AS (SELECT c.* FROM cells c LEFT ANTI JOIN profile p ON c.userid = p.userid),
after_online AS (
  SELECT d.category, sum(d.n) AS rows_after_online
  FROM days d JOIN category c ON d.category = c.category AND d.data_dt >= c.online_dt
  GROUP BY d.category),
k AS (SELECT category, sum(clicks) AS clicks FROM profiled GROUP BY category),
u AS (SELECT category, sum(clicks) AS clicks FROM unprofiled GROUP BY category)
SELECT coalesce(c.category, u.category) AS category, c.cate_name, k.clicks AS profiled_clicks,
       u.clicks AS unprofiled_clicks, coalesce(o.rows_after_online, 0) AS rows_after_online
FROM category c
LEFT JOIN k ON k.category = c.category
FULL OUTER JOIN u ON u.category = c.category
LEFT JOIN after_online o ON o.category = coalesce(c.category, u.category)
"""

SQL_AGGREGATE_TASK = """
WITH u AS (
  SELECT device, cate_lv1, userid, sum(click) AS clicks, count(*) AS actions FROM log
  GROUP BY device, cate_lv1, userid)
SELECT device, cate_lv1, grouping_id(device, cate_lv1) AS gid, count(DISTINCT userid) AS users,
       sum(clicks) AS clicks, sum(actions) AS actions
FROM u
GROUP BY GROUPING SETS ((device, cate_lv1), (device), ())
HAVING sum(actions) >= 10
"""

SQL_WINDOW_TASK = """
WITH d AS (SELECT userid, data_dt, sum(click) AS clicks FROM log WHERE userid IS NOT NULL
           GROUP BY userid, data_dt)
SELECT userid, data_dt, clicks,
       rank() OVER (PARTITION BY userid ORDER BY clicks DESC NULLS LAST) AS day_rank,
       lag(clicks) OVER (PARTITION BY userid ORDER BY data_dt) AS prev_clicks,
       sum(clicks) OVER (PARTITION BY userid ORDER BY data_dt ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS clicks_3_rows
FROM d
"""

SQL_SORT_LIMIT_TASK = """
SELECT userid, count(*) AS actions, sum(click) AS clicks
FROM log WHERE userid IS NOT NULL
GROUP BY userid ORDER BY actions DESC, userid LIMIT 50
"""

SQL_SET_OPS_TASK = """
SELECT userid, 'profiled clicker' AS kind FROM (
  SELECT DISTINCT userid FROM log WHERE click > 0 INTERSECT SELECT userid FROM profile)
UNION
SELECT userid, 'label without profile' AS kind FROM (
  SELECT userid FROM labels EXCEPT SELECT userid FROM profile)
"""

SQL_SCALARS_TASK = """
SELECT log_id,
       lower(trim(get_json_object(trim(line), '$.act'))) AS act,
       upper(substr(get_json_object(trim(line), '$.os'), 1, 3)) AS os_code,
       length(line) AS line_length,
       size(split(get_json_object(trim(line), '$.ts'), ' ')) AS ts_parts,
       try_to_date(substr(get_json_object(trim(line), '$.ts'), 1, 10)) AS event_day,
       date_add(to_date(recv_time), 7) AS keep_until,
       round(sqrt(abs(coalesce(try_cast(get_json_object(trim(line), '$.n') AS double), 0))), 4) AS n_root,
       element_at(map('click', 1, 'order', 2, 'view', 3, 'fav', 4),
                  lower(trim(get_json_object(trim(line), '$.act')))) AS act_code
FROM app_log
"""


def _run_one(spark: SparkSession, data_dir: str, name: str, sql: str, views: list[tuple[str, str]]) -> DataFrame:
    db = session_database(spark)
    task = EtlTask(output=f"{db}.{name}", sql=sql, drop=True, name=name)
    spec = EtlSpec((EtlBlock(tuple(ViewSource("parquet", table_path(data_dir, t), v) for t, v in views),
                             (task,)),))
    (out,) = run_etl(spark, spec)
    return spark.table(out)


def etl_sql_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: clicks of profiled and unprofiled users (semi and anti joins), names
    (left and full outer joins) and rows after the category went online (a non-equi join).

    Log rows are summed per (user, category) and per (category, day) before any
    join, so a user holding a large share of the log reaches the joins as one
    row per category.
    """
    return _run_one(spark, data_dir, "category_joins", SQL_JOIN_TASK,
                    [("user_click_order", "log"), ("user_profile", "profile"), ("category_dim", "category")])


def etl_sql_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, clicks and rows over grouping sets of device and cate_lv1, with HAVING."""
    return _run_one(spark, data_dir, "device_sets", SQL_AGGREGATE_TASK, [("user_click_order", "log")])


def etl_sql_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: rank of the day's clicks, the previous day's clicks and a three-row sum."""
    return _run_one(spark, data_dir, "user_day_windows", SQL_WINDOW_TASK, [("user_click_order", "log")])


def etl_sql_sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 users with the most rows (ties by userid)."""
    return _run_one(spark, data_dir, "busiest_users", SQL_SORT_LIMIT_TASK, [("user_click_order", "log")])


def etl_sql_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled clickers (intersection) united with labelled users lacking a profile (difference)."""
    return _run_one(spark, data_dir, "user_sets", SQL_SET_OPS_TASK,
                    [("user_click_order", "log"), ("user_profile", "profile"), ("user_labels", "labels")])


def etl_sql_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """String, date, math, array, map and JSON functions over the raw app log lines."""
    return _run_one(spark, data_dir, "app_line_scalars", SQL_SCALARS_TASK, [("app_log_raw", "app_log")])


# Reference SQL of the tasks above (DuckDB dialect, tables as views under their names).

SQL_JOIN_SQL = """
WITH active AS (
  SELECT userid, category, click, data_dt FROM user_click_order WHERE userid IS NOT NULL AND category IS NOT NULL),
profiled AS (SELECT a.* FROM active a WHERE EXISTS (SELECT 1 FROM user_profile p WHERE p.userid = a.userid)),
unprofiled AS (SELECT a.* FROM active a WHERE NOT EXISTS (SELECT 1 FROM user_profile p WHERE p.userid = a.userid)),
after_online AS (
  SELECT a.category, count(*) AS rows_after_online
  FROM active a JOIN category_dim c ON a.category = c.category AND a.data_dt >= c.online_dt
  GROUP BY a.category),
k AS (SELECT category, sum(click) AS clicks FROM profiled GROUP BY category),
u AS (SELECT category, sum(click) AS clicks FROM unprofiled GROUP BY category)
SELECT coalesce(c.category, u.category) AS category, c.cate_name, k.clicks AS profiled_clicks,
       u.clicks AS unprofiled_clicks, coalesce(o.rows_after_online, 0) AS rows_after_online
FROM category_dim c
LEFT JOIN k ON k.category = c.category
FULL OUTER JOIN u ON u.category = c.category
LEFT JOIN after_online o ON o.category = coalesce(c.category, u.category)
"""

SQL_AGGREGATE_SQL = """
SELECT device, cate_lv1, grouping(device, cate_lv1) AS gid, count(DISTINCT userid) AS users,
       sum(click) AS clicks, count(*) AS actions
FROM user_click_order
GROUP BY GROUPING SETS ((device, cate_lv1), (device), ())
HAVING count(*) >= 10
"""

SQL_WINDOW_SQL = SQL_WINDOW_TASK.replace("FROM log", "FROM user_click_order")

SQL_SORT_LIMIT_SQL = SQL_SORT_LIMIT_TASK.replace("FROM log", "FROM user_click_order")

SQL_SET_OPS_SQL = """
SELECT userid, 'profiled clicker' AS kind FROM (
  SELECT userid FROM user_click_order WHERE click > 0 INTERSECT SELECT userid FROM user_profile)
UNION
SELECT userid, 'label without profile' AS kind FROM (
  SELECT userid FROM user_labels EXCEPT SELECT userid FROM user_profile)
"""

SQL_SCALARS_SQL = """
WITH j AS (SELECT log_id, recv_time, line, CASE WHEN try(json_valid(trim(line))) THEN trim(line) END AS t
           FROM app_log_raw)
SELECT log_id,
       lower(trim(json_extract_string(t, '$.act'))) AS act,
       upper(substr(json_extract_string(t, '$.os'), 1, 3)) AS os_code,
       length(line) AS line_length,
       len(string_split(json_extract_string(t, '$.ts'), ' ')) AS ts_parts,
       TRY_CAST(substr(json_extract_string(t, '$.ts'), 1, 10) AS DATE) AS event_day,
       (recv_time::DATE + 7)::DATE AS keep_until,
       round(sqrt(abs(coalesce(TRY_CAST(json_extract_string(t, '$.n') AS DOUBLE), 0))), 4) AS n_root,
       CASE lower(trim(json_extract_string(t, '$.act'))) WHEN 'click' THEN 1 WHEN 'order' THEN 2
         WHEN 'view' THEN 3 WHEN 'fav' THEN 4 END AS act_code
FROM j
"""
