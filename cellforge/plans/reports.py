"""Report queries over the shop tables: joins, rollups, cubes, top-k, windows,
set operations, data quality and approximate statistics.

Each one aggregates as early as possible so that exchanges carry partial
aggregates rather than raw log rows; joins take pre-aggregated sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.dates import after_day_filter, on_or_before_day_filter
from cellforge.operators.reports import key_counts, rolling_day_sum, text_column_quality, \
    top_n, top_n_per_group
from cellforge.operators.spread import spread
from cellforge.sources.applog import line_uids
from cellforge.sources.tables import read_table

CUTOFF = "2026-07-31"
AS_OF = "2026-08-29"


def _log(spark, data_dir):
    return read_table(spark, data_dir, "user_click_order")


def _profile(spark, data_dir):
    return read_table(spark, data_dir, "user_profile")


def profile_activity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present in both the profile and the click log, with area and activity span."""
    activity = (_log(spark, data_dir).where(F.col("userid").isNotNull())
                .groupBy("userid").agg(F.count(F.lit(1)).alias("actions"),
                                       F.min("data_dt").alias("first_dt"),
                                       F.max("data_dt").alias("last_dt")))
    return (_profile(spark, data_dir).select("userid", "ip_area")
            .join(activity, "userid", "inner")
            .select("userid", "ip_area", "actions", "first_dt", "last_dt"))


def inactive_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled users with no click log row at all (anti join on distinct log users)."""
    log_users = _log(spark, data_dir).where(F.col("userid").isNotNull()).select("userid").distinct()
    return _profile(spark, data_dir).select("userid", "reg_time").join(log_users, "userid", "left_anti")


def category_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and row totals rolled up from (cate_lv1, data_dt) to cate_lv1 to all."""
    return (_log(spark, data_dir).rollup("cate_lv1", "data_dt")
            .agg(F.grouping_id().cast("int").alias("gid"), F.sum("click").alias("clicks"),
                 F.sum("order_num").alias("orders"), F.count(F.lit(1)).alias("actions"))
            .select("cate_lv1", "data_dt", "gid", "clicks", "orders", "actions"))


def device_lv1_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and rows over every grouping of (device, cate_lv1).

    Rows are first summed per (device, cate_lv1, userid), so the cube's
    expansion and its distinct count read one row per user and group rather
    than every log row (a hot user becomes a handful of rows).
    """
    per_user = _log(spark, data_dir).groupBy("device", "cate_lv1", "userid").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_user.cube("device", "cate_lv1")
            .agg(F.grouping_id().cast("int").alias("gid"), F.countDistinct("userid").alias("users"),
                 F.sum("n").alias("actions"))
            .select("device", "cate_lv1", "gid", "users", "actions"))


def user_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three categories with the most clicks (ties by category)."""
    cells = (_log(spark, data_dir).where(F.col("userid").isNotNull() & F.col("category").isNotNull())
             .groupBy("userid", "category").agg(F.coalesce(F.sum("click"), F.lit(0)).alias("clicks")))
    ranked = top_n_per_group(cells, ["userid"], [F.col("clicks").desc(), F.col("category").asc()], 3)
    return ranked.select("userid", "category", "clicks", F.col("rnk").cast("int").alias("rnk"))


def rolling_7day_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and active day: that day's clicks and the seven calendar days ending on it."""
    daily = (_log(spark, data_dir).where(F.col("userid").isNotNull())
             .groupBy("userid", "data_dt").agg(F.sum("click").alias("day_clicks")))
    return rolling_day_sum(daily, ["userid"], "data_dt", "day_clicks", 7, "clicks_7d") \
        .select("userid", "data_dt", "day_clicks", "clicks_7d")


def top_categories_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most clicks, with their names."""
    totals = (_log(spark, data_dir).where(F.col("category").isNotNull())
              .groupBy("category").agg(F.sum("click").alias("clicks")))
    best = top_n(totals, [F.col("clicks").desc_nulls_last(), F.col("category").asc()], 10)
    names = read_table(spark, data_dir, "category_dim").select("category", "cate_name")
    return (best.join(names, "category", "left")
            .select(F.col("rnk").cast("int").alias("rnk"), "category", "cate_name", "clicks"))


def clickers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a click but never an order: the set difference clickers minus buyers.

    Both sets come from one aggregate per user (one scan and one exchange
    instead of two scans, two distincts and an anti join).
    """
    flags = (_log(spark, data_dir).where(F.col("userid").isNotNull())
             .groupBy("userid").agg(F.max((F.col("click") > 0).cast("int")).alias("clicked"),
                                    F.max((F.col("order_num") > 0).cast("int")).alias("ordered")))
    return flags.where((F.col("clicked") == 1) & (F.coalesce(F.col("ordered"), F.lit(0)) == 0)) \
        .select("userid")


def users_in_both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the click log who also appear in the raw app log (set intersection).

    A join of two distinct sets: an INTERSECT would be planned as a semi join of
    raw log rows, and shuffle them all.
    """
    a = _log(spark, data_dir).where(F.col("userid").isNotNull()).select("userid").distinct()
    b = line_uids(read_table(spark, data_dir, "app_log_raw"))
    return a.join(b, "userid")


def profile_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned profile text: sex codes, whole-number age, area spelling, client platform and version."""
    p = _profile(spark, data_dir)
    sex = F.lower(F.trim("sex"))
    sex = F.when(sex == "male", "m").when(sex == "female", "f").otherwise(sex)
    sex = F.when(sex.isin("m", "f", "u"), sex)
    age_text = F.trim("age")
    age_num = F.when(age_text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), age_text.cast("double"))
    age = F.when((age_num == F.floor(age_num)) & (age_num > 0) & (age_num <= 120), age_num.cast("int"))
    area = F.trim("ip_area")
    area = F.concat(F.upper(F.substring(area, 1, 1)), F.lower(F.expr("substring(trim(ip_area), 2)")))
    has_sep = F.instr("client_id", "_") > 0
    os_ = F.when(has_sep, F.substring_index("client_id", "_", 1)).otherwise(F.col("client_id"))
    version = F.when(has_sep, F.expr("substring(client_id, instr(client_id, '_') + 1)"))
    return p.select("userid", sex.alias("sex"), age.alias("age"), area.alias("ip_area"),
                    os_.alias("client_os"), version.alias("client_version"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by arrival day and by days between event day and arrival day."""
    log = _log(spark, data_dir)
    arrival = F.to_date("log_time")
    return (log.groupBy(arrival.alias("arrival_dt"),
                        F.datediff(arrival, F.to_date("data_dt")).cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("actions")))


def hot_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users holding the most click log rows, with their share of all rows.

    The table's row count is a scalar subquery over the same per-user counts
    (null userids included), so the log is scanned once and no join is needed.
    """
    counts = key_counts(_log(spark, data_dir).select("userid"), "userid")
    total = counts.select(F.sum("actions")).scalar()
    best = top_n(counts.where(F.col("userid").isNotNull()),
                 [F.col("actions").desc(), F.col("userid").asc()], 20)
    return best.select(F.col("rnk").cast("int").alias("rnk"), "userid", "actions",
                       (F.col("actions") / total).alias("share"))


def profile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of the profile's text columns."""
    return text_column_quality(_profile(spark, data_dir), ["sex", "age", "ip_area", "client_id"])


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many labels have a profile and recent activity, and the positive share."""
    labels = read_table(spark, data_dir, "user_labels").select("userid", "label")
    profiled = _profile(spark, data_dir).select("userid").distinct().withColumn("__p", F.lit(1))
    log = _log(spark, data_dir)
    active = (log.where(F.col("userid").isNotNull() & after_day_filter(log, "data_dt", CUTOFF))
              .select("userid").distinct().withColumn("__a", F.lit(1)))
    joined = labels.join(profiled, "userid", "left").join(active, "userid", "left")
    return joined.agg(F.count(F.lit(1)).alias("labels"), F.count("__p").alias("with_profile"),
                      F.count("__a").alias("with_activity"),
                      F.avg((F.col("label") == 1).cast("double")).alias("positive_share"))


def multi_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user clicks over the trailing 7 and 30 days and all history up to the as-of day.

    All windows come from one aggregate with conditional sums.
    """
    log = _log(spark, data_dir)
    as_of = dt.date.fromisoformat(AS_OF)
    day = F.to_date("data_dt")
    rows = log.where(F.col("userid").isNotNull() & on_or_before_day_filter(log, "data_dt", AS_OF))

    def window_sum(days):
        start = as_of - dt.timedelta(days=days)
        return F.coalesce(F.sum(F.when(day > F.lit(start), F.col("click"))), F.lit(0)).cast("double")

    return rows.groupBy("userid").agg(
        window_sum(7).alias("clicks_7d"), window_sum(30).alias("clicks_30d"),
        F.coalesce(F.sum("click"), F.lit(0)).cast("double").alias("clicks_all"))


def dedupe_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct click log row (all ten columns, nulls equal)."""
    rows = _log(spark, data_dir)
    # Not by amount: Spark compares doubles in a normalised form and would shuffle once more.
    return spread(rows, rows, *(name for name in rows.columns if name != "amount")).dropDuplicates()


def approx_category_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per category (1% relative standard error)."""
    return (_log(spark, data_dir).where(F.col("category").isNotNull())
            .groupBy("category").agg(F.approx_count_distinct("userid", 0.01).alias("users_approx")))


APPROX_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of positive amounts per cate_lv1 (rank error at most n/10000)."""
    probs = F.array(*[F.lit(p) for p in APPROX_PROBABILITIES])
    q = (_log(spark, data_dir).where((F.col("amount") > 0) & F.col("cate_lv1").isNotNull())
         .groupBy("cate_lv1").agg(F.percentile_approx("amount", probs, 10000).alias("q")))
    return q.select("cate_lv1", F.posexplode("q").alias("i", "amount")).select(
        "cate_lv1", probs[F.col("i")].alias("p"), "amount")


# Reference SQL (DuckDB dialect, tables as views under their names).

PROFILE_ACTIVITY_SQL = """
SELECT p.userid, p.ip_area, count(*) AS actions, min(l.data_dt) AS first_dt, max(l.data_dt) AS last_dt
FROM user_profile p JOIN user_click_order l ON l.userid = p.userid
GROUP BY p.userid, p.ip_area
"""

INACTIVE_PROFILES_SQL = """
SELECT userid, reg_time FROM user_profile p
WHERE NOT EXISTS (SELECT 1 FROM user_click_order l WHERE l.userid = p.userid)
"""

CATEGORY_DAY_ROLLUP_SQL = """
SELECT cate_lv1, data_dt, grouping(cate_lv1, data_dt)::INT AS gid, sum(click) AS clicks,
       sum(order_num) AS orders, count(*) AS actions
FROM user_click_order GROUP BY ROLLUP (cate_lv1, data_dt)
"""

DEVICE_LV1_CUBE_SQL = """
SELECT device, cate_lv1, grouping(device, cate_lv1)::INT AS gid, count(DISTINCT userid) AS users,
       count(*) AS actions
FROM user_click_order GROUP BY CUBE (device, cate_lv1)
"""

USER_TOP_CATEGORIES_SQL = """
WITH c AS (SELECT userid, category, coalesce(sum(click), 0) AS clicks FROM user_click_order
           WHERE userid IS NOT NULL AND category IS NOT NULL GROUP BY userid, category)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY clicks DESC, category)::INT AS rnk
               FROM c) WHERE rnk <= 3
"""

ROLLING_7DAY_CLICKS_SQL = """
WITH d AS (SELECT userid, data_dt, sum(click) AS day_clicks FROM user_click_order
           WHERE userid IS NOT NULL GROUP BY userid, data_dt)
SELECT a.userid, a.data_dt, a.day_clicks, sum(b.day_clicks) AS clicks_7d
FROM d a JOIN d b ON a.userid = b.userid
  AND b.data_dt::DATE BETWEEN a.data_dt::DATE - 6 AND a.data_dt::DATE
GROUP BY a.userid, a.data_dt, a.day_clicks
"""

TOP_CATEGORIES_SQL = """
WITH t AS (SELECT category, sum(click) AS clicks FROM user_click_order
           WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT *, row_number() OVER (ORDER BY clicks DESC NULLS LAST, category) AS rnk FROM t)
SELECT r.rnk::INT AS rnk, r.category, d.cate_name, r.clicks
FROM r LEFT JOIN category_dim d USING (category) WHERE r.rnk <= 10
"""

CLICKERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT userid FROM user_click_order WHERE userid IS NOT NULL AND click > 0
EXCEPT
SELECT DISTINCT userid FROM user_click_order WHERE userid IS NOT NULL AND order_num > 0
"""

USERS_IN_BOTH_LOGS_SQL = """
SELECT DISTINCT userid FROM user_click_order WHERE userid IS NOT NULL
INTERSECT
SELECT DISTINCT json_extract_string(trim(line), '$.uid') FROM app_log_raw
WHERE try(json_valid(trim(line))) AND json_type(trim(line)) = 'OBJECT'
  AND json_extract_string(trim(line), '$.uid') IS NOT NULL
"""

PROFILE_TEXT_NORMALIZE_SQL = """
WITH p AS (
  SELECT *, CASE lower(trim(sex)) WHEN 'male' THEN 'm' WHEN 'female' THEN 'f' ELSE lower(trim(sex)) END AS s,
         CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN trim(age)::DOUBLE END AS a
  FROM user_profile)
SELECT userid, CASE WHEN s IN ('m', 'f', 'u') THEN s END AS sex,
       CASE WHEN a = floor(a) AND a > 0 AND a <= 120 THEN a::INT END AS age,
       upper(substr(trim(ip_area), 1, 1)) || lower(substr(trim(ip_area), 2)) AS ip_area,
       CASE WHEN strpos(client_id, '_') > 0 THEN split_part(client_id, '_', 1) ELSE client_id END AS client_os,
       CASE WHEN strpos(client_id, '_') > 0 THEN substr(client_id, strpos(client_id, '_') + 1) END
         AS client_version
FROM p
"""

LATE_ARRIVAL_SQL = """
SELECT log_time::DATE AS arrival_dt, (log_time::DATE - data_dt::DATE)::INT AS lag_days, count(*) AS actions
FROM user_click_order GROUP BY ALL
"""

HOT_ENTITY_SQL = """
WITH c AS (SELECT userid, count(*) AS actions FROM user_click_order WHERE userid IS NOT NULL GROUP BY userid),
r AS (SELECT *, row_number() OVER (ORDER BY actions DESC, userid) AS rnk FROM c)
SELECT rnk::INT AS rnk, userid, actions, actions / (SELECT count(*) FROM user_click_order) AS share
FROM r WHERE rnk <= 20
"""

PROFILE_QUALITY_SQL = """
SELECT 'sex' AS column_name, count(*) AS rows, count(*) - count(sex) AS nulls,
       count(*) FILTER (WHERE trim(sex) = '') AS blanks, count(DISTINCT sex) AS distinct_values FROM user_profile
UNION ALL
SELECT 'age', count(*), count(*) - count(age), count(*) FILTER (WHERE trim(age) = ''), count(DISTINCT age)
FROM user_profile
UNION ALL
SELECT 'ip_area', count(*), count(*) - count(ip_area), count(*) FILTER (WHERE trim(ip_area) = ''),
       count(DISTINCT ip_area) FROM user_profile
UNION ALL
SELECT 'client_id', count(*), count(*) - count(client_id), count(*) FILTER (WHERE trim(client_id) = ''),
       count(DISTINCT client_id) FROM user_profile
"""

LABEL_COVERAGE_SQL = """
SELECT count(*) AS labels,
       count(*) FILTER (WHERE userid IN (SELECT userid FROM user_profile)) AS with_profile,
       count(*) FILTER (WHERE userid IN (SELECT userid FROM user_click_order
                                         WHERE data_dt::DATE > DATE '2026-07-31')) AS with_activity,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_share
FROM user_labels
"""

MULTI_WINDOW_SQL = """
SELECT userid,
  coalesce(sum(click) FILTER (WHERE data_dt::DATE > DATE '2026-08-29' - 7), 0)::DOUBLE AS clicks_7d,
  coalesce(sum(click) FILTER (WHERE data_dt::DATE > DATE '2026-08-29' - 30), 0)::DOUBLE AS clicks_30d,
  coalesce(sum(click), 0)::DOUBLE AS clicks_all
FROM user_click_order WHERE userid IS NOT NULL AND data_dt::DATE <= DATE '2026-08-29'
GROUP BY userid
"""

DEDUPE_CLICK_LOG_SQL = "SELECT DISTINCT * FROM user_click_order"
