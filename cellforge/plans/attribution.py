"""Order attribution: which click of a user came last before each order.

The last click before a time is a running value over a user's actions in order.
It is worked out per user and day, so that an account with a large part of the
log is spread over its days; only orders without a click earlier on their day look
up the last click of the days before, of which there is one row per user and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.plans.ingest import GOOD_APP_LINES_SQL, split_app_lines
from cellforge.sources.tables import APP_LOG_RAW_SCHEMA, read_table


def last_clicks_before_orders(actions: DataFrame) -> DataFrame:
    """One row per order, with the user's latest click that is not after it.

    ``actions`` has log_id, userid, category, act, amt and event_time. Clicks at the
    order's own second count; of several at one time, the largest log_id wins. A click
    may have any age and may be credited with several orders. ``seconds`` lies between
    the two; it and the click's columns are null for an order without a click before it.
    """
    is_click = F.col("act") == "click"
    click = F.struct("event_time", "log_id", "category")
    days = actions.where(F.col("act").isin("click", "order")).withColumn("day", F.to_date("event_time"))

    so_far = Window.partitionBy("userid", "day").orderBy("event_time", (~is_click).cast("int"), "log_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    orders = days.withColumn("today", F.last(F.when(is_click, click), ignorenulls=True).over(so_far)).where(~is_click)

    earlier_days = Window.partitionBy("userid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.groupBy("userid", "day").agg(F.max(F.when(is_click, click)).alias("latest"))
               .select("userid", "day", F.last("latest", ignorenulls=True).over(earlier_days).alias("earlier"))
               .where(F.col("earlier").isNotNull()))
    credited = orders.join(carried, ["userid", "day"], "left").withColumn("click", F.coalesce("today", "earlier"))
    return credited.select("log_id", "userid", "category", "amt", "event_time", F.col("click.log_id").alias("click_log_id"),
                           F.col("click.category").alias("click_category"), _seconds("click.event_time", "event_time").alias("seconds"))


def _seconds(start: str, end: str) -> Column:
    """Whole seconds between two local times, whatever the session's time zone."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("bigint")


def order_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each order in the raw app log to the user's last click before it."""
    lines = split_app_lines(read_table(spark, data_dir, "app_log_raw", schema=APP_LOG_RAW_SCHEMA))
    return last_clicks_before_orders(lines.where(F.col("status") == "good"))


# Reference SQL (DuckDB dialect, tables as views under their names).

ORDER_ATTRIBUTION_SQL = GOOD_APP_LINES_SQL + """,
a AS (SELECT * FROM g WHERE event_time IS NOT NULL),
c AS (SELECT o.log_id, max({'t': c.event_time, 'id': c.log_id, 'category': c.category}) AS k
      FROM a o JOIN a c ON c.userid = o.userid AND c.event_time <= o.event_time
      WHERE o.act = 'order' AND c.act = 'click' GROUP BY o.log_id)
SELECT log_id, userid, category, amt, event_time, k.id AS click_log_id, k.category AS click_category,
       date_diff('second', k.t, event_time) AS seconds
FROM a LEFT JOIN c USING (log_id) WHERE act = 'order'
"""
