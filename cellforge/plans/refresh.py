"""Daily feature refresh: after each day, the feature table equals a full computation.

The table keeps each user's click sum per category beside the features. A day's newly
arrived rows are summed per user and category and added to the sums of the users
concerned; only these users' features are computed again. Late rows need no special
care: a day means the day of arrival, whatever day a row is about.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.dates import after_day_filter, day_of
from cellforge.plans.features import CUTOFF, calculator_sql, click_log
from cellforge.session import run_id, work_path
from cellforge.sources.arrivals import by_arrival_day
from cellforge.sources.current import CurrentTable

log = logging.getLogger("cellforge.refresh")

FEATURES = ["category_click_count", "category_click_mean", "category_click_per", "category_click_rate"]


def arrived_on(rows: DataFrame, after: dt.date | None, through: dt.date | None) -> DataFrame:
    """Rows with a log_time after the day ``after`` and up to the end of ``through``; bounds reach the file reader."""
    for bound, later in ((after, True), (through, False)):
        if bound is not None:
            midnight = F.lit(f"{bound + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
            rows = rows.where(F.col("log_time") >= midnight if later else F.col("log_time") < midnight)
    return rows


def user_cells(rows: DataFrame) -> DataFrame:
    """Columns userid, cells (click sum per category) and refreshed_on (latest arrival day)."""
    sums = rows.groupBy("userid", "category").agg(F.coalesce(F.sum("click"), F.lit(0)).alias("v"), F.max(day_of("log_time")).alias("day"))
    cell = F.when(F.col("category").isNotNull(), F.struct("category", "v"))
    return sums.groupBy("userid").agg(F.map_from_entries(F.collect_list(cell)).alias("cells"), F.max("day").alias("refreshed_on"))


def cell_features(cells: Column) -> list[Column]:
    """FEATURES from a map of cell sums: total, mean over cells, deciles, and each cell's share."""
    values = F.array_sort(F.transform(F.map_values(cells), lambda v: v.cast("double")))
    n, total = F.size(cells), F.aggregate(F.map_values(cells), F.lit(0).cast("long"), lambda a, b: a + b).cast("double")
    deciles = F.array(*(F.coalesce(F.get(values, F.call_function("div", (n - 1) * k + 9, F.lit(10)).cast("int")), F.lit(0.0)) for k in range(1, 11)))
    rate = F.transform_values(cells, lambda _, v: F.when(total == 0, v.cast("double")).otherwise(v / total))
    return [column.alias(name) for column, name in zip((total, F.when(n > 0, total / n), deciles, rate), FEATURES)]


def refresh_features(spark: SparkSession, rows: DataFrame, table: CurrentTable, day: dt.date) -> bool:
    """Bring the table up to the end of an arrival day; returns whether there was anything to do.

    Days that were missed are caught up in the same step. A day that is finished changes nothing.
    """
    step, done = day.toordinal(), table.last_step()
    if done is not None and step <= done:
        return False
    new = user_cells(arrived_on(rows, done and dt.date.fromordinal(done), day))
    current = table.read("cells")
    if current is not None:
        old = current.withColumnRenamed("cells", "old")
        add = F.map_zip_with("old", "cells", lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
        new = new.join(old, "userid", "left").select("userid", F.coalesce(add, "cells").alias("cells"), "refreshed_on")
    return table.write(new.select("userid", "cells", *cell_features(F.col("cells")), "refreshed_on"), step)


def feature_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the users' category features once for every day on which rows arrived."""
    every = click_log(spark, data_dir)
    rows = every.where(F.col("userid").isNotNull() & after_day_filter(every, "data_dt", CUTOFF)).select("userid", "category", "click", "log_time")
    name = f"refreshed_{run_id()}"
    table = CurrentTable(spark, work_path(spark, "features", name), ["userid"])
    days = by_arrival_day(rows, work_path(spark, "arrivals", name))
    for day, arrived in days.items():
        refresh_features(spark, arrived, table, day)
    log.info("refreshed %d arrival days", len(days))
    table.compact()
    return table.read(*FEATURES, "refreshed_on")


# Reference SQL (DuckDB dialect): one computation over the whole log.
REFRESHED_FEATURES_SQL = f"""
WITH f AS ({calculator_sql("category", "click", [("category_click_count", "sum"), ("category_click_mean", "mean"),
                                                ("category_click_per", "percentile"), ("category_click_rate", "rate")])}),
d AS (SELECT userid, max(log_time)::DATE AS refreshed_on FROM user_click_order
      WHERE userid IS NOT NULL AND data_dt::DATE > DATE '{CUTOFF}' GROUP BY userid)
SELECT f.*, d.refreshed_on FROM f JOIN d USING (userid)
"""
