"""Daily click totals per event day from the click log stream, with late rows.

A row of event day d is on time when its arrival time ``log_time`` is before
midnight at the start of d + close_after_days + 1 (three days after the day
ends, by default); otherwise it is late. Lateness depends only on the row, so
the result does not depend on how rows fall into micro-batches.

Each micro-batch writes per-day partial sums and its late rows (the side
table). The watermark is the latest arrival time seen; once it passes a day's
closing time the day's row is emitted, once, to the ``closed`` folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellforge.sources.tables import CLICK_LOG_SCHEMA
from cellforge.streaming.common import batch_path, read_stream, start


def closing_time(close_after_days: int) -> Column:
    return F.to_timestamp_ntz(F.col("data_dt")) + F.make_dt_interval(F.lit(close_after_days + 1))


def on_time(close_after_days: int) -> Column:
    return F.col("log_time") < closing_time(close_after_days)


def daily_totals(parts: DataFrame) -> DataFrame:
    """Per-day totals from partial rows (data_dt, actions, clicks, late)."""
    return parts.groupBy("data_dt").agg(
        F.coalesce(F.sum("actions"), F.lit(0)).cast("long").alias("actions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late"))


def daily_clicks_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        close_after_days: int = 3, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the daily-totals stream over the click log files in ``source_dir``."""
    stream = read_stream(spark, source_dir, CLICK_LOG_SCHEMA, max_files_per_trigger)
    ok = on_time(close_after_days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch's files are read twice, which costs far less than keeping all its rows in between.
        partial = batch.withColumn("__on_time", ok).groupBy("data_dt").agg(
            F.count(F.when(F.col("__on_time"), 1)).alias("actions"),
            F.sum(F.when(F.col("__on_time"), F.col("click"))).alias("clicks"),
            F.count(F.when(~F.col("__on_time"), 1)).alias("late"),
            F.max("log_time").alias("max_log_time"))
        partial.write.mode("overwrite").parquet(batch_path(f"{out_dir}/daily", batch_id))
        batch.where(~ok).write.mode("overwrite").parquet(batch_path(f"{out_dir}/late", batch_id))
        emit_closed_days(spark, out_dir, batch_id, close_after_days)

    return start(stream, handle, checkpoint_dir, "daily_clicks", available_now=available_now,
                 processing_time=processing_time)


CLOSED_SCHEMA = "data_dt string, actions bigint, clicks bigint, late bigint, batch_id int"


def emit_closed_days(spark: SparkSession, out_dir: str, batch_id: int, close_after_days: int) -> None:
    """Write the rows of days closed by this batch and not emitted before.

    Every batch writes its (possibly empty) closed folder, so from the second
    batch on the earlier emissions can be read.
    """
    parts = spark.read.parquet(f"{out_dir}/daily").where(F.col("batch_id") <= batch_id)
    watermark = parts.select(F.max("max_log_time")).scalar()
    totals = daily_totals(parts).where(closing_time(close_after_days) <= watermark)
    if batch_id > 0:
        before = (spark.read.schema(CLOSED_SCHEMA).parquet(f"{out_dir}/closed")
                  .where(F.col("batch_id") < batch_id).select("data_dt"))
        totals = totals.join(before, "data_dt", "left_anti")
    totals.write.mode("overwrite").parquet(batch_path(f"{out_dir}/closed", batch_id))


def read_daily_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals of every day seen so far: on-time actions and clicks, and late rows."""
    return daily_totals(spark.read.parquet(f"{out_dir}/daily"))


def read_closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows emitted as their days closed."""
    return spark.read.parquet(f"{out_dir}/closed").select("data_dt", "actions", "clicks", "late")


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late").drop("batch_id")
