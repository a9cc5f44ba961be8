"""A log stored once by day of arrival, so that a daily job reads only the day that it is about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "arrival_day"


def by_arrival_day(rows: DataFrame, path: str) -> dict[dt.date, DataFrame]:
    """Write the log to ``path`` with a folder for each date of log_time; returns each day's rows, in order of days."""
    spark = rows.sparkSession
    (rows.where(F.col("log_time").isNotNull()).withColumn(DAY, F.to_date("log_time")).hint("rebalance", DAY)
     .write.partitionBy(DAY).parquet(path))
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{DAY}=*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    days = sorted(dt.date.fromisoformat(status.getPath().getName().split("=")[1]) for status in found)
    return {day: spark.read.schema(rows.schema).parquet(f"{path}/{DAY}={day}") for day in days}
