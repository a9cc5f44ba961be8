"""Reading the shop tables from a folder of Parquet files or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the click log; enforced when it is read for validation.
CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("cate_lv1", T.IntegerType()),
    T.StructField("click", T.IntegerType()),
    T.StructField("order_num", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("stay_sec", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("data_dt", T.StringType()),
    T.StructField("log_time", T.TimestampNTZType()),
])

APP_LOG_RAW_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("recv_time", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_catalog_table(spark: SparkSession, table: str, db: str | None = None) -> DataFrame:
    """A catalog table by name."""
    return spark.table(f"{db}.{table}" if db else table)


def register_file_view(spark: SparkSession, fmt: str, path: str, name: str) -> DataFrame:
    """Register files of any Spark format as a temporary view."""
    df = spark.read.format(fmt).load(path)
    df.createOrReplaceTempView(name)
    return df
