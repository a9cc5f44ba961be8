"""Reliable checkpoints: results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellforge.session import ensure_checkpoint_dir


def durable(df: DataFrame) -> DataFrame:
    """Compute once and keep the rows in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs a reread and rows
    keep their partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_storage(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any more.

    It does so when the driver's JVM collects garbage, which may not happen for long;
    loops that replace their result in every round ask for it.
    """
    spark.sparkContext._jvm.System.gc()
