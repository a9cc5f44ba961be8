"""Raw app collector lines streamed into parsed actions and a quarantine.

Lines are parsed as in ``cellforge.sources.applog``; a streaming
de-duplication on ``log_id`` keeps every id seen in the state store, so a
line re-sent in a later batch (however late) is not written twice. Each
micro-batch writes its good and bad lines, partitioned by status, to its own
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellforge.plans.ingest import split_app_lines
from cellforge.sources.applog import PARSED_COLUMNS
from cellforge.sources.tables import APP_LOG_RAW_SCHEMA
from cellforge.streaming.common import batch_path, read_stream, start


def app_log_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream over the raw line files in ``source_dir``."""
    lines = split_app_lines(read_stream(spark, source_dir, APP_LOG_RAW_SCHEMA, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("status").parquet(batch_path(out_dir, batch_id))

    return start(lines, write_batch, checkpoint_dir, "app_log_ingest", available_now=available_now,
                 processing_time=processing_time)


def read_app_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col("status") == "good").select(*PARSED_COLUMNS)


def read_app_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col("status") == "bad").select(
        "log_id", "recv_time", "line", F.col("bad_reason").alias("reason"))
