"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def start(df: DataFrame, handler, checkpoint_dir: str, name: str, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` with a foreachBatch handler.

    ``available_now`` processes what is in the source (in several batches
    when a per-trigger limit is set) and stops; otherwise the query runs on a
    processing-time trigger until stopped.
    """
    w = (df.writeStream.queryName(name).outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint_dir))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish; with a limit, stop it and fail if it takes longer."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish within {timeout_s} s")
    return query
