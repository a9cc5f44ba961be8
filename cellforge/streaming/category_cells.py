"""Running per-user, per-category click and order totals from the click log stream.

Each micro-batch sums its own rows per (userid, category) and adds the sums to a
table of totals, which is compacted as it grows. The table is the only state: a
batch costs what its rows cost, however many keys were seen before, and a batch
that is run again after a stop finds its sums in the table and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellforge.sources.current import TotalsTable
from cellforge.sources.tables import CLICK_LOG_SCHEMA
from cellforge.streaming.common import read_stream, start

KEYS = ["userid", "category"]


def cell_totals(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*KEYS)
            .agg(F.sum("click").alias("clicks"), F.sum("order_num").alias("orders"),
                 F.count(F.lit(1)).alias("actions"), F.max("log_time").alias("last_log_time")))


def category_cells_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the running-totals stream over the click log files in ``source_dir``."""
    rows = (read_stream(spark, source_dir, CLICK_LOG_SCHEMA, max_files_per_trigger)
            .where(F.col("userid").isNotNull() & F.col("category").isNotNull())
            .select(*KEYS, "click", "order_num", "log_time"))
    table = current_cells(spark, out_dir)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        table.write(cell_totals(batch), batch_id)

    return start(rows, write_updates, checkpoint_dir, "category_cells", available_now=available_now,
                 processing_time=processing_time)


def current_cells(spark: SparkSession, out_dir: str) -> TotalsTable:
    return TotalsTable(spark, out_dir, KEYS, {"clicks": F.sum, "orders": F.sum, "actions": F.sum, "last_log_time": F.max})


def read_category_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals, one row per key."""
    return current_cells(spark, out_dir).read()
