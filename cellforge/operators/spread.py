"""Shuffles whose parts keep their size however large a table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 1_000_000


def spread(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into one part for each million rows of ``table``, which they come from.

    Groupings that include the keys then need no further shuffle, and the memory of
    their tasks does not grow with the table. Counting a stored table reads no columns.
    """
    parts = 1 + table.count() // ROWS_PER_PART
    return rows.repartition(max(parts, table.sparkSession.sparkContext.defaultParallelism), *keys)
