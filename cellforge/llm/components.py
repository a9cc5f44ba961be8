"""Connected components by alternating large-star and small-star steps.

Each step replaces links by links to a smaller neighbour without changing what is
connected, until every node links to the smallest node of its component. A node's
neighbours are never gathered: its smallest one is an aggregate, joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.durable import durable, release_storage


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).union(others).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable), for nodes with a link to another one.

    ``links`` has two columns of ids; direction, repeats, loops and nulls do not matter.
    """
    a, b = (F.col(name) for name in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    seen = None
    while True:
        links = durable(_small_star(_large_star(links)))
        state = links.agg(F.count("high"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        seen = state
        release_storage(links.sparkSession)
