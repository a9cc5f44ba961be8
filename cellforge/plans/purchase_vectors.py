"""Purchases as sparse vectors with a slot for every part of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.session import ensure_checkpoint_dir, run_id, work_path
from cellforge.sources.tables import read_table


def numbered(keys: DataFrame, name: str) -> DataFrame:
    """One column of distinct keys with ``slot``: their place in ascending order, from 0.

    The keys are sorted over all tasks and stored; each one's place in its partition
    is then moved up by the sizes of the partitions before.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    rows = keys.select(name).orderBy(name).select(name, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).checkpoint()
    parts = rows.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("keys"))
    before = F.sum("keys").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per partition
    offsets = parts.select("part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"))
    return rows.join(offsets, "part").select(name, (F.col("place") + F.col("offset")).cast("int").alias("slot"))


def purchase_shares(quantities: DataFrame, slots: DataFrame) -> DataFrame:
    """Each customer's shares of bought quantity by part: indices, shares and unlisted (parts without a slot).

    ``quantities`` has c_custkey, p_partkey and v, summed. Parts without a slot count in
    the total. A customer whose total is 0 keeps the sums themselves. Only slots
    other than 0 are held, whatever the size of the catalogue.
    """
    total = F.sum("v").over(Window.partitionBy("c_custkey"))
    share = F.when(total == 0, F.col("v")).otherwise(F.col("v") / total)
    rows = quantities.join(slots, "p_partkey", "left").select("c_custkey", "slot", share.alias("share"))
    held = F.when(F.col("slot").isNotNull() & (F.col("share") != 0), F.struct("slot", "share"))
    entries = rows.groupBy("c_custkey").agg(F.array_sort(F.collect_list(held)).alias("entries"), F.count_if(F.col("slot").isNull()).alias("unlisted"))
    return entries.select("c_custkey", F.col("entries.slot").alias("indices"), F.col("entries.share").alias("shares"), "unlisted")


def purchase_vector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's purchases as a vector over all parts, written as JSON lines of their non-zero slots."""
    customers, orders, lines, parts = (read_table(spark, data_dir, name) for name in ("customer", "orders", "lineitem", "part"))
    quantity = F.col("l_quantity").cast("double")
    usable = F.when(F.abs(quantity) < float("inf"), quantity).otherwise(0.0)
    bought = lines.where(F.col("l_partkey").isNotNull()).groupBy("l_orderkey", "l_partkey").agg(F.sum(usable).alias("v"))
    quantities = (bought.join(orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("c_custkey")), "l_orderkey")
                  .groupBy("c_custkey", F.col("l_partkey").alias("p_partkey")).agg(F.sum("v").alias("v")))
    slots = numbered(parts, "p_partkey")
    shares = purchase_shares(quantities, slots)
    vectors = customers.select("c_custkey").join(shares, "c_custkey", "left").select(
        "c_custkey", F.lit(slots.count()).cast("long").alias("width"), F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("shares", F.array().cast("array<double>")).alias("shares"), F.coalesce("unlisted", F.lit(0)).alias("unlisted"))
    path = work_path(spark, "exports", f"purchases_by_part_{run_id()}")
    vectors.write.mode("overwrite").json(path)
    return spark.read.schema(vectors.schema).json(path)


# Reference SQL (DuckDB dialect).
PURCHASE_VECTORS_SQL = """
WITH s AS (SELECT p_partkey, row_number() OVER (ORDER BY p_partkey) - 1 AS slot FROM part),
q AS (SELECT o_custkey AS c, l_partkey AS p, sum(CASE WHEN isfinite(l_quantity::DOUBLE) THEN l_quantity::DOUBLE ELSE 0 END) AS v
      FROM lineitem JOIN orders ON o_orderkey = l_orderkey WHERE l_partkey IS NOT NULL GROUP BY ALL),
t AS (SELECT c, slot, CASE WHEN sum(v) OVER (PARTITION BY c) = 0 THEN v ELSE v / sum(v) OVER (PARTITION BY c) END AS share
      FROM q LEFT JOIN s ON s.p_partkey = q.p),
g AS (SELECT c, list_sort(list({'slot': slot, 'share': share}) FILTER (WHERE slot IS NOT NULL AND share <> 0)) AS e,
             count(*) FILTER (WHERE slot IS NULL) AS unlisted FROM t GROUP BY c)
SELECT c_custkey, (SELECT count(*) FROM part) AS width, coalesce(list_transform(e, lambda x: x.slot), []) AS indices,
       coalesce(list_transform(e, lambda x: x.share), []) AS shares, coalesce(unlisted, 0) AS unlisted
FROM customer LEFT JOIN g ON g.c = c_custkey
"""
