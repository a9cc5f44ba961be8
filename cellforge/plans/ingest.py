"""Ingest queries: validating the click log and parsing raw app collector lines.

Both split their input into usable rows and quarantined rows and write them to
tables of their own. Tables are read back with a declared schema, so one without
rows reads as an empty table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.functions.numbers import is_decimal_text
from cellforge.operators.calculator import feature_calculator
from cellforge.session import run_id, work_path
from cellforge.sources.applog import PARSED_COLUMNS, parse_lines
from cellforge.sources.tables import APP_LOG_RAW_SCHEMA, CLICK_LOG_SCHEMA, read_table
from cellforge.spec import Calculator, DateRange, FeatureSpec, Task

log = logging.getLogger("cellforge.ingest")


def click_log_reason():
    """First problem of a click log row, or null: null_userid, then bad_stay_sec."""
    return (F.when(F.col("userid").isNull() | (F.trim("userid") == ""), F.lit("null_userid"))
            .when(F.col("stay_sec").isNotNull() & ~is_decimal_text("stay_sec"), F.lit("bad_stay_sec")))


def validate_click_log(log_df: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write clean rows, and quarantined rows with their reason, as tables partitioned by data_dt.

    Returns the (clean, quarantine) folders. Rows are dealt out by day before the
    write, so the number of files follows the data, not the number of tasks.
    """
    classified = log_df.withColumn("reason", click_log_reason())
    clean, bad = f"{output_dir}/clean", f"{output_dir}/quarantine"
    for rows, path in ((classified.where(F.col("reason").isNull()).drop("reason"), clean),
                       (classified.where(F.col("reason").isNotNull()), bad)):
        rows.hint("rebalance", "data_dt").write.mode("overwrite").partitionBy("data_dt").parquet(path)
    return clean, bad


def reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def click_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the click log read with its declared schema; return the quarantined rows."""
    log_df = read_table(spark, data_dir, "user_click_order", schema=CLICK_LOG_SCHEMA)
    _, bad_dir = validate_click_log(log_df, work_path(spark, "ingest", f"click_log_{run_id()}"))
    bad = spark.read.schema(T.StructType([*CLICK_LOG_SCHEMA, T.StructField("reason", T.StringType())])).parquet(bad_dir)
    for r in reason_counts(bad).collect():
        log.info("quarantined %d rows: %s", r["rows"], r["reason"])
    cols = [f.name for f in CLICK_LOG_SCHEMA.fields]
    return bad.select(*[F.col(c).cast(CLICK_LOG_SCHEMA[c].dataType) for c in cols], "reason")


def split_app_lines(raw: DataFrame) -> DataFrame:
    """Parsed lines, one per log_id, with ``status`` good or bad.

    Raw text is kept only for bad lines, so the de-duplication exchange
    carries compact parsed rows for the good ones.
    """
    lines = parse_lines(raw)
    lines = lines.withColumn("line", F.when(F.col("bad_reason").isNotNull(), F.col("line")))
    return (lines.dropDuplicates(["log_id"])
            .withColumn("status", F.when(F.col("bad_reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))))


def ingest_app_log(raw: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write parsed actions and quarantined lines (with reason) as tables; returns both folders."""
    lines = split_app_lines(raw).persist()
    good, bad = f"{output_dir}/good", f"{output_dir}/quarantine"
    try:
        lines.where(F.col("status") == "good").select(*PARSED_COLUMNS).write.mode("overwrite").parquet(good)
        (lines.where(F.col("status") == "bad").select("log_id", "recv_time", "line", F.col("bad_reason").alias("reason"))
         .write.mode("overwrite").parquet(bad))
    finally:
        lines.unpersist()
    return good, bad


def app_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw app log into typed actions (one per log_id); bad lines to quarantine."""
    raw = read_table(spark, data_dir, "app_log_raw", schema=APP_LOG_RAW_SCHEMA)
    good, _ = ingest_app_log(raw, work_path(spark, "ingest", f"app_log_{run_id()}"))
    return spark.read.schema(split_app_lines(raw).select(*PARSED_COLUMNS).schema).parquet(good)


def app_log_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click sum and category distribution per user from parsed app log clicks since 2026-08-01."""
    raw = read_table(spark, data_dir, "app_log_raw", schema=APP_LOG_RAW_SCHEMA)
    actions = split_app_lines(raw).where((F.col("status") == "good") & (F.col("act") == "click"))
    spec = FeatureSpec(keys=("userid",), range=DateRange("event_time", "2026-07-31"),
                       calculators=(Calculator("category", (Task("click_sum", "n", "sum"),
                                                            Task("click_rate", "n", "rate"))),)).validate()
    return feature_calculator(actions, spec).select("userid", "click_sum", "click_rate")


# Reference SQL (DuckDB dialect, tables as views under their names).

CLICK_LOG_QUARANTINE_SQL = """
SELECT *, CASE WHEN userid IS NULL OR trim(userid) = '' THEN 'null_userid' ELSE 'bad_stay_sec' END AS reason
FROM user_click_order
WHERE userid IS NULL OR trim(userid) = ''
   OR (stay_sec IS NOT NULL AND NOT regexp_full_match(trim(stay_sec), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
"""

GOOD_APP_LINES_SQL = """
WITH l AS (SELECT log_id, recv_time, trim(line) AS t FROM app_log_raw),
o AS (SELECT * FROM l WHERE try(json_valid(t)) AND json_type(t) = 'OBJECT'),
p AS (SELECT log_id, recv_time, json_extract_string(t, '$.uid') AS uid, json_extract_string(t, '$.cat') AS cat,
             json_extract_string(t, '$.act') AS act, json_extract_string(t, '$.n') AS n,
             json_extract_string(t, '$.amt') AS amt, json_extract_string(t, '$.stay') AS stay,
             json_extract_string(t, '$.os') AS os, json_extract_string(t, '$.ts') AS ts FROM o),
g AS (SELECT DISTINCT log_id, recv_time, uid AS userid, TRY_CAST(TRY_CAST(cat AS DOUBLE) AS INT) AS category,
             lower(trim(act)) AS act, TRY_CAST(TRY_CAST(n AS DOUBLE) AS INT) AS n, TRY_CAST(amt AS DOUBLE) AS amt,
             CASE WHEN regexp_full_match(trim(stay), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN trim(stay)::DOUBLE END AS stay_sec,
             os, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS event_time
      FROM p WHERE uid IS NOT NULL AND ts IS NOT NULL
        AND regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}'))
"""

APP_LOG_ACTIONS_SQL = GOOD_APP_LINES_SQL + "SELECT * FROM g WHERE event_time IS NOT NULL"

APP_LOG_CLICK_FEATURES_SQL = GOOD_APP_LINES_SQL + """,
c AS (SELECT userid, category, coalesce(sum(n), 0) AS v FROM g
      WHERE act = 'click' AND event_time >= TIMESTAMP '2026-08-01' GROUP BY userid, category),
u AS (SELECT userid, coalesce(sum(v) FILTER (WHERE category IS NOT NULL), 0) AS t,
             list({'k': category, 'v': v}) FILTER (WHERE category IS NOT NULL) AS p FROM c GROUP BY userid)
SELECT userid, t::DOUBLE AS click_sum,
       map_from_entries(coalesce(list_transform(p, lambda x: {'key': x.k,
         'value': CASE WHEN t = 0 THEN x.v::DOUBLE ELSE x.v::DOUBLE / t::DOUBLE END}), [])) AS click_rate
FROM u
"""
