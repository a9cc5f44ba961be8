"""Features as a model sees them: on past days, per period, and as training text.

All queries read ``user_click_order``; rows without a userid are left out unless
stated otherwise, and repeated rows count each time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.dates import after_day_filter, day_of
from cellforge.functions.numbers import decimal_text_to_double, fixed_text
from cellforge.operators.calculator import all_features, calculator_view, compute_features, feature_calculator
from cellforge.operators.dimensions import equal_width_edges
from cellforge.operators.spread import spread
from cellforge.plans.etl import session_database, write_table
from cellforge.plans.features import CUTOFF, calculator_sql, click_log, click_spec, shop_spec
from cellforge.plans.generate import read_feature_dataset, run_feature_job
from cellforge.session import run_id, work_path
from cellforge.sources.tables import read_table
from cellforge.spec import Calculator, DateRange, FeatureSpec, Task

SNAPSHOT_DAYS = ("2026-06-20", "2026-07-04", "2026-07-18", "2026-08-01", "2026-08-15")
#: First and last day of the period a model was trained on, and of the latest one.
PERIODS = {"before": ("2026-07-03", "2026-07-31"), "after": ("2026-08-01", "2026-08-29")}

SHARES = (Calculator("category", (Task("category_click_rate", "click", "rate"),)),
          Calculator("cate_lv1", (Task("category_order_rate", "order_num", "rate"),)))


def cells_known_on(log: DataFrame, days: Sequence[str]) -> DataFrame:
    """Click sums per (userid, cutoff, category) of the rows that had happened and arrived by each day's end.

    Rows are summed by the first cutoff that knows them before they are repeated
    for the later ones. They are shuffled once, by user, for all groupings that follow.
    """
    cutoffs = F.array(*(F.lit(dt.date.fromisoformat(day)) for day in sorted(days)))
    known = F.greatest(day_of("data_dt"), day_of("log_time"))
    first = F.array_min(F.filter(cutoffs, lambda day: day >= known))
    rows = (log.where(F.col("userid").isNotNull() & (F.col("data_dt") <= max(days)))
            .select("userid", "category", "click", first.alias("first")).where(F.col("first").isNotNull()))
    sums = (spread(log, rows, "userid")
            .groupBy("userid", "category", "first").agg(F.sum("click").alias("click")))
    later = F.filter(cutoffs, lambda day: day >= F.col("first"))
    return sums.select("userid", F.explode(later).alias("cutoff"), "category", "click")


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category click features as they were known on several past days, one row per user and day.

    A model is backtested on them: rows that arrive after a day never change its features.
    """
    tasks = tuple(task for calc in shop_spec().calculators if calc.label == "category" for task in calc.tasks)
    spec = FeatureSpec(keys=("userid", "cutoff"), calculators=(Calculator("category", tasks),))
    return feature_calculator(cells_known_on(click_log(spark, data_dir), SNAPSHOT_DAYS), spec)


def bin_edges_after_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven edges of ten equal-width bins of amount, over the days after the cutoff only.

    Rows without a userid count too; without any amount there are no edges.
    """
    log = click_log(spark, data_dir)
    return equal_width_edges(log.where(after_day_filter(log, "data_dt", CUTOFF)), "amount").where(F.col("edge").isNotNull())


def binned_stay_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click sum, mean, rate and deciles over ten equal-width bins of dwell time.

    Dwell time is stored as text; text that is no plain decimal number forms no cell.
    """
    log = click_log(spark, data_dir).withColumn("dwell", decimal_text_to_double("stay_sec"))
    spec = click_spec("dwell", [("sum", "click", "sum"), ("mean", "click", "mean"), ("rate", "click", "rate"),
                                ("per", "click", "percentile")], binned=True)
    return feature_calculator(log, spec).select("userid", "sum", "mean", "rate", "per")


def compare_dataset(computed: DataFrame, reloaded: DataFrame, key: str, total: str, shares: str) -> DataFrame:
    """One row: rows on each side, keys that differ in any feature, the reloaded total and number of shares."""
    def side(df: DataFrame, name: str) -> DataFrame:
        features = [F.array_sort(F.map_entries(field.name)).alias(field.name) if field.dataType.typeName() == "map"
                    else F.col(field.name) for field in df.schema if field.name != key]
        return df.select(key, F.struct(*features).alias(name))

    a, b = F.col("a"), F.col("b")
    return side(computed, "a").join(side(reloaded, "b"), key, "full").agg(
        F.count(a).alias("computed"), F.count(b).alias("reloaded"), F.count_if(~a.eqNullSafe(b)).alias("differing"),
        F.sum(b[total]).alias("total"), F.sum(F.when(b[shares].isNotNull(), F.size(b[shares]))).cast("long").alias("cells"))


def feature_dataset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Generate job's datasets, read them back with their types, and compare with the computed features."""
    spec, log = shop_spec(), click_log(spark, data_dir)
    paths = run_feature_job(spark, spec, work_path(spark, f"feature_reload_{run_id()}"), source=log)
    features = compute_features(log, spec)
    result = None
    for calc in spec.calculators:
        computed = calculator_view(features, spec, calc.label)
        total, shares = (next(task.name for task in calc.tasks if task.stat == stat) for stat in ("sum", "rate"))
        reloaded = read_feature_dataset(spark, paths[calc.label], computed.schema)
        row = compare_dataset(computed, reloaded, "userid", total, shares).select(F.lit(calc.label).alias("calculator"), "*")
        result = row if result is None else result.union(row)
    return result


def listed_shares(features: DataFrame, *keys: str) -> DataFrame:
    """The share maps as rows: keys, block (the feature dictionary's name for the map), value and share."""
    def entries(name: str) -> Column:
        return F.transform(F.map_entries(name), lambda entry: F.struct(
            F.lit(name).alias("block"), entry["key"].alias("value"), entry["value"].alias("share")))

    return features.select(*keys, F.inline(F.concat(*(entries(task.name) for calc in SHARES for task in calc.tasks))))


def dictionary_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature dictionary with the category or top-level category that ends each feature's name."""
    value: Column = F.regexp_extract("feature_name", "([0-9]+)$", 1).try_cast("int")
    return read_table(spark, data_dir, "feature_dict").select("feature_idx", "feature_name", "block", value.alias("value"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input's mean and number of users in the training period and in the latest one.

    Means run over all users of a period; those without the feature count as 0.
    """
    day = day_of("data_dt")
    period = F.coalesce(*(F.when(day.between(*map(dt.date.fromisoformat, days)), name) for name, days in PERIODS.items()))
    log = click_log(spark, data_dir).withColumn("period", period)
    features = all_features(log, FeatureSpec(keys=("userid", "period"), calculators=SHARES))
    sums = listed_shares(features, "period").groupBy("block", "value").agg(
        *(F.sum(F.when(F.col("period") == name, F.col("share"))).alias(f"sum_{name}") for name in PERIODS),
        *(F.count_if((F.col("period") == name) & (F.col("share") != 0)).alias(f"users_{name}") for name in PERIODS))
    means = []
    for name in PERIODS:
        users = features.select(F.count_if(F.col("period") == name)).scalar()
        means.append((F.coalesce(f"sum_{name}", F.lit(0.0)) / F.nullif(users, F.lit(0))).alias(f"mean_{name}"))
    return dictionary_slots(spark, data_dir).join(sums, ["block", "value"], "left").select(
        "feature_idx", "feature_name", *means, *(F.coalesce(f"users_{name}", F.lit(0)).alias(f"users_{name}") for name in PERIODS))


def training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Model job's text training table: each labelled user's shares at the feature dictionary's indices.

    It replaces the catalog table ``purchase_training`` (userid, label, features,
    unlisted), which a Model spec can name with ``format = "table"`` and ``idColumn =
    "userid"``. Values without a dictionary entry are counted per user in ``unlisted``
    and listed, with their number of users, in ``purchase_training_unlisted``.
    """
    spec = FeatureSpec(keys=("userid",), calculators=SHARES, range=DateRange("data_dt", CUTOFF))
    shares = listed_shares(all_features(click_log(spark, data_dir), spec), "userid").join(
        dictionary_slots(spark, data_dir), ["block", "value"], "left")
    pair = F.when(F.col("feature_idx").isNotNull(), F.struct("feature_idx", "share"))
    text = F.transform(F.array_sort(F.collect_list(pair)), lambda p: F.concat(
        p["feature_idx"].cast("string"), F.lit(":"), fixed_text(p["share"], 4)))
    users = shares.groupBy("userid").agg(F.array_join(text, ",").alias("features"), F.count_if(F.col("feature_idx").isNull()).alias("unlisted"))
    table = read_table(spark, data_dir, "user_labels").select("userid", "label").join(users, "userid", "left").select(
        "userid", "label", F.coalesce("features", F.lit("")).alias("features"), F.coalesce("unlisted", F.lit(0)).alias("unlisted"))
    database = session_database(spark)
    unlisted = shares.where(F.col("feature_idx").isNull()).groupBy("block", "value").agg(F.count(F.lit(1)).alias("users"))
    write_table(spark, unlisted, f"{database}.purchase_training_unlisted", replace=True)
    return spark.table(write_table(spark, table, f"{database}.purchase_training", replace=True))


# Reference SQL (DuckDB dialect) stating what the queries return.

_CATEGORY_FEATURES = [("category_click_count", "sum"), ("category_click_mean", "mean"), ("category_click_per", "percentile"),
                      ("category_click_rate", "rate")]

FEATURE_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT userid, DATE '{day}' AS cutoff, * EXCLUDE (userid) FROM (" + calculator_sql(
        "category", "click", _CATEGORY_FEATURES,
        in_range=f"data_dt::DATE <= DATE '{day}' AND log_time < DATE '{day}' + INTERVAL 1 DAY") + ")" for day in SNAPSHOT_DAYS)

BIN_EDGES_AFTER_CUTOFF_SQL = """
WITH b AS (SELECT min(amount) AS lo, max(amount) AS hi FROM user_click_order WHERE data_dt::DATE > DATE '2026-07-31')
SELECT i::INT AS idx, round((lo + i * (hi - lo) / 10)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS edge
FROM b, range(0, 11) t(i) WHERE lo IS NOT NULL
"""

_DWELL = "CASE WHEN regexp_full_match(trim(stay_sec), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN trim(stay_sec)::DOUBLE END"
BINNED_STAY_SQL = calculator_sql(f"""CASE WHEN {_DWELL} IS NOT NULL THEN (
  SELECT len(list_filter(e.edges, lambda x: x < {_DWELL})) FROM (
    SELECT list(round((lo + i * (hi - lo) / 10)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE ORDER BY i) AS edges
    FROM (SELECT min({_DWELL}) AS lo, max({_DWELL}) AS hi FROM user_click_order), range(1, 10) t(i)) e) END""",
    "click", [("sum", "sum"), ("mean", "mean"), ("rate", "rate"), ("per", "percentile")])

FEATURE_DATASET_RELOAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS calculator, count(*), count(*), 0, sum(total), sum(cardinality(rate)) FROM ("
    + calculator_sql(dimension, measure, [("total", "sum"), ("rate", "rate")]) + ")"
    for name, dimension, measure in (("category", "category", "click"), ("lv1", "cate_lv1", "order_num")))

FEATURE_DRIFT_SQL = """
WITH r AS (
  SELECT *, CASE WHEN data_dt::DATE BETWEEN DATE '2026-07-03' AND DATE '2026-07-31' THEN 'before'
                 WHEN data_dt::DATE BETWEEN DATE '2026-08-01' AND DATE '2026-08-29' THEN 'after' END AS period
  FROM user_click_order WHERE userid IS NOT NULL),
n AS (SELECT count(DISTINCT userid) FILTER (WHERE period = 'before') AS n_before,
             count(DISTINCT userid) FILTER (WHERE period = 'after') AS n_after FROM r),
c AS (
  SELECT period, userid, 'category_click_rate' AS block, category AS value, coalesce(sum(click), 0) AS v
  FROM r WHERE period IS NOT NULL AND category IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT period, userid, 'category_order_rate', cate_lv1, coalesce(sum(order_num), 0)
  FROM r WHERE period IS NOT NULL AND cate_lv1 IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(v) OVER (PARTITION BY period, userid, block) AS total FROM c),
s AS (SELECT *, CASE WHEN total = 0 THEN v::DOUBLE ELSE v::DOUBLE / total::DOUBLE END AS share FROM t)
SELECT d.feature_idx, d.feature_name,
       coalesce(sum(share) FILTER (WHERE period = 'before'), 0) / nullif(any_value(n_before), 0),
       coalesce(sum(share) FILTER (WHERE period = 'after'), 0) / nullif(any_value(n_after), 0),
       count(*) FILTER (WHERE period = 'before' AND share <> 0), count(*) FILTER (WHERE period = 'after' AND share <> 0)
FROM feature_dict d CROSS JOIN n
LEFT JOIN s ON s.block = d.block AND s.value = regexp_extract(d.feature_name, '[0-9]+$')::INT
GROUP BY d.feature_idx, d.feature_name
"""
