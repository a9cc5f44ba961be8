"""Feature queries over the shop's click log.

All of them read ``user_click_order`` and, unless stated otherwise, keep rows
with a non-null ``userid`` whose ``data_dt`` falls on a day after the cutoff
(2026-07-31, exclusive, no upper bound). A cell is one observed (user,
dimension value); its sum adds the measure over the cell's rows, nulls adding
0, repeated rows counting each time. Statistics read cell sums, never raw
rows (see ``cellforge.operators.stats``).
"""

from __future__ import annotations

from fractions import Fraction
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.numbers import double_text, fixed_text, is_decimal_text
from cellforge.operators.calculator import all_features, calculator_view, compute_features, \
    feature_calculator
from cellforge.operators.cells import WEIGHT, cell_sums, prepare_rows
from cellforge.operators.dimensions import bin_of, equal_width_edges, fit_edges
from cellforge.sources.tables import read_table
from cellforge.spec import Calculator, DateRange, FeatureSpec, Task

CLICK_LOG = "user_click_order"
CUTOFF = "2026-07-31"
AS_OF = "2026-08-29"
DECAY = 0.9
COMPATIBILITY_PERCENTILES = tuple(Fraction(k, 1000) for k in range(1, 11))


def shop_spec() -> FeatureSpec:
    """The shop's feature spec (category click and top-level order calculators)."""
    text = resources.files("cellforge.plans").joinpath("shop_features.toml").read_text()
    return FeatureSpec.from_toml(text)


def click_spec(dimension: str, tasks: list[tuple[str, str, str]], *, keys=("userid",),
               factor: float = 1.0, binned: bool = False, probabilities=None) -> FeatureSpec:
    """A one-calculator spec over the click log after the cutoff."""
    ts = tuple(Task(name=n, column=c, stat=s, **({"probabilities": probabilities}
                                                  if probabilities and s == "percentile" else {}))
               for n, c, s in tasks)
    return FeatureSpec(keys=tuple(keys), range=DateRange("data_dt", CUTOFF, factor, AS_OF),
                       calculators=(Calculator(dimension, ts, binned=binned),),
                       table=CLICK_LOG).validate()


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLICK_LOG)


def click_log_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spec's columns of the rows in range, with the measure cast to double."""
    spec = click_spec("category", [("total", "click", "sum")])
    rows = prepare_rows(click_log(spark, data_dir), spec)
    return rows.select("userid", "data_dt", "category", F.col("click").cast("double").alias("click"))


def category_cell_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and order sums per observed (user, category) cell."""
    spec = click_spec("category", [("click_sum", "click", "sum"), ("order_sum", "order_num", "sum")])
    rows = prepare_rows(click_log(spark, data_dir), spec).where(F.col("category").isNotNull())
    cells = cell_sums(rows, ["userid"], "category", {"click_sum": "click", "order_sum": "order_num"})
    return cells.select("userid", "category", F.col("click_sum").cast("double").alias("click_sum"),
                        F.col("order_sum").cast("double").alias("order_sum"))


def user_click_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum statistic: each user's total click over category cells."""
    spec = click_spec("category", [("total", "click", "sum")])
    return feature_calculator(click_log(spark, data_dir), spec)


def user_category_click_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean statistic with its cell count: total click / number of categories touched."""
    spec = click_spec("category", [("cells", "click", "cells"), ("mean", "click", "mean")])
    return feature_calculator(click_log(spark, data_dir), spec)


def user_category_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate statistic: each user's distribution of click over categories."""
    spec = click_spec("category", [("rate", "click", "rate")])
    return feature_calculator(click_log(spark, data_dir), spec)


def user_category_click_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile statistic: ten deciles of the user's category click sums."""
    spec = click_spec("category", [("per", "click", "percentile")])
    return feature_calculator(click_log(spark, data_dir), spec)


def user_category_click_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenation statistic: each user's raw click sum per category, as a map."""
    spec = click_spec("category", [("concat", "click", "concat")])
    return feature_calculator(click_log(spark, data_dir), spec)


def compatibility_rank_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compatibility percentiles: probabilities k/1000, as earlier feature files used."""
    spec = click_spec("category", [("per_ref", "click", "percentile")],
                      probabilities=COMPATIBILITY_PERCENTILES)
    return feature_calculator(click_log(spark, data_dir), spec)


def device_click_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calculator on a text dimension: click sum, mean, rate and deciles over devices."""
    spec = click_spec("device", [("click_sum", "click", "sum"), ("click_mean", "click", "mean"),
                                 ("click_per", "click", "percentile"), ("click_rate", "click", "rate")])
    f = feature_calculator(click_log(spark, data_dir), spec)
    return f.select("userid", "click_sum", "click_mean", "click_per", "click_rate")


def render_feature_text(features: DataFrame, key: str = "userid") -> DataFrame:
    """Text feature rows: sum as plain double text, mean with four decimals,
    rate as ``dim:share`` pairs with four decimals in ascending dimension
    order, per as ten plain double texts; comma-joined."""
    rate_text = F.array_join(F.transform(
        F.map_entries(F.col("rate")),
        lambda e: F.concat(e.getField("key").cast("string"), F.lit(":"), fixed_text(e.getField("value"), 4))),
        ",")
    per_text = F.array_join(F.transform(F.col("per"), lambda x: double_text(x)), ",")
    return features.select(key, double_text("sum").alias("sum"), fixed_text("mean", 4).alias("mean"),
                           rate_text.alias("rate"), per_text.alias("per"))


def category_feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category calculator's features rendered as text feature rows."""
    spec = click_spec("category", [("sum", "click", "sum"), ("mean", "click", "mean"),
                                   ("rate", "click", "rate"), ("per", "click", "percentile")])
    return render_feature_text(feature_calculator(click_log(spark, data_dir), spec))


def decay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in range with their daily decay weight 0.9 ** (days to 2026-08-29)."""
    spec = click_spec("category", [("v", "click", "sum")], factor=DECAY)
    rows = prepare_rows(click_log(spark, data_dir), spec)
    return rows.select("userid", "category", "data_dt", F.col("click").cast("double").alias("click"),
                       F.col(WEIGHT).alias("weight"))


def decayed_category_cell_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decayed accumulation: sum of click * weight per (user, category)."""
    spec = click_spec("category", [("v", "click", "sum")], factor=DECAY)
    rows = prepare_rows(click_log(spark, data_dir), spec).where(F.col("category").isNotNull())
    cells = cell_sums(rows, ["userid"], "category", {"v": "click"})
    return cells.select("userid", "category", F.col("v").cast("double").alias("v"))


def decayed_feature_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category calculator over decayed click sums: sum, rate and deciles."""
    spec = click_spec("category", [("sum", "click", "sum"), ("rate", "click", "rate"),
                                   ("per", "click", "percentile")], factor=DECAY)
    return feature_calculator(click_log(spark, data_dir), spec).select("userid", "sum", "rate", "per")


def amount_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven edges of ten equal-width bins of amount, over the whole table."""
    return equal_width_edges(click_log(spark, data_dir), "amount", 10)


def amount_bin_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order sum and row count per (user, amount bin)."""
    log = click_log(spark, data_dir)
    edges = fit_edges(log, "amount", 10)
    spec = click_spec("amount", [("order_sum", "order_num", "sum")], binned=True)
    rows = prepare_rows(log, spec).where(F.col("amount").isNotNull())
    cells = rows.groupBy("userid", bin_of("amount", edges).alias("bin")).agg(
        F.coalesce(F.sum("order_num"), F.lit(0)).cast("double").alias("order_sum"),
        F.count(F.lit(1)).alias("actions"))
    return cells.select("userid", F.col("bin").cast("int").alias("bin"), "order_sum", "actions")


def amount_bin_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculator on binned amount: order_num sum, mean, rate and deciles over bins."""
    spec = click_spec("amount", [("sum", "order_num", "sum"), ("mean", "order_num", "mean"),
                                 ("rate", "order_num", "rate"), ("per", "order_num", "percentile")],
                      binned=True)
    return feature_calculator(click_log(spark, data_dir), spec).select("userid", "sum", "mean", "rate", "per")


def lv1_order_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, mean and distribution over top-level categories."""
    spec = click_spec("cate_lv1", [("category_order_count", "order_num", "sum"),
                                   ("category_order_mean", "order_num", "mean"),
                                   ("category_order_rate", "order_num", "rate")])
    return feature_calculator(click_log(spark, data_dir), spec)


def composite_key_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features keyed by (userid, device): click sum and category rate."""
    spec = click_spec("category", [("sum", "click", "sum"), ("rate", "click", "rate")],
                      keys=("userid", "device"))
    return feature_calculator(click_log(spark, data_dir), spec).select("userid", "device", "sum", "rate")


def stay_time_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell-time sum, mean and deciles over categories, from rows with numeric dwell text."""
    log = click_log(spark, data_dir)
    usable = log.where(F.col("stay_sec").isNull() | is_decimal_text("stay_sec"))
    spec = click_spec("category", [("sum", "stay_sec", "sum"), ("mean", "stay_sec", "mean"),
                                   ("per", "stay_sec", "percentile")])
    return feature_calculator(usable, spec).select("userid", "sum", "mean", "per")


def _empty_int_double_map():
    return F.create_map().cast("map<int,double>")


def _ten_zeros():
    return F.array(*[F.lit(0.0)] * 10)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both calculators of the shop spec, one row per active user, in one pass."""
    return all_features(click_log(spark, data_dir), shop_spec())


def wide_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles joined to their features, one wide row per profile user.

    Users without activity get 0, empty maps and ten zero deciles. Log users
    without a profile are left out.
    """
    profile = read_table(spark, data_dir, "user_profile").select(
        "userid", "sex", "age", "ip_area", "client_id")
    feats = user_features(spark, data_dir)
    return profile_features_join(profile, feats)


def profile_features_join(profile: DataFrame, feats: DataFrame) -> DataFrame:
    joined = profile.join(feats, "userid", "left")
    return joined.select(
        "userid", "sex", "age", "ip_area", "client_id",
        F.coalesce("category_click_count", F.lit(0.0)).alias("category_click_count"),
        F.coalesce("category_click_rate", _empty_int_double_map()).alias("category_click_rate"),
        F.coalesce("category_click_per", _ten_zeros()).alias("category_click_per"),
        F.coalesce("category_order_count", F.lit(0.0)).alias("category_order_count"),
        F.coalesce("category_order_rate", _empty_int_double_map()).alias("category_order_rate"))


def feature_generate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Generate job with the shop spec and return the category dataset.

    Both calculators (category click features and top-level order features)
    are written under ``<shared folder>/feature_job``; the category one is
    read back and returned.
    """
    from cellforge.plans.generate import read_feature_dataset, run_feature_job
    from cellforge.session import work_path

    spec = shop_spec()
    log = click_log(spark, data_dir)
    paths = run_feature_job(spark, spec, work_path(spark, "feature_job"), source=log)
    schema = calculator_view(compute_features(log, spec), spec, "category").schema
    return read_feature_dataset(spark, paths["category"], schema)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the feature queries return; the tests compare each query with it.

_IN_RANGE = """
WITH r AS (
  SELECT * FROM user_click_order
  WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31'),
c AS (
  SELECT userid, category, coalesce(sum(click), 0) AS v FROM r GROUP BY userid, category),
u AS (
  SELECT userid,
         count(*) FILTER (WHERE category IS NOT NULL) AS n,
         coalesce(sum(v) FILTER (WHERE category IS NOT NULL), 0) AS t,
         list_sort(list(v::DOUBLE) FILTER (WHERE category IS NOT NULL)) AS s,
         list({'k': category, 'v': v} ORDER BY category) FILTER (WHERE category IS NOT NULL) AS p
  FROM c GROUP BY userid)
"""

CLICK_LOG_IN_RANGE_SQL = """
SELECT userid, data_dt, category, click::DOUBLE AS click FROM user_click_order
WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31'
"""

CATEGORY_CELL_SUMS_SQL = """
SELECT userid, category, coalesce(sum(click), 0)::DOUBLE AS click_sum,
       coalesce(sum(order_num), 0)::DOUBLE AS order_sum
FROM user_click_order
WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31' AND category IS NOT NULL
GROUP BY userid, category
"""

USER_CLICK_TOTALS_SQL = _IN_RANGE + "SELECT userid, t::DOUBLE AS total FROM u"

USER_CLICK_MEANS_SQL = _IN_RANGE + """
SELECT userid, n AS cells, CASE WHEN n > 0 THEN t::DOUBLE / n END AS mean FROM u"""

USER_CLICK_RATES_SQL = _IN_RANGE + """
SELECT userid, map_from_entries(coalesce(list_transform(p, lambda x: {'key': x.k,
  'value': CASE WHEN t = 0 THEN x.v::DOUBLE ELSE x.v::DOUBLE / t::DOUBLE END}), [])) AS rate
FROM u"""

USER_CLICK_CONCATS_SQL = _IN_RANGE + """
SELECT userid, map_from_entries(coalesce(list_transform(p, lambda x: {'key': x.k, 'value': x.v::DOUBLE}), []))
  AS concat FROM u"""

USER_CLICK_DECILES_SQL = _IN_RANGE + """
SELECT userid, list_transform(range(1, 11), lambda k: CASE WHEN n = 0 THEN 0.0
  ELSE s[((n - 1) * k + 9) // 10 + 1] END) AS per FROM u"""

COMPATIBILITY_RANK_DECILES_SQL = _IN_RANGE + """
SELECT userid, list_transform(range(1, 11), lambda k: CASE WHEN n = 0 THEN 0.0
  ELSE s[((n - 1) * k + 999) // 1000 + 1] END) AS per_ref FROM u"""

DECAY_WEIGHTS_SQL = """
SELECT userid, category, data_dt, click::DOUBLE AS click,
       pow(0.9, date_diff('day', data_dt::DATE, DATE '2026-08-29')) AS weight
FROM user_click_order WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31'
"""

DECAYED_CELL_SUMS_SQL = """
SELECT userid, category,
       coalesce(sum(click * pow(0.9, date_diff('day', data_dt::DATE, DATE '2026-08-29'))), 0)::DOUBLE AS v
FROM user_click_order
WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31' AND category IS NOT NULL
GROUP BY userid, category
"""

AMOUNT_BIN_EDGES_SQL = """
WITH b AS (SELECT min(amount) AS lo, max(amount) AS hi FROM user_click_order)
SELECT i::INT AS idx, round((lo + i * (hi - lo) / 10)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS edge
FROM b, range(0, 11) t(i)
"""

AMOUNT_BIN_CELLS_SQL = """
WITH b AS (SELECT min(amount) AS lo, max(amount) AS hi FROM user_click_order),
e AS (SELECT list(round((lo + i * (hi - lo) / 10)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE ORDER BY i) AS edges
      FROM b, range(1, 10) t(i)),
r AS (SELECT userid, order_num, amount FROM user_click_order
      WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31' AND amount IS NOT NULL)
SELECT userid, len(list_filter(edges, lambda x: x < amount))::INT AS bin,
       coalesce(sum(order_num), 0)::DOUBLE AS order_sum, count(*) AS actions
FROM r, e GROUP BY ALL
"""

LV1_ORDER_FEATURES_SQL = """
WITH r AS (SELECT * FROM user_click_order
           WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31'),
c AS (SELECT userid, cate_lv1, coalesce(sum(order_num), 0) AS v FROM r GROUP BY userid, cate_lv1),
u AS (SELECT userid, count(*) FILTER (WHERE cate_lv1 IS NOT NULL) AS n,
             coalesce(sum(v) FILTER (WHERE cate_lv1 IS NOT NULL), 0) AS t,
             list({'k': cate_lv1, 'v': v} ORDER BY cate_lv1) FILTER (WHERE cate_lv1 IS NOT NULL) AS p
      FROM c GROUP BY userid)
SELECT userid, t::DOUBLE AS category_order_count,
       CASE WHEN n > 0 THEN t::DOUBLE / n END AS category_order_mean,
       map_from_entries(coalesce(list_transform(p, lambda x: {'key': x.k,
         'value': CASE WHEN t = 0 THEN x.v::DOUBLE ELSE x.v::DOUBLE / t::DOUBLE END}), []))
         AS category_order_rate
FROM u
"""



def calculator_sql(dim: str, measure: str, outputs: list[tuple[str, str]], *, keys: str = "userid",
                   where: str = "TRUE", key_filter: str | None = None, rank_den: int = 10,
                   in_range: str = "data_dt::DATE > DATE '2026-07-31'") -> str:
    """Reference SQL of a one-calculator query over the click log, by default after the cutoff.

    ``outputs`` lists (column, statistic) with statistic in sum, mean, rate,
    concat, percentile; ``measure`` is a SQL expression per row.
    """
    kf = key_filter or " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    stats_sql = {
        "sum": "t::DOUBLE",
        "mean": "CASE WHEN n > 0 THEN t::DOUBLE / n END",
        "rate": ("map_from_entries(coalesce(list_transform(p, lambda x: {'key': x.k, 'value': "
                 "CASE WHEN t = 0 THEN x.v::DOUBLE ELSE x.v::DOUBLE / t::DOUBLE END}), []))"),
        "concat": "map_from_entries(coalesce(list_transform(p, lambda x: {'key': x.k, 'value': x.v::DOUBLE}), []))",
        "percentile": (f"list_transform(range(1, 11), lambda k: CASE WHEN n = 0 THEN 0.0 "
                       f"ELSE s[((n - 1) * k * {rank_den // 10} + {rank_den - 1}) // {rank_den} + 1] END)"),
    }
    cols = ", ".join(f"{stats_sql[st]} AS {name}" for name, st in outputs)
    return f"""
WITH r AS (SELECT *, {dim} AS d, {measure} AS m FROM user_click_order
           WHERE {kf} AND {in_range} AND ({where})),
c AS (SELECT {keys}, d, coalesce(sum(m), 0) AS v FROM r GROUP BY {keys}, d),
u AS (SELECT {keys}, count(*) FILTER (WHERE d IS NOT NULL) AS n,
             coalesce(sum(v) FILTER (WHERE d IS NOT NULL), 0) AS t,
             list_sort(list(v::DOUBLE) FILTER (WHERE d IS NOT NULL)) AS s,
             list({{'k': d, 'v': v}} ORDER BY d) FILTER (WHERE d IS NOT NULL) AS p
      FROM c GROUP BY {keys})
SELECT {keys}, {cols} FROM u
"""


_DECAYED = "click * pow(0.9, date_diff('day', data_dt::DATE, DATE '2026-08-29'))"
_AMOUNT_BIN = """(SELECT len(list_filter(e.edges, lambda x: x < amount)) FROM (
  SELECT list(round((lo + i * (hi - lo) / 10)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE ORDER BY i) AS edges
  FROM (SELECT min(amount) AS lo, max(amount) AS hi FROM user_click_order), range(1, 10) t(i)) e)"""
_DECIMAL_TEXT = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

DEVICE_CALCULATOR_SQL = calculator_sql("device", "click", [
    ("click_sum", "sum"), ("click_mean", "mean"), ("click_per", "percentile"), ("click_rate", "rate")])
DECAYED_CALCULATOR_SQL = calculator_sql("category", _DECAYED, [
    ("sum", "sum"), ("rate", "rate"), ("per", "percentile")])
AMOUNT_BIN_CALCULATOR_SQL = calculator_sql(
    f"CASE WHEN amount IS NOT NULL THEN {_AMOUNT_BIN} END", "order_num",
    [("sum", "sum"), ("mean", "mean"), ("rate", "rate"), ("per", "percentile")])
COMPOSITE_KEY_SQL = calculator_sql("category", "click", [("sum", "sum"), ("rate", "rate")],
                                   keys="userid, device")
STAY_TIME_SQL = calculator_sql(
    "category", "trim(stay_sec)::DOUBLE", [("sum", "sum"), ("mean", "mean"), ("per", "percentile")],
    where=f"stay_sec IS NULL OR regexp_full_match(trim(stay_sec), {_DECIMAL_TEXT})")
CATEGORY_FEATURES_SQL = calculator_sql("category", "click", [
    ("category_click_count", "sum"), ("category_click_mean", "mean"), ("category_click_per", "percentile"),
    ("category_click_rate", "rate")])

WIDE_USER_TABLE_SQL = """
WITH cat AS (""" + calculator_sql("category", "click", [
    ("category_click_count", "sum"), ("category_click_rate", "rate"), ("category_click_per", "percentile")]) + """),
lv1 AS (""" + calculator_sql("cate_lv1", "order_num", [
    ("category_order_count", "sum"), ("category_order_rate", "rate")]) + """)
SELECT p.userid, p.sex, p.age, p.ip_area, p.client_id,
       coalesce(cat.category_click_count, 0.0) AS category_click_count,
       coalesce(cat.category_click_rate, MAP {}::MAP(INTEGER, DOUBLE)) AS category_click_rate,
       coalesce(cat.category_click_per, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS category_click_per,
       coalesce(lv1.category_order_count, 0.0) AS category_order_count,
       coalesce(lv1.category_order_rate, MAP {}::MAP(INTEGER, DOUBLE)) AS category_order_rate
FROM user_profile p LEFT JOIN cat ON cat.userid = p.userid LEFT JOIN lv1 ON lv1.userid = p.userid
"""
