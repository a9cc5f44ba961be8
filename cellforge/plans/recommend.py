"""Category recommendations: what users who clicked similar categories clicked besides."""

from __future__ import annotations

import json
import logging

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.plans.etl import session_database, write_table
from cellforge.plans.purchase_vectors import numbered
from cellforge.session import work_path
from cellforge.sources.tables import read_table

log = logging.getLogger("cellforge.recommend")

HISTORY_END = "2026-08-15"
PLACES = 5
SEED = 42


def clicked_categories(log_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (userid, category) with a click, for categories of the category table."""
    clicks = log_rows.where(F.col("userid").isNotNull() & (F.col("click") > 0)).select("userid", "category").distinct()
    return clicks.join(categories, "category", "left_semi")


def fit_preferences(clicks: DataFrame) -> ALSModel:
    """Factors of users (by number) and categories, learned from who clicked what."""
    return ALS(userCol="user", itemCol="category", ratingCol="clicked", implicitPrefs=True, rank=8, alpha=2.0, regParam=0.1,
               maxIter=10, seed=SEED).fit(clicks.withColumn("clicked", F.lit(1.0)))


def best_unseen(model: ALSModel, clicks: DataFrame, places: int = PLACES) -> DataFrame:
    """Each user's best categories among those not in their ``clicks`` (user, category): user, rnk, category and score.

    The factors of the categories are constants of the plan: the shop has a fixed
    list of them. So a user's scores need no join with the categories.
    """
    known = [{"category": row["id"], "factors": list(row["features"])} for row in model.itemFactors.orderBy("id").collect()]
    items = F.from_json(F.lit(json.dumps(known)), "array<struct<category:int,factors:array<double>>>")
    seen = clicks.groupBy("user").agg(F.collect_set("category").alias("seen"))
    users = model.userFactors.select(F.col("id").alias("user"), F.col("features").cast("array<double>").alias("factors")).join(seen, "user")

    def scored(item):
        match = F.aggregate(F.zip_with(item["factors"], "factors", lambda a, b: a * b), F.lit(0.0), lambda total, part: total + part)
        return F.struct((-match).alias("below"), item["category"].alias("category"))
    unseen = F.filter(items, lambda item: ~F.array_contains("seen", item["category"]))
    best = F.slice(F.array_sort(F.transform(unseen, scored)), 1, places)
    return users.select("user", F.posexplode(best).alias("place", "best")).select(
        "user", (F.col("place") + 1).alias("rnk"), "best.category", (-F.col("best.below")).alias("score"))


def later_hits(recommended: DataFrame, history: DataFrame, later: DataFrame) -> tuple[int, int]:
    """How many users with recommendations later clicked any category new to them, and how many a recommended one."""
    candidates = history.select("category").distinct()
    new = later.join(candidates, "category", "left_semi").join(history, ["userid", "category"], "left_anti")
    users = new.join(recommended.select("userid").distinct(), "userid", "left_semi")
    hits = users.join(recommended.select("userid", "category", F.lit(True).alias("hit")), ["userid", "category"], "left")
    return tuple(hits.groupBy("userid").agg(F.max("hit").alias("hit")).agg(F.count(F.lit(1)), F.count("hit")).first())


def category_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five categories that a user has not clicked by mid August, learned from all clicks until then.

    The model is saved and the recommendations are written as a table; the share of
    users who later clicked one of theirs is logged.
    """
    names = read_table(spark, data_dir, "category_dim").groupBy("category").agg(F.min("cate_name").alias("cate_name"))
    rows = read_table(spark, data_dir, "user_click_order")
    history = clicked_categories(rows.where(F.col("data_dt") <= HISTORY_END), names).persist()
    try:
        users = numbered(history.select("userid").distinct(), "userid").withColumnRenamed("slot", "user")
        clicks = history.join(users, "userid").select("user", "category")
        path = work_path(spark, "models", "category_preferences")
        fit_preferences(clicks).write().overwrite().save(path)
        best = best_unseen(ALSModel.load(path), clicks).join(users, "user").join(names, "category")
        target = write_table(spark, best.select("userid", "rnk", "category", "cate_name", "score"),
                             f"{session_database(spark)}.category_recommendations", replace=True)
        judged, hits = later_hits(spark.table(target), history, clicked_categories(rows.where(F.col("data_dt") > HISTORY_END), names))
        log.info("%d of %d users later clicked a recommended category", hits, judged)
    finally:
        history.unpersist()
    return spark.table(target)
