"""User segments: active users grouped by what share of their clicks goes to each top-level category."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.vectors import dense_vector
from cellforge.plans.etl import session_database, write_table
from cellforge.session import work_path
from cellforge.sources.tables import read_table

log = logging.getLogger("cellforge.segments")

SEGMENTS = 12
SINCE = "2026-07-31"
#: Clusterings from different starts; the tightest one is kept.
STARTS = 4


def click_shares(log_rows: DataFrame, categories: list[int]) -> DataFrame:
    """Columns userid and features: the share of a user's clicks in each of ``categories``, for users with any clicks.

    Corrections count; a category whose clicks sum up to less than zero has none.
    """
    clicks = log_rows.groupBy("userid", "cate_lv1").agg(F.greatest(F.coalesce(F.sum("click"), F.lit(0)), F.lit(0)).alias("clicks"))
    users = clicks.groupBy("userid").agg(F.sum("clicks").alias("total"), F.map_from_entries(F.collect_list(F.struct("cate_lv1", "clicks"))).alias("clicks"))
    shares = F.array(*(F.coalesce(F.try_element_at("clicks", F.lit(category)), F.lit(0)) / F.col("total") for category in categories))
    return users.where("total > 0").select("userid", dense_vector(shares).alias("features"))


def fit_segments(shares: DataFrame, segments: int = SEGMENTS) -> KMeansModel:
    """The tightest of several k-means clusterings, each run until its centres rest."""
    models = [KMeans(k=segments, seed=seed, maxIter=200, tol=1e-6, initSteps=5).fit(shares) for seed in range(1, STARTS + 1)]
    return min(models, key=lambda model: model.summary.trainingCost)


def user_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the users active since August into twelve segments of similar interests.

    The model is saved, so that new users can be assigned later. The segments' sizes and
    mean shares are written to the table ``user_segment_profiles``, the users to ``user_segments``.
    """
    rows = read_table(spark, data_dir, "user_click_order").where(
        F.col("userid").isNotNull() & F.col("cate_lv1").isNotNull() & (F.col("data_dt") > SINCE))
    categories = sorted(row["cate_lv1"] for row in rows.select("cate_lv1").distinct().collect())
    shares = click_shares(rows, categories).persist()
    database = session_database(spark)
    try:
        path = work_path(spark, "models", "user_segments")
        fit_segments(shares).write().overwrite().save(path)
        assigned = KMeansModel.load(path).transform(shares).select("userid", F.col("prediction").alias("segment"), "features")
        target = write_table(spark, assigned.select("userid", "segment"), f"{database}.user_segments", replace=True)
        share = vector_to_array("features")
        means = F.map_from_arrays(F.lit(categories), F.array(*(F.avg(share[place]) for place in range(len(categories)))))
        profiles = write_table(spark, assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), means.alias("mean_shares")),
                               f"{database}.user_segment_profiles", replace=True)
    finally:
        shares.unpersist()
    for row in spark.table(profiles).orderBy("segment").collect():
        log.info("segment %d: %d users", row["segment"], row["users"])
    return spark.table(target)
