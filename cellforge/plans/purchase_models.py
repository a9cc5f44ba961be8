"""Purchase models over users: trained on encoded vectors, and backtested on past days."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.dates import day_of
from cellforge.functions.vectors import dense_vector
from cellforge.operators.spread import spread
from cellforge.operators.training import auc_evaluator, positive_probability, split_part
from cellforge.plans.encoding import SLOTS_SCHEMA, dictionary_slots, encode_prepare, profile_features, run_encode_job
from cellforge.plans.etl import session_database, write_table
from cellforge.plans.features import click_log
from cellforge.plans.model_inputs import SNAPSHOT_DAYS
from cellforge.session import run_id, work_path
from cellforge.sources.tables import read_table

log = logging.getLogger("cellforge.purchases")

SEED = 42


# One unit of encoders and model, trained on the Encode job's vectors.

def save_scorer(spark: SparkSession, encoders_path: str, classifier, path: str) -> None:
    """Save the Encode job's encoders and a classifier of their vectors as one unit, which scores wide rows."""
    stages = [*PipelineModel.load(encoders_path).stages, classifier]
    PipelineModel(stages).write().overwrite().save(f"{path}/pipeline")
    spark.read.schema(SLOTS_SCHEMA).json(f"{encoders_path}_slots").write.mode("overwrite").json(f"{path}/slots")


def score_wide_rows(wide: DataFrame, path: str) -> DataFrame:
    """(userid, probability) of wide per-user rows, from a saved unit of encoders and classifier."""
    slots = wide.sparkSession.read.schema(SLOTS_SCHEMA).json(f"{path}/slots").first()
    scored = PipelineModel.load(f"{path}/pipeline").transform(encode_prepare(wide, *slots))
    return scored.select("userid", positive_probability().alias("probability"))


def train_on_vectors(vectors: DataFrame, labels: DataFrame) -> tuple[object, DataFrame, float]:
    """Train on 80% of the labelled users; returns the model, every user's score and the AUC on the others.

    Scores have userid, label (null without one), part (train, holdout or unlabelled) and probability.
    """
    part = F.when(F.col("label").isNull(), "unlabelled").when(split_part("userid", 0.8, SEED) == "train", "train").otherwise("holdout")
    rows = vectors.join(labels, "userid", "left").withColumn("part", part).persist()
    try:
        model = LogisticRegression(regParam=0.05, elasticNetParam=0.0).fit(rows.where("part = 'train'"))
        scored = model.transform(rows)
        auc = auc_evaluator().evaluate(scored.where("part = 'holdout'"))
    finally:
        rows.unpersist()
    return model, scored.select("userid", "label", "part", positive_probability().alias("probability")), auc


def encoded_vectors_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all profiled users, train on the written vectors of those with a label, and score everyone.

    The encoders and the model are saved as one unit, the scores as a table.
    """
    encoders = work_path(spark, "encoders", f"purchases_{run_id()}")
    vectors = run_encode_job(profile_features(spark, data_dir), encoders, work_path(spark, "exports", f"purchase_vectors_{run_id()}"),
                             dictionary_slots(spark, data_dir))
    labels = read_table(spark, data_dir, "user_labels").select("userid", "label")
    model, scored, auc = train_on_vectors(vectors, labels)
    log.info("holdout AUC %.4f", auc)
    save_scorer(spark, encoders, model, work_path(spark, "models", "encoded_purchases"))
    return spark.table(write_table(spark, scored, f"{session_database(spark)}.encoded_purchase_scores", replace=True))


# Backtest: features as known on past days, labelled with the orders that followed.

HORIZON_DAYS = 14
RECENT_DAYS = (7, 14, 30)
BACKTEST_COUNTS = ["clicks", "orders", "actions", "active_days", "idle_days", "categories",
                   *(f"{name}_{days}d" for days in RECENT_DAYS for name in ("clicks", "orders", "actions"))]


def user_days(log_rows: DataFrame) -> DataFrame:
    """The log summed per user, event day and arrival day: all that snapshots and labels need of it.

    Rows are shuffled once, by user, which also serves the groupings of snapshots and labels.
    """
    rows = log_rows.where(F.col("userid").isNotNull()).select(
        "userid", day_of("data_dt").alias("day"), day_of("log_time").alias("arrival"), "click", "order_num", "cate_lv1")
    return (spread(log_rows, rows, "userid").groupBy("userid", "day", "arrival")
            .agg(F.coalesce(F.sum("click"), F.lit(0)).alias("clicks"), F.coalesce(F.sum("order_num"), F.lit(0)).alias("orders"),
                 F.count(F.lit(1)).alias("actions"), F.collect_set("cate_lv1").alias("categories"),
                 F.coalesce(F.bool_or(F.col("order_num") > 0), F.lit(False)).alias("ordered"))
            .where(F.col("day").isNotNull()))


def snapshots(days: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Each user's activity as known at the end of each cutoff day: userid, cutoff and features (logarithms of BACKTEST_COUNTS)."""
    known = F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: cutoff >= F.greatest("day", "arrival"))
    rows = days.withColumn("cutoff", F.explode(known))
    age = F.datediff("cutoff", "day")
    recent = [F.sum(F.when(age < days_back, F.col(name)).otherwise(0)).alias(f"{name}_{days_back}d")
              for days_back in RECENT_DAYS for name in ("clicks", "orders", "actions")]
    counts = rows.groupBy("userid", "cutoff").agg(
        *(F.sum(name).alias(name) for name in ("clicks", "orders", "actions")), F.count_distinct("day").alias("active_days"),
        F.min(age).alias("idle_days"), F.size(F.array_distinct(F.flatten(F.collect_set("categories")))).alias("categories"), *recent)
    return counts.select("userid", "cutoff", dense_vector(F.array(*(F.log1p(F.greatest(name, F.lit(0))) for name in BACKTEST_COUNTS))).alias("features"))


def ordered_after(days: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Columns userid and cutoff: who ordered in the two weeks after a cutoff."""
    before = F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: F.datediff("day", cutoff).between(1, HORIZON_DAYS))
    return days.where("ordered").select("userid", F.explode(before).alias("cutoff")).distinct()


def labelled(features: DataFrame, orders: DataFrame) -> DataFrame:
    marked = orders.withColumn("label", F.lit(1))
    return features.join(marked, ["userid", "cutoff"], "left").withColumn("label", F.coalesce("label", F.lit(0)))


def purchase_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would a model trained on the day of the last snapshot have known who orders next?

    Training uses the earlier snapshots, with the orders that had arrived by then. The
    model is saved and the AUC at the last snapshot logged. Returns userid, label
    and probability for the users of the last snapshot.
    """
    cutoffs = [dt.date.fromisoformat(day) for day in SNAPSHOT_DAYS]
    days = user_days(click_log(spark, data_dir)).persist()
    try:
        features = snapshots(days, cutoffs).persist()
        last = F.col("cutoff") == cutoffs[-1]
        arrived = days.where(F.col("arrival") <= cutoffs[-1])
        model = Pipeline(stages=[LogisticRegression(regParam=0.001)]).fit(labelled(features.where(~last), ordered_after(arrived, cutoffs[:-1])))
        path = work_path(spark, "models", "purchase_backtest")
        model.write().overwrite().save(path)
        scored = PipelineModel.load(path).transform(labelled(features.where(last), ordered_after(days, cutoffs[-1:])))
        # Sums of the fit can differ in their last digits from run to run; six decimals do not.
        probability = F.round(positive_probability(), 6).alias("probability")
        target = write_table(spark, scored.select("userid", "label", probability),
                             f"{session_database(spark)}.purchase_backtest", replace=True)
        log.info("AUC at the last cutoff %.4f", auc_evaluator("probability").evaluate(
            spark.table(target).select(F.col("label").cast("double"), "probability")))
        features.unpersist()
    finally:
        days.unpersist()
    return spark.table(target)
