"""Reports about a purchase model: how well each feature separates buyers, and what made up each score."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.functions.vectors import parse_feature_column, rows_where_null
from cellforge.plans.etl import session_database, write_table
from cellforge.plans.models import LIBSVM_LINES_SQL, accepted_samples, load_model, lr_train_job, shop_algo_spec
from cellforge.session import path_exists
from cellforge.sources.libsvm import nonzero_entries
from cellforge.sources.tables import read_table

#: A feature's distinct values are ranked in about so many pieces, so that no task ranks all of them.
PIECES = 50
REASONS = 3


def slot_aucs(samples: DataFrame) -> DataFrame:
    """Per slot that is ever non-zero: slot, auc and nonzero, from samples with label (0 or 1) and features.

    The AUC is the share of pairs of a positive and a negative sample in which the
    positive one has the larger value; equal values count one half. It is null if
    either label is missing. Only non-zero entries are counted and ranked; how the
    zeros compare with them follows from the totals.
    """
    is_buyer = F.col("label") == 1
    totals = samples.agg(F.count(F.when(is_buyer, 1)).alias("pos"), F.count(F.when(~is_buyer, 1)).alias("neg")).first()
    n_pos, n_neg = F.lit(float(totals["pos"])), F.lit(float(totals["neg"]))
    values = (samples.select("label", F.inline(nonzero_entries("features"))).groupBy("slot", "value")
              .agg(F.count(F.when(is_buyer, 1)).alias("pos"), F.count(F.when(~is_buyer, 1)).alias("neg")))
    cuts = values.groupBy("slot").agg(F.percentile_approx("value", [i / PIECES for i in range(1, PIECES)], 1000).alias("cuts"))
    piece = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    below = Window.partitionBy("slot", "piece").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (values.join(cuts, "slot").withColumn("piece", piece)
              .withColumn("won", F.col("pos") * (F.coalesce(F.sum("neg").over(below), F.lit(0)) + F.col("neg") / 2))
              .groupBy("slot", "piece").agg(
                  F.sum("won").alias("won"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                  F.sum(F.when(F.col("value") > 0, F.col("pos")).otherwise(0)).alias("pos_above_zero"),
                  F.sum(F.when(F.col("value") < 0, F.col("neg")).otherwise(0)).alias("neg_below_zero")))
    lower = Window.partitionBy("slot").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    slots = (pieces.withColumn("won", F.col("won") + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0)))
             .groupBy("slot").agg(*(F.sum(name).alias(name) for name in ("won", "pos", "neg", "pos_above_zero", "neg_below_zero"))))
    zero_pos, zero_neg = n_pos - F.col("pos"), n_neg - F.col("neg")
    won = F.col("won") + F.col("pos_above_zero") * zero_neg + zero_pos * F.col("neg_below_zero") + zero_pos * zero_neg / 2
    return slots.select("slot", F.when(n_pos * n_neg > 0, F.try_divide(won, n_pos * n_neg)).alias("auc"), (F.col("pos") + F.col("neg")).alias("nonzero"))


def feature_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature of the dictionary alone tells buyers from others, over the accepted training samples.

    A feature that is zero everywhere has 0.5. A feature outside the vectors has
    null, and so have all if the samples lack one of the labels.
    """
    samples = accepted_samples(spark, data_dir)
    features = read_table(spark, data_dir, "feature_dict").select("feature_idx", "feature_name")
    labels = samples.agg(F.count_distinct("label").alias("labels"), F.first(F.unwrap_udt("features")).alias("one")).select(
        "labels", F.coalesce("one.size", F.size("one.values")).alias("width")).first()
    rankable = (F.col("feature_idx") >= 0) & (F.col("feature_idx") < (labels["width"] or 0)) & F.lit(labels["labels"] == 2)
    return features.join(slot_aucs(samples), F.col("feature_idx") == F.col("slot"), "left").select(
        "feature_idx", "feature_name", F.when(rankable, F.coalesce("auc", F.lit(0.5))).alias("auc"),
        F.coalesce("nonzero", F.lit(0)).alias("nonzero"))


def explained_scores(model: LogisticRegressionModel, samples: DataFrame, names: dict[int, str]) -> DataFrame:
    """Split each sample's score into what its features added: sample_id, raw_margin, probability, contributions, reasons.

    ``contributions`` maps a slot to coefficient times value, without zeros. ``reasons``
    names the largest ones above zero, at most three, ties by lower slot; a slot
    without a name goes by its number. The model's coefficients and their names are
    constants of the plan, so no sample is shuffled.
    """
    weights = model.coefficients.toArray().tolist()
    coefficient = F.lit(weights)
    name = F.lit([names.get(slot) or str(slot) for slot in range(len(weights))])
    added = F.transform(nonzero_entries("features"), lambda entry: F.struct(
        entry["slot"].alias("slot"), (F.get(coefficient, entry["slot"]) * entry["value"]).alias("added")))
    rows = samples.select("sample_id", F.filter(added, lambda part: part["added"] != 0).alias("added"))
    raised = F.array_sort(F.transform(F.filter("added", lambda part: part["added"] > 0),
                                      lambda part: F.struct((-part["added"]).alias("less"), part["slot"].alias("slot"))))
    margin = F.aggregate("added", F.lit(float(model.intercept)), lambda total, part: total + part["added"])
    return rows.select("sample_id", margin.alias("raw_margin"), F.map_from_entries("added").alias("contributions"),
                       F.transform(F.slice(raised, 1, REASONS), lambda part: F.get(name, part["slot"])).alias("reasons")).select(
        "sample_id", "raw_margin", (1 / (1 + F.exp(-F.col("raw_margin")))).alias("probability"), "contributions", "reasons")


def score_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every score of the saved purchase model and write the explanations as a table.

    The Model job's saved model is loaded; only if there is none does that job run first.
    """
    path = shop_algo_spec(spark).modelpath
    if not path_exists(spark, path):
        lr_train_job(spark, data_dir)
    model = load_model(spark, path)
    parsed = parse_feature_column(read_table(spark, data_dir, "train_samples"), "features", model.numFeatures, keep=["sample_id"])
    known = (read_table(spark, data_dir, "feature_dict").where(F.col("feature_idx").between(0, model.numFeatures - 1))
             .groupBy("feature_idx").agg(F.min("feature_name").alias("feature_name")).collect())
    explained = explained_scores(model, rows_where_null(parsed, "reason", ["sample_id", "features"]), dict(map(tuple, known)))
    return spark.table(write_table(spark, explained, f"{session_database(spark)}.score_reasons", replace=True))


# Reference SQL (DuckDB dialect, tables as views under their names).

FEATURE_AUC_SQL = f"""
WITH lines AS ({LIBSVM_LINES_SQL}),
s AS (SELECT row_number() OVER () AS id, * FROM lines),
e AS (SELECT id, unnest(indices) - 1 AS slot, unnest("values") AS v FROM s),
x AS (SELECT f.feature_idx, s.id, s.label, coalesce(e.v, 0) AS v
      FROM feature_dict f CROSS JOIN s LEFT JOIN e ON e.id = s.id AND e.slot = f.feature_idx),
r AS (SELECT *, rank() OVER (PARTITION BY feature_idx ORDER BY v)
                + (count(*) OVER (PARTITION BY feature_idx, v) - 1) / 2 AS place FROM x),
t AS (SELECT feature_idx, sum(place) FILTER (WHERE label = 1) AS places, count(*) FILTER (WHERE label = 1) AS p,
             count(*) FILTER (WHERE label = 0) AS n, count(*) FILTER (WHERE v <> 0) AS nonzero FROM r GROUP BY feature_idx)
SELECT f.feature_idx, f.feature_name, CASE WHEN p > 0 AND n > 0 THEN (places - p * (p + 1) / 2) / (p * n) END AS auc, nonzero
FROM feature_dict f JOIN t USING (feature_idx)
"""
