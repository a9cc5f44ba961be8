"""Model queries and the Model job: logistic regression on labelled feature vectors.

Training samples arrive as text (``train_samples``): a label and zero-based
sparse ``index:value`` pairs or a dense comma list. The vector width is the
row count of the feature dictionary. Models are ``pyspark.ml`` logistic
regressions; tuning scores candidates by validation AUC on one seeded 80/20
split. A model replaces the saved one only after training succeeded, so a
failed fit leaves the previous model.

Model job TOML layout::

    [[Algo]]
        name = "lr"
        modelpath = "/shared/models/lr"
        datapath = "/shared/train_libsvm"     # LIBSVM files, or a table with format = "table"
        format = "libsvm"
        dicTable = "feature_dict"             # optional: its row count is the vector width
        idColumn = "sample_id"                # optional: the id column of a table
        outPutTable = "predictions"
        rejectTable = "rejected_samples"      # optional: rejected samples, with the reason
        [[Algo.Params]]
            name = "regParam"
            type = "double"
            value = "10,0.01"

``name`` is ``lr`` (logistic regression), ``rf`` (random forest) or ``gbt``
(gradient-boosted trees). Rows of LIBSVM files are identified by their line number.
"""

from __future__ import annotations

import logging
import tomllib
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.vectors import dense_vector, parse_feature_column, rows_where_null
from cellforge.operators.calculator import all_features
from cellforge.operators.encoding import map_slots
from cellforge.operators.training import GridResult, accepted, auc_evaluator, grid_search, parse_training_text, \
    positive_probability, rejected, split_part, typed_param
from cellforge.plans.encoding import assemble_feature_vector
from cellforge.plans.etl import session_database, write_rejects, write_table
from cellforge.session import path_exists, run_id, work_path
from cellforge.sources.libsvm import libsvm_width, read_libsvm, read_numbered_libsvm, write_libsvm
from cellforge.sources.tables import read_table
from cellforge.spec import Calculator, FeatureSpec, Task

log = logging.getLogger("cellforge.models")

SEED = 42
ESTIMATORS = {"lr": LogisticRegression, "rf": RandomForestClassifier, "gbt": GBTClassifier}


def dictionary_vector_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the feature vector width, the feature dictionary's row count."""
    return read_table(spark, data_dir, "feature_dict").select(F.count(F.lit(1)).alias("width"))


def vector_width(spark: SparkSession, data_dir: str) -> int:
    return dictionary_vector_width(spark, data_dir).first()["width"]


def parsed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training sample parsed at the dictionary's width, with a reject reason."""
    return parse_training_text(read_table(spark, data_dir, "train_samples"), vector_width(spark, data_dir))


def accepted_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted samples as (sample_id, label, features) of the dictionary's width."""
    return accepted(parsed_samples(spark, data_dir))


def training_set_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted samples; the rejected ones are written to the table ``rejected_samples``, with the reason."""
    parsed = parsed_samples(spark, data_dir)
    write_rejects(spark, rejected(parsed), f"{session_database(spark)}.rejected_samples")
    return accepted(parsed)


def export_libsvm(spark: SparkSession, data_dir: str) -> str:
    """Write the accepted samples as LIBSVM text to a folder of their own."""
    return write_libsvm(accepted_samples(spark, data_dir), work_path(spark, "exports", f"train_libsvm_{run_id()}"))


def libsvm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted samples as LIBSVM text; return the lines read back as
    label, one-based indices and values."""
    lines = spark.read.text(export_libsvm(spark, data_dir))
    tokens = F.split(F.trim("value"), " ")
    pairs = F.transform(F.slice(tokens, 2, 1 << 30), lambda t: F.split(t, ":"))
    return lines.select(tokens[0].cast("double").alias("label"),
                        F.transform(pairs, lambda p: p[0].cast("int")).alias("indices"),
                        F.transform(pairs, lambda p: p[1].cast("double")).alias("values"))


def libsvm_import_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported LIBSVM files at the dictionary's width, not the width in the files."""
    return read_libsvm(spark, export_libsvm(spark, data_dir), vector_width(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted sample in 'train' (80%) or 'validation' (20%), seed 42."""
    return accepted_samples(spark, data_dir).select("sample_id", split_part("sample_id", 0.8, SEED)
                                                          .alias("part"))


def fit_default(data: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression().fit(data)


def lr_fit_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """A default logistic regression on all accepted samples: width, intercept, training AUC."""
    data = accepted_samples(spark, data_dir).persist()
    try:
        model = fit_default(data)
        auc = auc_evaluator().evaluate(model.transform(data))
    finally:
        data.unpersist()
    return spark.createDataFrame([(model.numFeatures, float(model.intercept), float(auc))],
                                 "num_features bigint, intercept double, train_auc double")


def candidate_table(spark: SparkSession, result, estimator) -> DataFrame:
    """One row per candidate: its settings, validation AUC and whether it won."""
    if not isinstance(estimator, LogisticRegression):
        rows = [({name: str(value) for name, value in c.items()}, float(auc), i == result.best_index)
                for i, (c, auc) in enumerate(zip(result.candidates, result.scores))]
        return spark.createDataFrame(rows, "params map<string,string>, val_auc double, chosen boolean")
    rows = [(float(c.get("regParam", estimator.getRegParam())),
             float(c.get("elasticNetParam", estimator.getElasticNetParam())), float(auc),
             i == result.best_index)
            for i, (c, auc) in enumerate(zip(result.candidates, result.scores))]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, val_auc double, "
                                       "chosen boolean")


def lr_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of regParam 0.01, 0.1, 10 x elasticNetParam 0, 1 on one split."""
    data = accepted_samples(spark, data_dir).persist()
    estimator = LogisticRegression()
    try:
        result = grid_search(estimator, {"regParam": [0.01, 0.1, 10.0], "elasticNetParam": [0.0, 1.0]},
                             data, "sample_id", 0.8, SEED)
    finally:
        data.unpersist()
    return candidate_table(spark, result, estimator)


def score(model, data: DataFrame, id_col: str = "sample_id") -> DataFrame:
    """(id, raw_margin, probability, prediction) with probability = 1 / (1 + e^-margin)."""
    margin = vector_to_array(F.col("rawPrediction"))[1]
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw_margin")))
    return (model.transform(data).select(id_col, margin.alias("raw_margin"))
            .withColumn("probability", prob)
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


def lr_score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and prediction of the default model for every accepted sample."""
    data = accepted_samples(spark, data_dir)
    return score(fit_default(data), data)


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 accepted samples with the smallest ids, scored (the limit runs before scoring)."""
    data = accepted_samples(spark, data_dir)
    model = fit_default(data)
    first = data.orderBy("sample_id").limit(100)
    return score(model, first).select("sample_id", "probability", "prediction")


def save_model(model, path: str) -> str:
    """Save a fitted model over ``path``.

    Callers fit first and save after, so the previous model is replaced only
    once training has succeeded.
    """
    model.write().overwrite().save(path)
    return path


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities from a fitted model and from its saved and reloaded copy."""
    data = accepted_samples(spark, data_dir)
    model = fit_default(data)
    path = save_model(model, work_path(spark, "models", "lr_default"))
    loaded = LogisticRegressionModel.load(path)
    loaded.setProbabilityCol("probability_2").setRawPredictionCol("raw_2").setPredictionCol("prediction_2")
    both = loaded.transform(model.transform(data))
    return both.select("sample_id", positive_probability("probability").alias("probability_fitted"),
                       positive_probability("probability_2").alias("probability_loaded"))


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of a fixed score (each labelled user's total click) against the label."""
    totals = (read_table(spark, data_dir, "user_click_order").where(F.col("userid").isNotNull())
              .groupBy("userid").agg(F.coalesce(F.sum("click"), F.lit(0)).cast("double").alias("score")))
    labels = read_table(spark, data_dir, "user_labels").select("userid", F.col("label").cast("double"))
    scored = labels.join(totals, "userid", "left").select(
        "label", F.coalesce("score", F.lit(0.0)).alias("score")).persist()
    try:
        auc = auc_evaluator("score").evaluate(scored)
        counts = scored.agg(F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"),
                            F.count(F.when(F.col("label") == 0.0, 1)).alias("negatives")).first()
    finally:
        scored.unpersist()
    return spark.createDataFrame([(float(auc), counts["positives"], counts["negatives"])],
                                 "auc double, positives bigint, negatives bigint")


def labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users' 24-slot feature vectors joined to their training labels."""
    labels = read_table(spark, data_dir, "user_labels").select("userid", F.col("label").cast("double"))
    return assemble_feature_vector(spark, data_dir).join(labels, "userid", "inner") \
        .select("userid", "label", "features")


# The Model job.

@dataclass(frozen=True)
class AlgoSpec:
    """One ``[[Algo]]`` block: algorithm, model folder, tuning grid and inputs.

    Training data is either LIBSVM files at ``datapath`` (``format = "libsvm"``,
    one-based indices) or a table of text samples (``format = "table"``:
    sample_id, label, features text). The vector width comes from the row
    count of ``dicTable`` when given; LIBSVM input is otherwise sized by the
    files when training and by the model when predicting.
    """

    name: str
    modelpath: str
    params: dict[str, list] = field(default_factory=dict)
    out_table: str | None = None
    datapath: str | None = None
    data_format: str = "libsvm"
    dic_table: str | None = None
    id_column: str = "sample_id"
    reject_table: str | None = None


def parse_algo_specs(text: str) -> list[AlgoSpec]:
    """Every ``[[Algo]]`` block, in order."""
    specs = []
    for a in tomllib.loads(text).get("Algo", []):
        if a.get("name") not in ESTIMATORS:
            raise ValueError(f"unknown algorithm {a.get('name')!r}; known: {', '.join(ESTIMATORS)}")
        params = {}
        for p in a.get("Params", []):
            params[p["name"]] = [typed_param(p["name"], p["type"], v.strip())
                                 for v in str(p["value"]).split(",")]
        fmt = a.get("format", "libsvm")
        if fmt not in ("libsvm", "table"):
            raise ValueError(f"unknown data format {fmt!r}; use libsvm or table")
        specs.append(AlgoSpec(a["name"], a["modelpath"], params, a.get("outPutTable"), a.get("datapath"),
                              fmt, a.get("dicTable"), a.get("idColumn", "sample_id"), a.get("rejectTable")))
    return specs


def spec_width(spark: SparkSession, spec: AlgoSpec) -> int | None:
    """Vector width from the dictionary table's row count, if the spec names one."""
    return spark.table(spec.dic_table).count() if spec.dic_table else None


def load_samples(spark: SparkSession, spec: AlgoSpec, width: int | None) -> DataFrame:
    """The spec's data as (sample_id, label, features text or vector); LIBSVM rows have their line number as id."""
    if not spec.datapath:
        raise ValueError("the model spec names no datapath and no samples were given")
    if spec.data_format == "table":
        return spark.table(spec.datapath).withColumnRenamed(spec.id_column, "sample_id")
    rows = read_numbered_libsvm(spark, spec.datapath, width or libsvm_width(spark, spec.datapath))
    return rows.select(F.col("line_no").alias("sample_id"), "label", "features")


@dataclass
class TrainResult:
    candidates: DataFrame
    rejected_count: int
    model_path: str


def _accepted_samples(samples: DataFrame, width: int | None) -> tuple[DataFrame, DataFrame]:
    """(parsed with reasons, accepted) for text samples; vectors pass as they are."""
    if isinstance(samples.schema["features"].dataType, VectorUDT):
        parsed = samples.select("sample_id", F.col("label").cast("double").alias("label"), "features",
                                F.lit(None).cast("string").alias("reason"))
        return parsed, samples.select("sample_id", F.col("label").cast("double").alias("label"), "features")
    if not width:
        raise ValueError("text samples need a vector width (dicTable or an explicit width)")
    parsed = parse_training_text(samples, width)
    return parsed, accepted(parsed)


def load_model(spark: SparkSession, path: str):
    """A saved model of whatever class it has."""
    return DefaultParamsReader.loadParamsInstance(path, spark.sparkContext)


def train_algorithms(spark: SparkSession, specs: list[AlgoSpec], samples: DataFrame,
                     width: int | None) -> tuple[list[tuple[object, GridResult]], int]:
    """Tune each spec's algorithm on the same split of the same samples, then save all models.

    Returns each spec's estimator and search result, and the number of rejected
    samples. Nothing is saved unless all of them could be trained. Rejected samples go to
    the first ``rejectTable`` that a spec names.
    """
    parsed, data = _accepted_samples(samples, width)
    data = data.persist()
    try:
        rejects = parsed.where(F.col("reason").isNotNull()).select("sample_id", "reason")
        target = next((spec.reject_table for spec in specs if spec.reject_table), None)
        n_rejected = write_rejects(spark, rejects, target) if target else rejects.count()
        log.info("dropped %d samples with unusable label or features", n_rejected)
        trained = []
        for spec in specs:
            estimator = ESTIMATORS[spec.name]()
            if estimator.hasParam("seed"):
                estimator.setSeed(SEED)
            trained.append((estimator, grid_search(estimator, spec.params, data, "sample_id", 0.8, SEED)))
    finally:
        data.unpersist()
    for spec, (_, result) in zip(specs, trained):
        save_model(result.best_model, spec.modelpath)
    return trained, n_rejected


def predictions(model, rows: DataFrame) -> DataFrame:
    """(sample_id, probability, prediction) from a model of any class."""
    return model.transform(rows).select("sample_id", positive_probability().alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def score_libsvm_files(spark: SparkSession, model_path: str, data_path: str, out_table: str) -> DataFrame:
    """Score every line of LIBSVM files with a saved model: line_no, label, entries, probability and prediction.

    The predictions replace ``out_table``. Lines keep their numbers on every read,
    so a prediction can be traced back to its line.
    """
    model = load_model(spark, model_path)
    rows = read_numbered_libsvm(spark, data_path, model.numFeatures)
    scored = model.transform(rows).select("line_no", "label", "entries", positive_probability().alias("probability"))
    write_table(spark, scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)), out_table, replace=True)
    return spark.table(out_table)


def run_model_job(spark: SparkSession, spec: AlgoSpec, mode: str, samples: DataFrame | None = None,
                  width: int | None = None):
    """``train``: tune, refit the best candidate on all samples and save it.
    ``predict``: load the saved model and score; predictions go to ``outPutTable``."""
    if mode not in ("train", "predict"):
        raise ValueError(f"unknown mode {mode!r}; use train or predict")
    width = width or spec_width(spark, spec)
    if mode == "train":
        if samples is None:
            samples = load_samples(spark, spec, width)
        [(estimator, result)], n_rejected = train_algorithms(spark, [spec], samples, width)
        return TrainResult(candidate_table(spark, result, estimator), n_rejected, spec.modelpath)
    model = load_model(spark, spec.modelpath)
    if samples is None:
        samples = load_samples(spark, spec, model.numFeatures)
    if isinstance(samples.schema["features"].dataType, VectorUDT):
        rows = samples.select("sample_id", "features")
    else:
        parsed = parse_feature_column(samples.select("sample_id", "features"), "features", model.numFeatures,
                                      keep=["sample_id"])
        rows = rows_where_null(parsed, "reason", ["sample_id", "features"])
    preds = predictions(model, rows)
    if spec.out_table:
        write_table(spark, preds, spec.out_table, replace=True)
        return spark.table(spec.out_table)
    return preds


def shop_algo_spec(spark: SparkSession) -> AlgoSpec:
    db = session_database(spark)
    text = f"""
[[Algo]]
    name = "lr"
    modelpath = "{work_path(spark, 'models', 'lr_job')}"
    outPutTable = "{db}.sample_predictions"
    [[Algo.Params]]
        name = "regParam"
        type = "double"
        value = "10,0.01"
    [[Algo.Params]]
        name = "elasticNetParam"
        type = "double"
        value = "1.0"
"""
    return parse_algo_specs(text)[0]


def lr_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train mode: tune regParam 10 and 0.01 with full L1, save the best model."""
    result = run_model_job(spark, shop_algo_spec(spark), "train",
                           read_table(spark, data_dir, "train_samples"), vector_width(spark, data_dir))
    return result.candidates


def lr_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mode: score samples with the saved model (trained first if none is saved)."""
    spec = shop_algo_spec(spark)
    if not path_exists(spark, spec.modelpath):
        lr_train_job(spark, data_dir)
    return run_model_job(spark, spec, "predict", read_table(spark, data_dir, "train_samples"),
                         vector_width(spark, data_dir))


def shop_algorithms(spark: SparkSession) -> list[AlgoSpec]:
    blocks = {"lr": ("regParam", "double", "0.01"), "rf": ("numTrees", "int", "40"), "gbt": ("maxIter", "int", "15")}
    return parse_algo_specs("".join(f"""
[[Algo]]
    name = "{name}"
    modelpath = "{work_path(spark, 'models', f'samples_{name}')}"
    rejectTable = "{session_database(spark)}.rejected_samples"
    [[Algo.Params]]
        name = "{param}"
        type = "{kind}"
        value = "{value}"
""" for name, (param, kind, value) in blocks.items()))


def multi_algorithm_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, random forest and boosted trees on the same samples; every model is saved."""
    specs = shop_algorithms(spark)
    trained, _ = train_algorithms(spark, specs, read_table(spark, data_dir, "train_samples"), vector_width(spark, data_dir))
    scores = [float(result.scores[result.best_index]) for _, result in trained]
    rows = [(spec.name, auc, number == scores.index(max(scores))) for number, (spec, auc) in enumerate(zip(specs, scores))]
    return spark.createDataFrame(rows, "algorithm string, val_auc double, chosen boolean")


# End to end: click log to predictions for unlabelled users.

LV1 = 12


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user over all log rows: click and order totals, active days, and the
    click and order shares over cate_lv1 0..11; zeros without activity. Columns userid and features."""
    spec = FeatureSpec(keys=("userid",), calculators=(
        Calculator("cate_lv1", (Task("click_rate", "click", "rate"), Task("order_rate", "order_num", "rate"))),
        Calculator("data_dt", (Task("click_total", "click", "sum"), Task("order_total", "order_num", "sum"), Task("active_days", "click", "cells"))),
    )).validate()
    features = all_features(read_table(spark, data_dir, "user_click_order"), spec)
    counts = F.array(*(F.log1p(F.greatest(F.coalesce(name, F.lit(0)).cast("double"), F.lit(0.0))) for name in ("click_total", "order_total", "active_days")))
    return read_table(spark, data_dir, "user_profile").select("userid").join(features, "userid", "left").select(
        "userid", dense_vector(F.concat(counts, map_slots("click_rate", LV1), map_slots("order_rate", LV1))).alias("features"))


def _prediction_pipeline() -> Pipeline:
    """Scaled features into a logistic regression."""
    return Pipeline(stages=[StandardScaler(inputCol="features", outputCol="scaled", withMean=True),
                            LogisticRegression(featuresCol="scaled", regParam=0.05)])


def events_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled profile users (80% of them, seed 42), report held-out AUC,
    save the fitted scaler and model as one, and score profile users without a label."""
    feats = activity_features(spark, data_dir).persist()
    try:
        labels = read_table(spark, data_dir, "user_labels").select("userid", F.col("label").cast("double"))
        labelled = feats.join(labels, "userid", "inner")
        part = split_part("userid", 0.8, SEED)
        model = _prediction_pipeline().fit(labelled.where(part == "train"))
        held_out = auc_evaluator().evaluate(model.transform(labelled.where(part == "validation")))
        log.info("held-out AUC %.4f", held_out)
        path = save_model(model, work_path(spark, "models", "events_to_predictions"))
        unlabelled = feats.join(labels, "userid", "left_anti")
        preds = PipelineModel.load(path).transform(unlabelled).select(
            "userid", positive_probability("probability").alias("probability"),
            F.col("prediction").cast("double").alias("prediction"))
        table = f"{session_database(spark)}.user_predictions"
        write_table(spark, preds, table, replace=True)
    finally:
        feats.unpersist()
    return spark.table(table)


# Reference SQL (DuckDB dialect, tables as views under their names).

DICTIONARY_WIDTH_SQL = "SELECT count(*) AS width FROM feature_dict"

# Accepted training samples as (label, one-based non-zero indices, values).
LIBSVM_LINES_SQL = """
WITH w AS (SELECT count(*) AS width FROM feature_dict),
s AS (
  SELECT sample_id, trim(features) AS t,
         CASE WHEN regexp_full_match(trim(label), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN trim(label)::DOUBLE END AS y
  FROM train_samples),
sp AS (
  SELECT sample_id, y, list_transform(list_filter(regexp_split_to_array(t, '[,\\s]+'), lambda x: x <> ''),
                                      lambda x: {'i': TRY_CAST(split_part(x, ':', 1) AS DOUBLE),
                                                 'v': TRY_CAST(split_part(x, ':', 2) AS DOUBLE),
                                                 'n': len(string_split(x, ':'))}) AS p
  FROM s WHERE (strpos(t, ':') > 0 OR t = '') AND y IN (0, 1)),
spok AS (
  SELECT y, list_sort(list_transform(p, lambda q: {'i': q.i::INT, 'v': q.v})) AS p FROM sp, w
  WHERE len(list_filter(p, lambda q: q.n <> 2 OR q.i IS NULL OR q.v IS NULL OR q.i <> floor(q.i)
                                     OR q.i < 0 OR q.i >= w.width)) = 0
    AND len(list_distinct(list_transform(p, lambda q: q.i))) = len(p)),
dn AS (
  SELECT y, list_transform(string_split(t, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS vals FROM s
  WHERE strpos(t, ':') = 0 AND t <> '' AND y IN (0, 1)),
dnok AS (
  SELECT y, list_filter(list_transform(range(1, len(vals) + 1), lambda i: {'i': (i - 1)::INT, 'v': vals[i]}),
                        lambda q: q.v <> 0) AS p
  FROM dn, w WHERE len(vals) = w.width
    AND len(list_filter(vals, lambda v: v IS NULL)) = 0),
allp AS (
  SELECT y, list_filter(p, lambda q: q.v <> 0) AS p FROM spok UNION ALL SELECT y, p FROM dnok)
SELECT y AS label, list_transform(p, lambda q: q.i + 1) AS indices, list_transform(p, lambda q: q.v) AS "values"
FROM allp
"""
