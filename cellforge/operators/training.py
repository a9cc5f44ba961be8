"""Training inputs, splits, evaluation and tuning for binary classifiers.

* Text training tables become (label, features) with a reason for every
  rejected row; parsing is column expressions only.
* The train/validation split hashes each row's id with the seed, so a row's
  side depends only on its id: it does not change with partitioning, file
  order or a recomputation after a lost executor.
* Grid search fits each candidate on the same split, scores it by area
  under the ROC curve on the held-out part, and refits the winner on all
  rows.
"""

from __future__ import annotations

import itertools
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.functions.numbers import decimal_text_to_double
from cellforge.functions.vectors import parse_feature_column, rows_where_null

log = logging.getLogger("cellforge.training")

SPLIT_BUCKETS = 1_000_000


def binary_label(text: str | Column) -> Column:
    """Label text ("1", " 0", "1.0 ") as 0.0 or 1.0; null for anything else."""
    x = decimal_text_to_double(text)
    return F.when(x.isin(0.0, 1.0), x)


def parse_training_text(samples: DataFrame, width: int, *, id_col: str = "sample_id",
                        label_col: str = "label", features_col: str = "features") -> DataFrame:
    """(id, label, features, reason): reason is null for accepted rows.

    Reasons: bad_label, then the feature text's own reason (see
    ``parse_feature_text``).
    """
    base = samples.select(F.col(id_col), binary_label(F.col(label_col)).alias("label"),
                          F.col(features_col).alias("__text"))
    parsed = parse_feature_column(base, "__text", width, keep=[id_col, "label"],
                                  vector_col="features", reason_col="__reason")
    reason = F.when(F.col("label").isNull(), F.lit("bad_label")).otherwise(F.col("__reason"))
    return parsed.select(id_col, "label", "features", reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    """The accepted rows, without the reason column."""
    return rows_where_null(parsed, "reason", [c for c in parsed.columns if c != "reason"])


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(parsed.columns[0], "reason")


def split_part(id_col: str | Column, train_ratio: float = 0.8, seed: int = 42) -> Column:
    """'train' or 'validation' from a seeded hash of the row id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    bucket = F.pmod(F.xxhash64(F.lit(seed), c), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(round(train_ratio * SPLIT_BUCKETS))), F.lit("train")).otherwise(
        F.lit("validation"))


def auc_evaluator(score_col: str = "rawPrediction", label_col: str = "label") -> BinaryClassificationEvaluator:
    """Area under the ROC curve without curve down-sampling (tied scores count one half)."""
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                         metricName="areaUnderROC", numBins=0)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def typed_param(name: str, kind: str, text: str):
    """One parameter value from its configured type (int, double, boolean, string)."""
    kind = kind.lower()
    if kind == "int":
        return int(text)
    if kind == "double":
        return float(text)
    if kind == "boolean":
        t = text.strip().lower()
        if t not in ("true", "false"):
            raise ValueError(f"parameter {name!r}: {text!r} is not a boolean")
        return t == "true"
    if kind == "string":
        return text
    raise ValueError(f"parameter {name!r} has unknown type {kind!r}; use int, double, boolean or string")


def param_grid(estimator, params: dict[str, list]) -> list[dict]:
    """Cartesian grid in listed order (the first parameter varies slowest)."""
    for name in params:
        if not estimator.hasParam(name):
            raise ValueError(f"{type(estimator).__name__} has no parameter {name!r}")
    names = list(params)
    return [dict(zip(names, values)) for values in itertools.product(*[params[n] for n in names])]


@dataclass
class GridResult:
    candidates: list[dict]
    scores: list[float]
    best_index: int
    best_model: object


def grid_search(estimator, params: dict[str, list], data: DataFrame, id_col: str,
                train_ratio: float = 0.8, seed: int = 42, parallelism: int = 8) -> GridResult:
    """Fit every candidate on one seeded split, pick the best validation AUC
    (ties: the earliest candidate) and refit it on all rows.

    Up to ``parallelism`` candidates are fitted at once from driver threads,
    so their Spark jobs share the cluster instead of running one after another.
    """
    grid = param_grid(estimator, params)
    part = split_part(id_col, train_ratio, seed)
    train = data.where(part == "train")
    valid = data.where(part == "validation")
    evaluator = auc_evaluator()

    def fit_and_score(cand: dict) -> float:
        est = estimator.copy({estimator.getParam(k): v for k, v in cand.items()})
        auc = evaluator.evaluate(est.fit(train).transform(valid))
        log.info("candidate %s: validation AUC %.6f", cand, auc)
        return auc

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(grid)))) as pool:
        scores = list(pool.map(fit_and_score, grid))
    best = max(range(len(grid)), key=lambda i: (scores[i], -i))
    final = estimator.copy({estimator.getParam(k): v for k, v in grid[best].items()}).fit(data)
    return GridResult(grid, scores, best, final)
