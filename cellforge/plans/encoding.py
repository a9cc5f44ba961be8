"""Encoding queries and the Encode job over the shop's profiles and features.

The wide per-user table (profile columns plus generated features, defaults
for users without activity) is turned into vectors: frequency-indexed and
one-hot profile categories, fixed left-closed buckets of counts and age,
indexed decile vectors, sparse rate vectors, all assembled in a fixed order.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.functions.numbers import decimal_text_to_double
from cellforge.functions.vectors import dense_reason, dense_values, dense_vector, map_to_sparse_vector, \
    parse_feature_column, rows_where_null
from cellforge.operators.encoding import AGE_SPLITS, CLICK_COUNT_SPLITS, ORDER_COUNT_SPLITS, assembler, \
    bucketizer, forget_category_count, frequency_indexer, map_slots, one_hot, vector_indexer
from cellforge.operators.calculator import all_features
from cellforge.plans.etl import session_database, write_rejects
from cellforge.plans.features import shop_spec
from cellforge.spec import FeatureSpec, Task
from cellforge.session import path_exists, run_id, work_path
from cellforge.sources.tables import read_table

log = logging.getLogger("cellforge.encoding")

PROFILE_CATEGORIES = ["sex", "ip_area", "client_id"]
PROFILE_INDEXES = ["sex_idx", "ip_area_idx", "client_idx"]
LV1_SLOTS = 12
FIT_BEFORE = "2026-01-01"


def _ten_zeros():
    return F.array(*[F.lit(0.0)] * 10)


def encode_spec() -> FeatureSpec:
    """The shop spec plus the order total over category cells (rows with a category),
    which the order-count buckets read."""
    spec = shop_spec()
    cat = spec.calculators[0]
    cat = replace(cat, tasks=cat.tasks + (Task("category_order_sum", "order_num", "sum"),))
    return replace(spec, calculators=(cat, *spec.calculators[1:])).validate()


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile row with its features after the cutoff; defaults when inactive."""
    profile = read_table(spark, data_dir, "user_profile")
    feats = all_features(read_table(spark, data_dir, "user_click_order"), encode_spec())
    empty = F.create_map().cast("map<int,double>")
    j = profile.join(feats, "userid", "left")
    return j.select(
        "userid", "sex", "age", "ip_area", "client_id", "reg_time",
        F.coalesce("category_click_count", F.lit(0.0)).alias("category_click_count"),
        F.coalesce("category_click_per", _ten_zeros()).alias("category_click_per"),
        F.coalesce("category_click_rate", empty).alias("category_click_rate"),
        F.coalesce("category_order_count", F.lit(0.0)).alias("category_order_count"),
        F.coalesce("category_order_sum", F.lit(0.0)).alias("category_order_sum"),
        F.coalesce("category_order_per", _ten_zeros()).alias("category_order_per"),
        F.coalesce("category_order_rate", empty).alias("category_order_rate"))


def profile_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """sex, ip_area and client_id indexed by frequency; null gets the last index."""
    profile = read_table(spark, data_dir, "user_profile")
    model = frequency_indexer(PROFILE_CATEGORIES, PROFILE_INDEXES).fit(profile)
    return model.transform(profile).select("userid", *PROFILE_INDEXES)


def profile_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors of the indexed profile columns, one slot per category plus null."""
    profile = read_table(spark, data_dir, "user_profile")
    vecs = ["sex_vec", "ip_area_vec", "client_vec"]
    model = Pipeline(stages=[frequency_indexer(PROFILE_CATEGORIES, PROFILE_INDEXES),
                             one_hot(PROFILE_INDEXES, vecs)]).fit(profile)
    return model.transform(profile).select("userid", *vecs)


def _bucket_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and order totals over the category cells (rows with a category), and age as a number."""
    w = profile_features(spark, data_dir)
    return w.select("userid", F.col("category_click_count").alias("click_count"),
                    decimal_text_to_double("age").alias("age_num"),
                    F.col("category_order_sum").alias("order_count"))


BUCKET_INPUTS = ["click_count", "age_num", "order_count"]
BUCKETS = ["click_bucket", "age_bucket", "order_bucket"]
BUCKET_SPLITS = [CLICK_COUNT_SPLITS, AGE_SPLITS, ORDER_COUNT_SPLITS]


def count_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click count, age and order count in the encode job's fixed left-closed buckets."""
    b = bucketizer(BUCKET_INPUTS, BUCKETS, BUCKET_SPLITS)
    return b.transform(_bucket_inputs(spark, data_dir)).select("userid", *BUCKETS)


def bucket_frequency_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets re-indexed by frequency and one-hot encoded; empty buckets get no slot."""
    idx = [f"{b}_idx" for b in BUCKETS]
    vecs = [f"{b}_vec" for b in BUCKETS]
    pipe = Pipeline(stages=[bucketizer(BUCKET_INPUTS, BUCKETS, BUCKET_SPLITS),
                            frequency_indexer(BUCKETS, idx),
                            forget_category_count(idx),
                            one_hot([f"{c}__n" for c in idx], vecs)])
    data = _bucket_inputs(spark, data_dir)
    return pipe.fit(data).transform(data).select("userid", *vecs)


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_samples")


def dense_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense comma-separated feature text as dense vectors, with their size."""
    s = _samples(spark, data_dir)
    t = F.trim("features")
    dense = s.where((t != "") & ~t.contains(":")).select(
        "sample_id", t.alias("t"), dense_values(t).alias("vals"))
    flagged = dense.select("sample_id", "vals", dense_reason(F.col("t"), F.col("vals"), None).alias("reason"))
    ok = rows_where_null(flagged, "reason", ["sample_id", "vals"])
    return ok.select("sample_id", dense_vector(F.col("vals")).alias("features"),
                     F.size("vals").cast("int").alias("size"))


def dictionary_width(spark: SparkSession, data_dir: str) -> int:
    """Vector width: the number of rows of the feature dictionary."""
    return read_table(spark, data_dir, "feature_dict").count()


def sparse_text_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse or empty feature text parsed at the dictionary's width, with a reject reason."""
    width = dictionary_width(spark, data_dir)
    s = _samples(spark, data_dir)
    t = F.trim("features")
    sparse = s.where(t.contains(":") | (t == "")).select("sample_id", "features")
    return parse_feature_column(sparse, "features", width, keep=["sample_id"])


def sparse_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sparse feature text as sparse vectors (indices ascending).

    Rejected samples are written to the table ``rejected_feature_text``, with the reason.
    """
    parsed = sparse_text_parsed(spark, data_dir)
    write_rejects(spark, parsed.where(F.col("reason").isNotNull()).select("sample_id", "reason"), f"{session_database(spark)}.rejected_feature_text")
    return rows_where_null(parsed, "reason", ["sample_id", "features"])


def vector_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users' click decile vectors with low-cardinality slots turned into category indices."""
    w = profile_features(spark, data_dir).select(
        "userid", dense_vector(F.col("category_click_per")).alias("per"))
    model = vector_indexer("per", "per_indexed", 100).fit(w)
    return model.transform(w).select("userid", "per_indexed")


def assembled_inputs(w: DataFrame) -> DataFrame:
    """24 slots: click count, ten click deciles, twelve cate_lv1 order shares, order count."""
    slots = F.concat(F.array(F.col("category_click_count").cast("double")),
                     F.col("category_click_per"),
                     map_slots("category_order_rate", LV1_SLOTS),
                     F.array(F.col("category_order_count").cast("double")))
    return w.select("userid", dense_vector(slots).alias("features"))


def assemble_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 24-slot feature vector per profile user."""
    return assembled_inputs(profile_features(spark, data_dir))


def encode_apply_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit profile indexers on users registered before 2026, save, reload, apply to all.

    Null and values unseen in the fit get the reserved last index.
    """
    profile = read_table(spark, data_dir, "user_profile")
    older = profile.where(F.col("reg_time") < F.lit(FIT_BEFORE).cast("timestamp_ntz"))
    model = Pipeline(stages=[frequency_indexer(PROFILE_CATEGORIES, PROFILE_INDEXES)]).fit(older)
    path = work_path(spark, "encoders", "profile_indexers")
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(profile).select("userid", *PROFILE_INDEXES)


def vector_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted sparse sample vectors as JSON lines and read them back with a vector schema."""
    path = work_path(spark, "exports", f"sample_vectors_{run_id()}")
    sparse_text_vectors(spark, data_dir).write.mode("overwrite").json(path)
    schema = T.StructType([T.StructField("sample_id", T.LongType()),
                           T.StructField("features", VectorUDT())])
    return spark.read.schema(schema).json(path)


# The Encode job.

def dictionary_slots(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Widths of the category and top-level category rate vectors: the feature dictionary's rows of each block."""
    blocks = {r["block"]: r["count"] for r in read_table(spark, data_dir, "feature_dict").groupBy("block").count().collect()}
    return blocks.get("category_click_rate", 0), blocks.get("category_order_rate", 0)


def observed_slots(wide: DataFrame) -> tuple[int, int]:
    """Widths that hold every category found in the wide table."""
    largest = [F.max(F.array_max(F.map_keys(name))) for name in ("category_click_rate", "category_order_rate")]
    return tuple(1 + max(-1, -1 if key is None else key) for key in wide.agg(*largest).first())


def _beyond(rates: str, slots: int):
    return F.exists(F.map_keys(rates), lambda key: key >= slots)


def encode_prepare(w: DataFrame, category_slots: int, lv1_slots: int) -> DataFrame:
    """Conversions with nothing to fit: numeric age, decile arrays and rate maps as vectors.

    ``beyond`` marks users with a category that has no slot.
    """
    return w.select(
        "userid", "sex", "ip_area", "client_id",
        F.col("category_click_count").cast("double").alias("click_count"),
        decimal_text_to_double("age").alias("age_num"),
        F.col("category_order_sum").cast("double").alias("order_count"),
        dense_vector(F.col("category_click_per")).alias("click_per_vec"),
        dense_vector(F.col("category_order_per")).alias("order_per_vec"),
        map_to_sparse_vector("category_click_rate", category_slots).alias("click_rate_vec"),
        map_to_sparse_vector("category_order_rate", lv1_slots).alias("order_rate_vec"),
        F.coalesce(_beyond("category_click_rate", category_slots) | _beyond("category_order_rate", lv1_slots),
                   F.lit(False)).alias("beyond"))


def encode_pipeline() -> Pipeline:
    """Ten blocks in order: sex, area, client one-hot; click-count, age and order-count
    bucket one-hot (slots by bucket frequency); indexed click and order deciles; click
    and order rate vectors."""
    bucket_idx = [f"{b}_idx" for b in BUCKETS]
    return Pipeline(stages=[
        frequency_indexer(PROFILE_CATEGORIES, PROFILE_INDEXES),
        one_hot(PROFILE_INDEXES, ["sex_vec", "ip_area_vec", "client_vec"]),
        bucketizer(BUCKET_INPUTS, BUCKETS, BUCKET_SPLITS),
        frequency_indexer(BUCKETS, bucket_idx),
        one_hot(bucket_idx, ["click_bucket_vec", "age_bucket_vec", "order_bucket_vec"]),
        vector_indexer("click_per_vec", "click_per_idx", 100),
        vector_indexer("order_per_vec", "order_per_idx", 50),
        assembler(["sex_vec", "ip_area_vec", "client_vec", "click_bucket_vec", "age_bucket_vec",
                   "order_bucket_vec", "click_per_idx", "order_per_idx", "click_rate_vec",
                   "order_rate_vec"], "features"),
    ])


SLOTS_SCHEMA = "category_slots int, lv1_slots int"
VECTOR_SCHEMA = T.StructType([T.StructField("userid", T.StringType()), T.StructField("features", VectorUDT())])


def run_encode_job(wide: DataFrame, model_path: str, output_path: str, slots: tuple[int, int] | None = None) -> DataFrame:
    """Fit the encoders on the wide table, save them, and write (userid, features).

    ``slots`` are the widths of the two rate vectors, by default wide enough for
    every category in the table; they are saved beside the encoders. Categories
    without a slot stop the job; category -1 (unknown) never has one.

    The prepared table is persisted while the stages fit (each fit is its own
    pass) and while the vectors are written, so the wide table is computed
    once. The output is JSON lines, replacing an older copy; it is returned
    read back with an explicit vector schema.
    """
    slots = slots or observed_slots(wide)
    prepared = encode_prepare(wide, *slots).persist()
    try:
        if lost := prepared.where("beyond").count():
            raise ValueError(f"{lost} users have categories beyond the {slots} slots; extend the feature dictionary")
        model = encode_pipeline().fit(prepared)
        model.write().overwrite().save(model_path)
        wide.sparkSession.createDataFrame([slots], SLOTS_SCHEMA).write.mode("overwrite").json(f"{model_path}_slots")
        PipelineModel.load(model_path).transform(prepared).select("userid", "features") \
            .write.mode("overwrite").json(output_path)
    finally:
        prepared.unpersist()
    return wide.sparkSession.read.schema(VECTOR_SCHEMA).json(output_path)


def apply_saved_encoders(wide: DataFrame, model_path: str) -> DataFrame:
    """(userid, features) from the saved encoders, without refitting.

    Vectors keep the widths of the fit. Categories that came later have no slot;
    the log says how many users have one, as that is the time to refit.
    """
    slots = wide.sparkSession.read.schema(SLOTS_SCHEMA).json(f"{model_path}_slots").first()
    prepared = encode_prepare(wide, *slots)
    if new := prepared.where("beyond").count():
        log.warning("%d users have categories that are newer than the encoders", new)
    return PipelineModel.load(model_path).transform(prepared).select("userid", "features")


def encode_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Encode job over the shop's wide per-user table."""
    return run_encode_job(profile_features(spark, data_dir), work_path(spark, "encoders", "encode_job"),
                          work_path(spark, "exports", f"user_vectors_{run_id()}"), dictionary_slots(spark, data_dir))


def encode_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the Encode job's saved encoders to the wide table without refitting.

    This is the scoring-time half of the Encode job: vector slots keep the
    meaning they had when the encoders were fitted. The encoders are fitted
    and saved first only if none are saved yet.
    """
    path = work_path(spark, "encoders", "encode_job")
    if not path_exists(spark, path):
        encode_features_job(spark, data_dir)
    return apply_saved_encoders(profile_features(spark, data_dir), path)


# Reference SQL (DuckDB dialect, tables as views under their names).

PROFILE_INDEX_SQL = """
WITH s AS (SELECT sex AS v, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS i
           FROM user_profile WHERE sex IS NOT NULL GROUP BY sex),
a AS (SELECT ip_area AS v, row_number() OVER (ORDER BY count(*) DESC, ip_area) - 1 AS i
      FROM user_profile WHERE ip_area IS NOT NULL GROUP BY ip_area),
c AS (SELECT client_id AS v, row_number() OVER (ORDER BY count(*) DESC, client_id) - 1 AS i
      FROM user_profile WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT p.userid,
       coalesce(s.i, (SELECT count(*) FROM s))::DOUBLE AS sex_idx,
       coalesce(a.i, (SELECT count(*) FROM a))::DOUBLE AS ip_area_idx,
       coalesce(c.i, (SELECT count(*) FROM c))::DOUBLE AS client_idx
FROM user_profile p LEFT JOIN s ON s.v = p.sex LEFT JOIN a ON a.v = p.ip_area
LEFT JOIN c ON c.v = p.client_id
"""

_PROFILE_COUNTS = """
WITH r AS (SELECT userid, coalesce(sum(click), 0) AS cc, coalesce(sum(order_num), 0) AS oc
           FROM user_click_order
           WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31' AND category IS NOT NULL
           GROUP BY userid),
x AS (SELECT p.userid, coalesce(r.cc, 0)::DOUBLE AS cc, coalesce(r.oc, 0)::DOUBLE AS oc,
             CASE WHEN regexp_full_match(trim(p.age), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN trim(p.age)::DOUBLE END AS age
      FROM user_profile p LEFT JOIN r USING (userid))
"""

COUNT_BUCKETS_SQL = _PROFILE_COUNTS + """
SELECT userid,
  len(list_filter([0, 1, 5, 10, 15, 20, 30], lambda s: s <= cc))::DOUBLE AS click_bucket,
  CASE WHEN age IS NOT NULL THEN
    len(list_filter([0, 15, 20, 25, 28, 30, 32, 35, 38, 40, 45, 50, 60, 70], lambda s: s <= age))::DOUBLE
  END AS age_bucket,
  len(list_filter([0, 1, 3, 5, 7, 9], lambda s: s <= oc))::DOUBLE AS order_bucket
FROM x
"""

ENCODE_APPLY_SAVED_SQL = """
WITH f AS (SELECT * FROM user_profile WHERE reg_time < TIMESTAMP '2026-01-01'),
s AS (SELECT sex AS v, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS i
      FROM f WHERE sex IS NOT NULL GROUP BY sex),
a AS (SELECT ip_area AS v, row_number() OVER (ORDER BY count(*) DESC, ip_area) - 1 AS i
      FROM f WHERE ip_area IS NOT NULL GROUP BY ip_area),
c AS (SELECT client_id AS v, row_number() OVER (ORDER BY count(*) DESC, client_id) - 1 AS i
      FROM f WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT p.userid,
       coalesce(s.i, (SELECT count(*) FROM s))::DOUBLE AS sex_idx,
       coalesce(a.i, (SELECT count(*) FROM a))::DOUBLE AS ip_area_idx,
       coalesce(c.i, (SELECT count(*) FROM c))::DOUBLE AS client_idx
FROM user_profile p LEFT JOIN s ON s.v = p.sex LEFT JOIN a ON a.v = p.ip_area
LEFT JOIN c ON c.v = p.client_id
"""

# Vectors as their dense slot lists, for tests that compare vector values.
DENSE_TEXT_SLOTS_SQL = """
SELECT sample_id, list_transform(string_split(trim(features), ','), lambda x: trim(x)::DOUBLE) AS features,
       len(string_split(trim(features), ','))::INT AS size
FROM train_samples WHERE trim(features) <> '' AND strpos(features, ':') = 0
"""

ASSEMBLED_SLOTS_SQL = """
WITH r AS (SELECT * FROM user_click_order WHERE userid IS NOT NULL AND data_dt::DATE > DATE '2026-07-31'),
c AS (SELECT userid, category, coalesce(sum(click), 0) AS v FROM r WHERE category IS NOT NULL
      GROUP BY ALL),
cu AS (SELECT userid, sum(v) AS t, count(*) AS n, list_sort(list(v::DOUBLE)) AS s FROM c GROUP BY userid),
o AS (SELECT userid, cate_lv1, coalesce(sum(order_num), 0) AS v FROM r WHERE cate_lv1 IS NOT NULL
      GROUP BY ALL),
ou AS (SELECT userid, sum(v) AS t, map_from_entries(list({'k': cate_lv1, 'v': v})) AS m FROM o GROUP BY userid)
SELECT p.userid,
  [coalesce(cu.t, 0)::DOUBLE]
  || list_transform(range(1, 11), lambda k: CASE WHEN cu.n IS NULL THEN 0.0
                                               ELSE cu.s[((cu.n - 1) * k + 9) // 10 + 1] END)
  || list_transform(range(0, 12), lambda j: coalesce(CASE WHEN ou.t = 0 THEN ou.m[j]::DOUBLE
                                                        ELSE ou.m[j]::DOUBLE / ou.t END, 0.0))
  || [coalesce(ou.t, 0)::DOUBLE] AS features
FROM user_profile p LEFT JOIN cu USING (userid) LEFT JOIN ou USING (userid)
"""
