"""The Generate job: from an event table and a spec, one feature dataset per calculator.

The spec is validated before anything is read. The source is scanned once for
all calculators (see ``cellforge.operators.calculator``); the per-entity
result is persisted while the calculators' datasets are written, so the scan
and both exchanges run once rather than once per calculator. Each dataset is
written as JSON lines to ``<output_root>/<keys>/<calculator>``, replacing a
previous dataset of that calculator.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.operators.calculator import calculator_view, compute_features
from cellforge.sources.tables import scan_catalog_table
from cellforge.spec import FeatureSpec


def dataset_path(output_root: str, spec: FeatureSpec, label: str) -> str:
    return f"{output_root.rstrip('/')}/{'_'.join(spec.keys)}/{label}"


def run_feature_job(spark: SparkSession, spec: FeatureSpec, output_root: str,
                    source: DataFrame | None = None) -> dict[str, str]:
    """Compute and write every calculator's dataset; returns label -> path.

    ``source`` defaults to the spec's catalog table (``[Group] db, table``).
    """
    spec.validate()
    if source is None:
        if not spec.table:
            raise ValueError("the spec names no table and no source was given")
        source = scan_catalog_table(spark, spec.table, spec.db)
    features = compute_features(source, spec).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {}
    try:
        for calc in spec.calculators:
            path = dataset_path(output_root, spec, calc.label)
            calculator_view(features, spec, calc.label).write.mode("overwrite").json(path)
            paths[calc.label] = path
    finally:
        features.unpersist()
    return paths


def _json_type(t: T.DataType, text_keys: bool = True) -> T.DataType:
    """The nullable form of a type; with ``text_keys`` map keys become text, as JSON has them."""
    if isinstance(t, T.MapType):
        key = T.StringType() if text_keys else t.keyType
        return T.MapType(key, _json_type(t.valueType, text_keys), True)
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_json_type(t.elementType, text_keys), True)
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _json_type(f.dataType, text_keys), True)
                             for f in t.fields])
    return t


def read_feature_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written feature dataset read back with an explicit, typed schema.

    JSON map keys are text, so maps are read with text keys and cast back.
    """
    raw = spark.read.schema(_json_type(schema)).json(path)
    return raw.select(*[F.col(f.name).cast(_json_type(f.dataType, text_keys=False)).alias(f.name)
                        for f in schema.fields])
