"""The spec-driven Encode job: slot order, the null slot, checks before reading, saved encoders."""

from __future__ import annotations

import json
import os

import pytest

from oracle import assert_same, duck
from cellforge.plans.spec_encoding import CUSTOMER_VECTORS_SQL, EncodeSpec, encode_with_saved, run_spec_encode_job, spec_encode_job

SPEC = """
[Encode]
    table = "made_up_rows"
    id = "k"
    [[Encode.block]]
        column = "x"
        encoding = "bucket"
        splits = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    [[Encode.block]]
        column = "a b"
"""
# Made-up rows: ties, buckets with two digits, null and NaN.
ROWS = [(1, 10.0, "é"), (2, 2.0, "b"), (3, float("nan"), None), (4, -7.5, "b"), (5, None, "B"), (6, 1.99, "B")]


def test_customers_match_reference_sql(spark, sf001):
    vectors = spec_encode_job(spark, sf001)
    assert_same(vectors, duck(sf001), CUSTOMER_VECTORS_SQL)
    assert {sum(row.features.toArray()) for row in vectors.collect()} == {4.0}


def test_slots_and_saved_encoders(spark, tmp_path):
    table = spark.createDataFrame(ROWS, "k long, x double, `a b` string")
    table.createOrReplaceTempView("made_up_rows")
    model, output = str(tmp_path / "model"), str(tmp_path / "out")
    spec = EncodeSpec.from_toml(SPEC)
    got = {row.k: list(row.features.toArray()) for row in run_spec_encode_job(spark, spec, model, output).collect()}
    # Buckets 0, 2, 3 and 11 occur once each, so the lower one comes first; B and b tie, in byte order.
    slots = {1: (3, 7), 2: (2, 6), 3: (4, 8), 4: (0, 6), 5: (4, 5), 6: (1, 5)}
    assert got == {k: [float(i in pair) for i in range(9)] for k, pair in slots.items()}
    new = spark.createDataFrame([(9, 4.5, "new"), (8, 0.5, "b")], "k long, x double, `a b` string")
    assert {row.k: set(row.features.indices) for row in encode_with_saved(new, model, "k").collect()} == {9: {4, 8}, 8: {4, 6}}

    table.limit(0).createOrReplaceTempView("made_up_rows")
    assert run_spec_encode_job(spark, spec, model, output).count() == 0


def test_another_table_needs_only_another_spec(spark, tmp_path):
    spark.createDataFrame([("u", True), ("v", None)], "name string, flag boolean").createOrReplaceTempView("made_up_flags")
    spec = EncodeSpec.from_toml('[Encode]\ntable = "made_up_flags"\nid = "name"\n[[Encode.block]]\ncolumn = "flag"\n')
    vectors = run_spec_encode_job(spark, spec, str(tmp_path / "model"), str(tmp_path / "out"))
    assert {row.name: list(row.features.toArray()) for row in vectors.collect()} == {"u": [1.0, 0.0], "v": [0.0, 1.0]}
    assert {json.loads(line.value)["name"] for line in spark.read.text(str(tmp_path / "out")).collect()} == {"u", "v"}


@pytest.mark.parametrize("old, new, message", [
    ('column = "x"', 'column = "nowhere"', "no column nowhere"), ('column = "x"', 'column = "a b"', "need a number"),
    ('id = "k"', 'id = "key"', "no column key"), ("[0, 1, 2,", "[0, 2, 1,", "ascending"), ('"bucket"', '"hash"', "unknown encoding"),
    ("splits =", "split =", "unknown keys"), ('"bucket"', '"value"', "only buckets")])
def test_bad_specs_are_rejected_before_encoding(spark, tmp_path, old, new, message):
    spark.createDataFrame(ROWS, "k long, x double, `a b` string").createOrReplaceTempView("made_up_rows")
    with pytest.raises(ValueError, match=message):
        run_spec_encode_job(spark, EncodeSpec.from_toml(SPEC.replace(old, new)), str(tmp_path / "model"), str(tmp_path / "out"))
    assert not os.listdir(tmp_path)
