"""Exact half-up rounding and numeric text, against Python's Decimal on the exact binary value."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cellforge.functions.numbers import decimal_text_to_double, fixed_text, is_decimal_text


def _expected(x: float) -> str:
    if math.isnan(x) or math.isinf(x):
        return "NaN"
    q = Decimal(x).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return str(q) if q != 0 else "0.0000"


def test_fixed_text_rounds_the_exact_binary_value(spark):
    rnd = random.Random(11)
    values = [0.03125, 1.00005, -1.00005, 0.00625, 1.005, 2.5, 0.0, -0.0, 16.0, 1e7, 1234567.89995,
              float("nan"), float("inf"), float("-inf"), 1e-9, -4.99999e-5, 5e-5,
              0.12344999999999999, 0.031249999999999997, 1e17, -2.0 ** 60, 1e21]
    values += [k / 100000 for k in range(-3001, 3001, 2)]                 # ties at the fifth decimal
    values += [rnd.randint(-10**7, 10**7) / rnd.choice([32, 160, 320, 800, 1600, 3200, 80000])
               for _ in range(3000)]
    values += [rnd.uniform(-1e6, 1e6) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", fixed_text("x", 4).alias("t")).collect()
    bad = [(r.x, r.t, _expected(r.x)) for r in got if r.t != _expected(r.x)]
    assert not bad[:5]


def test_decimal_text(spark):
    # Made-up dwell texts: numbers with blanks and signs, and the non-numbers seen in logs.
    texts = ["37", " 37.5 ", "-2", "+.5", "5.", "", "-", "NaN", "Infinity", "1e3", "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(is_decimal_text("s").alias("ok"), decimal_text_to_double("s").alias("v")).collect()
    assert [r.v for r in rows] == [37.0, 37.5, -2.0, 0.5, 5.0, None, None, None, None, None, None, None]
    assert [r.ok for r in rows][:5] == [True] * 5 and not any(r.ok for r in rows[5:11])


def test_fixed_text_of_null_is_nan(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(fixed_text(F.col("x"), 4).alias("t")).first().t == "NaN"
