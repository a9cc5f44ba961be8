"""Histogram selection equals sorting all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.llm import exact_topk
from cellforge.llm.exact_topk import block_pairs, exact_top_k, in_blocks, nearest_embeddings


def brute_force(rows, k, is_query):
    usable = {}
    for i, vector in rows:
        if i is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = [math.floor(64 * x) for x in vector]
    found = set()
    for i, vector in usable.items():
        if is_query(i):
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), j) for j, other in usable.items()
                            if j != i and len(other) == len(vector))
            found |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)}
    return found


def check(spark, rows, k=5):
    table = spark.createDataFrame([(i, vector, 0) for i, vector in rows], "vec_id long, embedding array<float>, q int")
    got = [tuple(row) for row in exact_top_k(table, F.col("vec_id") % 2 == 0, k).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, k, lambda i: i % 2 == 0)


def test_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "BLOCK", 7)
    same = [(i, [0.5, 0.25]) for i in range(30)]
    odd = [(100, None), (101, []), (102, [None, 1.0]), (103, [float("nan"), 1.0]), (104, [float("inf"), 1.0]),
           (None, [1.0, 1.0]), (106, [0.0, 0.0]), (107, [-1.0, 0.5]), (108, [1.0]), (110, [2.0, 3.0, 4.0]), (0, [0.5, 0.25])]
    check(spark, same + odd)


def test_random_vectors(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "BLOCK", 20)
    rng = np.random.default_rng(3)
    check(spark, [(int(i), [float(x) for x in rng.normal(size=6).astype("f4") * 10.0 ** rng.integers(-1, 4)]) for i in range(90)])


def test_large_components_take_part(spark):
    rows = [(1, [2.0 ** 20, 3.0]), (2, [2.0 ** 22 + 1, -1.0]), (3, [0.25, 2.0 ** 24]), (4, [2.0 ** 48, 0.5]), (5, [0.0, 2.0 ** 45]), (6, [-0.3, 7.0])]
    check(spark, rows[:3] + rows[5:])
    check(spark, rows[3:])
    with pytest.raises(Exception, match="scale them down"):
        check(spark, [(2, [2.0 ** 40]), (4, [2.0 ** 40])])


def test_few_and_no_rows(spark):
    check(spark, [(0, [1.0]), (1, [2.0])])
    check(spark, [(0, [1.0])])
    check(spark, [])


def test_table(spark, small_corpus):
    rows = [tuple(row) for row in spark.read.parquet(f"{small_corpus}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(row) for row in nearest_embeddings(spark, small_corpus).collect()} == brute_force(rows, 20, lambda i: i % 20 == 0)


def test_vectors_do_not_pass_through_the_driver(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, q array<double>")
    candidates = in_blocks(rows, "candidate", 4, F.col("vec_id"), "vec_id", "q")
    pairs = block_pairs(rows.where("vec_id < 8"), candidates, 4, 2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == 8
