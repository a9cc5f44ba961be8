"""Threshold joins equal sorting all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.llm import hard_negatives as module
from cellforge.llm.hard_negatives import hard_negatives, within_reach


def brute_force(rows, every):
    usable = {}
    for i, vector, label in sorted((row for row in rows if row[0] is not None and row[1] and row[2] is not None
                                    and all(x is not None and math.isfinite(x) for x in row[1])), key=lambda row: (row[2], row[1]), reverse=True):
        usable[i] = label, [math.floor(256 * x) for x in vector]
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every == 0:
            ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in usable.items() if i != anchor and len(other) == len(vector))
            same = [row for row in ranked if usable[row[1]][0] == label][:5]
            for score, positive in same:
                near = [row for row in ranked if usable[row[1]][0] != label and -50 * score <= -100 * row[0] <= -95 * score][:3]
                found |= {(anchor, positive, rank, i, -score, -value) for rank, (value, i) in enumerate(near, 1)}
    return found


def check(spark, rows, every=5):
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, label int, q int")
    got = [tuple(row) for row in hard_negatives(table, F.col("vec_id") % every == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, every)


def clusters(n, dims=12, seed=2):
    """Random vectors around a few centres, some with the wrong label; ids from 1."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims)) * np.linspace(0.05, 1, dims)
    return [(i, [float(x) for x in centres[i % 6] + rng.normal(size=dims) * rng.choice([0.02, 0.3])], int(i % 6 if i % 7 else rng.integers(6))) for i in range(1, n + 1)]


def test_clusters(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 60)
    check(spark, clusters(400))


def test_ties_and_odd_rows(spark):
    same = [(i, [0.5, 0.25], i % 2) for i in range(20)] + [(i, [0.45, 0.2], i % 3) for i in range(20, 40)]
    odd = [(50, None, 1), (55, [], 1), (60, [None, 1.0], 1), (65, [float("nan"), 1.0], 1), (70, [float("inf"), 1.0], 1), (None, [1.0, 1.0], 1),
           (75, [0.0, 0.0], 1), (80, [-1.0, 0.5], 0), (85, [1.0], 1), (90, [2.0, 3.0], None), (5, [0.4, 0.25], 1), (95, [-3.0, -3.0], 7)]
    check(spark, same + odd)
    check(spark, same[:1])
    check(spark, [])


@pytest.mark.parametrize("part", [-0.5, 0.0, 0.3, 0.8, 0.97])
def test_no_pair_within_reach_is_dropped(part):
    vectors = np.floor(256 * np.array([row[1] for row in clusters(300, 30)]))
    queries = vectors[:40]
    thresholds = part * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    needed = np.flatnonzero((queries @ vectors.T >= thresholds[:, None]).any(0))
    found = within_reach(queries, vectors, thresholds)
    assert set(needed) <= set(found)
    assert part < 0.9 or len(found) < 200
