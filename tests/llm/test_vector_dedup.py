"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellforge.llm import vector_dedup
from cellforge.llm.vector_dedup import near_duplicate_embeddings, near_duplicate_vectors


def brute_force(rows, similarity=0.95):
    usable = [(i, np.array(v, "f4").astype("f8")) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = {i: [] for i, _ in rows}
    for number, (i, a) in enumerate(usable):
        for j, b in usable[number + 1:]:
            if len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= similarity:
                links[i].append(j)
                links[j].append(i)
    result = {}
    for i in sorted(links, key=lambda i: (i is None, i)):
        if i not in result:
            seen, todo = {i}, [i]
            while todo:
                new = set(links[todo.pop()]) - seen
                seen |= new
                todo += new
            result |= {j: (len(links[j]), i, i == j) for j in seen}
    return result


def result(df):
    return {row.vec_id: (row.n_links, row.component_id, row.kept) for row in df.collect()}


def table(spark, rows):
    return spark.createDataFrame([(i, vector, 0) for i, vector in rows], "vec_id long, embedding array<float>, node int")


def test_clusters_pairs_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "GROUP", 12)
    monkeypatch.setattr(vector_dedup, "BLOCK", 25)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 24))
    vectors = [*centres, *(centres[:60] + rng.normal(size=(60, 24)) * 0.1), *(centres[7] + rng.normal(size=(90, 24)) * 0.12)]
    vectors += vectors[:5] + [3 * vectors[9]]
    order = rng.permutation(len(vectors))
    rows = [(int(i), [float(x) for x in vector]) for i, vector in zip(order, vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 24), (903, [None, 1.0]), (904, [float("nan"), 1.0]), (905, [1.0, 2.0]), (906, [1e-30, 2e-30])]
    assert result(near_duplicate_vectors(table(spark, rows))) == brute_force(rows)


def test_pairs_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PLANE_SETS", 4)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(400, 48))
    vectors = [*centres, *(centres[:150] + rng.normal(size=(150, 48)) * 0.28), *(centres[399] + rng.normal(size=(300, 48)) * 0.1)]
    rows = [(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)]
    assert result(near_duplicate_vectors(table(spark, rows), k=3)) == brute_force(rows)


def test_missing_links_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SEARCHES", 2)
    monkeypatch.setattr(vector_dedup, "audited_recall", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="still missing"):
        near_duplicate_vectors(table(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])]))


def test_small_tables(spark):
    assert near_duplicate_vectors(table(spark, [])).count() == 0
    rows = near_duplicate_vectors(table(spark, [(1, [1.0]), (1, [1.0]), (None, [1.0]), (None, None)])).collect()
    assert sorted((row.vec_id or 0, row.component_id or 0, row.kept) for row in rows) == [(0, 0, True)] * 2 + [(1, 1, True)] * 2


def test_table(spark, small_corpus):
    rows = [tuple(row) for row in spark.read.parquet(f"{small_corpus}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert result(near_duplicate_embeddings(spark, small_corpus)) == brute_force(rows)
