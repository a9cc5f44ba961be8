"""Neighbour voting: held-out accuracy, exact neighbours and odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np

from cellforge.llm.quality import NEIGHBOURS, NeighbourVote, fit_quality, quality_scores, score_documents, term_shares, unit_rows, word_terms


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = {row.doc_id: row for row in score_documents(spark, folder).collect()}
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, row in rows.items())
    tested = [(rows[i].predicted, label) for i, label in labels.items() if rows[i].held_out]
    assert sum(predicted == label for predicted, label in tested) / len(tested) > 0.97
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows.values())


def test_votes_equal_a_plain_search():
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("ab C.|!\n7é"), 60)) for _ in range(80)]
    labels = [int(label) for label in rng.integers(0, 2, 80)]
    model = NeighbourVote.fit(texts, labels, dimensions=8)
    for text, score in zip(texts[:20], model.scores(texts[:20])):
        latent = unit_rows((term_shares([text]) * model.weights - model.centre) @ model.axes)[0]
        nearest = sorted(zip(model.vectors @ latent, labels), reverse=True)[:NEIGHBOURS]
        votes = [(max(float(cosine), 0) ** 4, label) for cosine, label in nearest]
        assert abs(score - (sum(w * y for w, y in votes) + 0.005) / (sum(w for w, _ in votes) + 0.01)) < 1e-3


def test_words_alone_can_decide():
    """Made-up texts of one form: five-letter words and full stops. Only their wording differs."""
    rng = np.random.default_rng(5)
    wording = [["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(150)] for _ in range(2)]

    def texts(label, count):
        return [". ".join(" ".join(rng.choice(wording[label], 8)) for _ in range(6)) for _ in range(count)]
    model = NeighbourVote.fit(texts(0, 100) + texts(1, 100), [0] * 100 + [1] * 100)
    assert model.scores(texts(0, 30)).max() < 0.5 < model.scores(texts(1, 30)).min()


def test_words_are_hashed_whole_and_without_case():
    def terms(text):
        return word_terms(np.frombuffer(text.encode(), dtype="u1")).tolist()
    one, two, other = terms("Größe"), terms("  größe, GRößE! "), terms("eßörg größen a")
    assert two == one * 2 and len(other) == 3 and one[0] not in other
    assert terms("") == terms("12 .. 3") == []


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "A fine text."), (3, "A fine text."), (None, "x" * 300_000)])
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, 1), (9, 1), (None, 0), (2, None)], "doc_id long, quality int")
    rows = quality_scores(docs, fit_quality(docs, labels)).collect()
    assert len(rows) == 5 and all(0 <= row.score <= 1 for row in rows)
    unlabelled = quality_scores(docs, fit_quality(docs, labels.limit(0))).collect()
    assert [row.score for row in unlabelled] == [0.5] * 5
    assert quality_scores(documents([]), fit_quality(docs, labels)).count() == 0
