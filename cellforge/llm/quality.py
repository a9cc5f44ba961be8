"""Quality scores by nearest-neighbour voting in a latent semantic space.

A text has terms of two kinds. Runs of three character classes (letters, capitals,
digits, breaks, single punctuation marks, ...) and words that repeat the one before
say how it is written, in any language. Its words, hashed and weighted by how few
documents use them, say what it is about. A singular value decomposition of the
terms of a bounded sample of labelled documents gives the latent space. The sample's vectors go to every task; each document is
compared with all of them, in blocks, and its nearest neighbours vote with their
labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.texts import id_and_text, map_texts, read_table

#: At most so many labelled documents of each label are learnt from.
SAMPLE_PER_LABEL = 3000
DIMENSIONS = 48
NEIGHBOURS = 15
ACCEPT = 0.7
#: Documents whose similarities are worked out together.
BLOCK = 512

#: Characters that share a class; every other ASCII punctuation mark is "mark".
CLASSES = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
           "space": b" \t", "line": b"\r\n", "stop": b".,;:", "bar": b"|", "call": b"!?", "quote": b"'\"()-"}
N_CLASSES = len(CLASSES) + 3
FORM_TERMS = N_CLASSES ** 3 + 1
#: Words share so many terms, by hash.
WORD_TERMS = 2048
TERMS = FORM_TERMS + WORD_TERMS
#: The weight of an average word against that of a form term.
WORD_WEIGHT = 0.5


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES), dtype="i4")
    table[:32] = len(CLASSES) + 1
    table[128:] = len(CLASSES) + 2
    for number, characters in enumerate(CLASSES.values()):
        table[list(characters)] = number
    return table


CLASS_OF = _class_table()

#: A random number for each byte of a word, equal for a letter and its capital; 0 for bytes between words.
LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype="u8")
LETTERS[list(CLASSES["upper"])] = LETTERS[list(CLASSES["lower"])]
LETTERS[[byte for byte in range(128) if not chr(byte).isalpha()]] = 0
#: Odd factors for a byte's place in its word; later places share the last one.
PLACES = np.random.default_rng(2).integers(0, 1 << 63, 32, dtype="u8") | np.uint64(1)


def word_terms(text: np.ndarray) -> np.ndarray:
    """The term of each word in UTF-8 bytes; a word is a run of letters and non-ASCII characters."""
    letters = LETTERS[text]
    edges = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts
    inside = np.flatnonzero(letters)
    first = np.cumsum(ends - starts) - (ends - starts)
    place = np.arange(len(inside)) - np.repeat(first, ends - starts)
    hashes = np.add.reduceat(letters[inside] * PLACES[np.minimum(place, len(PLACES) - 1)], first)
    return (hashes >> np.uint64(40)).astype("i8") % WORD_TERMS


def term_counts(text: str) -> np.ndarray:
    """How often each term occurs in the whole text."""
    characters = np.frombuffer(text.encode(), dtype="u1")
    classes = CLASS_OF[characters]
    runs = (classes[:-2] * N_CLASSES + classes[1:-1]) * N_CLASSES + classes[2:]
    form = np.bincount(runs, minlength=FORM_TERMS).astype("f4")
    words = text.split()
    form[-1] = 3 * sum(map(str.__eq__, words, words[1:]))
    return np.concatenate([form, np.bincount(word_terms(characters), minlength=WORD_TERMS).astype("f4")])


def term_shares(texts: list[str]) -> np.ndarray:
    """A row per text: square roots of the terms' shares among those of their kind, so that long and short texts compare."""
    counts = np.stack([term_counts(text) for text in texts])
    for kind in (counts[:, :FORM_TERMS], counts[:, FORM_TERMS:]):
        kind /= np.maximum(kind.sum(1, keepdims=True), 1)
    return np.sqrt(counts)


def term_weights(documents_with: np.ndarray, documents: int) -> np.ndarray:
    """1 for terms of form; for words the more, the fewer documents have them."""
    rarity = np.log((documents + 1) / (documents_with[FORM_TERMS:] + 1))
    return np.concatenate([np.ones(FORM_TERMS), WORD_WEIGHT * rarity / max(rarity.mean(), 1e-9)]).astype("f4")


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """A fitted model: the latent space, and the sample's unit vectors with their labels in it."""

    weights: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: list[str] | pa.ChunkedArray, labels: list[int], dimensions: int = DIMENSIONS) -> NeighbourVote:
        """Without any labelled text, every score is one half. Terms are worked out in blocks, more than once, to save memory."""
        def blocks() -> Iterator[list[str]]:
            for start in range(0, len(texts), BLOCK):
                block = texts[start:start + BLOCK]
                yield block if isinstance(block, list) else block.to_pylist()

        weights = term_weights(sum(((term_shares(block) > 0).sum(0) for block in blocks()), np.zeros(TERMS)), len(texts))
        centre, moments = np.zeros(TERMS, "f4"), np.zeros((TERMS, TERMS), "f4")
        for block in blocks():
            terms = term_shares(block) * weights
            centre += terms.sum(0) / len(texts)
            moments += terms.T @ terms
        for row, value in zip(moments, centre):
            row -= len(texts) * (value * centre)
        axes = np.random.default_rng(0).normal(size=(TERMS, dimensions)).astype("f4")
        for _ in range(20):  # orthogonal iteration: the axes turn to those of the largest singular values
            axes = np.linalg.qr(moments @ axes)[0]
        model = cls(weights, centre, axes, np.zeros((0, dimensions), "f4"), np.array(labels, dtype="f4"))
        model.vectors = np.concatenate([model.vectors, *map(model.latent, blocks())])
        return model

    def latent(self, texts: list[str]) -> np.ndarray:
        """The texts' unit vectors in the latent space."""
        return unit_rows((term_shares(texts) * self.weights - self.centre) @ self.axes)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The weighted share of label 1 among each text's neighbours, drawn slightly to one half."""
        found = [np.zeros(0)]
        for start in range(0, len(texts), BLOCK):
            cosines = self.latent(texts[start:start + BLOCK]) @ self.vectors.T
            nearest = np.argpartition(-cosines, NEIGHBOURS, axis=1)[:, :NEIGHBOURS] if len(self.labels) > NEIGHBOURS \
                else np.broadcast_to(np.arange(len(self.labels)), cosines.shape)
            weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype("f8") ** 4
            votes = (weights * self.labels[nearest]).sum(1)
            found.append((votes + 0.005) / (weights.sum(1) + 0.01))
        return np.concatenate(found)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> NeighbourVote:
    """Fit on at most ``per_label`` documents of each label, those with the smallest hashed ids.

    ``labels`` has doc_id and quality (0 or 1); other values and unknown documents are left out.
    """
    chosen = None
    for label in (0, 1):
        first = labels.where(F.col("quality") == label).select("doc_id", "quality").distinct().orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = first if chosen is None else chosen.union(first)
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return NeighbourVote.fit(rows["text"], rows["quality"].to_pylist())


def quality_scores(docs: DataFrame, model: NeighbourVote, keep: Sequence[str] = ("doc_id",), score: str = "score") -> DataFrame:
    """Per document: the columns ``keep`` and one named ``score``, from 0 to 1, higher for better text. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: lambda texts: {score: shared.value.scores(texts)}, f"{score} double", keep)


def held_out() -> Column:
    """Whether a document's label is kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = quality_scores(docs, fit_quality(docs, labels.where(~held_out())))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
