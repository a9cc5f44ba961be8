"""The corpus operators' tests use the same session as the rest."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small_corpus(data_root):
    """Folder of the smallest tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with an extra column whose name could clash."""
    def build(rows):
        return spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, ids string")
    return build
