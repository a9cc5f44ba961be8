"""Packing: sound sequences, exact ids, and no worse than plain greedy filling."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cellforge.llm.packing import pack_corpus, pack_documents, pack_lengths, pack_pieces, packed_ids, token_pieces
from cellforge.llm.texts import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def used(recipes):
    total = Counter()
    for recipe, times in recipes:
        for length, n in recipe.items():
            total[length] += n * times
    return total


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 60), max_size=20))
def test_recipes_use_every_document_once_and_fit(counts):
    recipes = pack_lengths(counts, 40)
    assert used(recipes) == Counter({k: v for k, v in counts.items() if v})
    assert all(sum(length * n for length, n in recipe.items()) <= 40 for recipe, _ in recipes)
    assert len(recipes) <= 40 * 7


def test_two_documents_replace_the_smallest():
    # Greedy filling gives 6+3 and then 2+2, 9 of 10; taking out the 3 lets 2+2 fill the gap of 4.
    assert pack_lengths({6: 1, 3: 1, 2: 2}, 10)[0] == ({6: 1, 2: 2}, 1)


def test_many_documents_need_few_recipes():
    counts = {length: 10**9 + length for length in range(1, 2049)}
    recipes = pack_lengths(counts)
    total = sum(length * n for length, n in counts.items())
    assert used(recipes) == counts
    assert len(recipes) < 2048 * 11
    assert sum(times for _, times in recipes) <= 1.001 * total / 2048


def check_layout(rows, capacity):
    """Every sequence is filled from 0 without gaps and fits."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_are_packed_whole(spark, small_corpus, tokenizer):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()}
    rows = pack_documents(spark, small_corpus).collect()
    ids = {i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4") for i, text in texts.items()}
    assert check_layout(rows, 2048) <= 1.05 * sum(map(len, ids.values())) / 2048 + 1
    pieces = defaultdict(list)
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes())
        pieces[row.doc_id].append((row.piece, row.start, row.length))
    assert set(pieces) == set(texts)
    for doc_id, parts in pieces.items():
        parts.sort()
        assert [part[0] for part in parts] == list(range(len(parts)))
        assert sum(part[2] for part in parts) == len(ids[doc_id])
        assert all(part[2] == 2048 for part in parts[1:])


def test_sequences_hold_the_ids(spark, documents, tokenizer):
    docs = documents([(1, None), (2, "one two " * 30), (2, "one two " * 30), (3, "<|endoftext|>"), (None, "")])
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json")
    packed = pack_pieces(token_pieces(docs, *files, capacity=32, with_ids=True), 32)
    assert check_layout(packed.collect(), 32) == packed_ids(packed).count()
    got = sum((Counter(np.frombuffer(row.ids, "<u4").tolist()) for row in packed_ids(packed).collect()), Counter())
    want = Counter()
    for row in docs.collect():
        want.update([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0])
    assert got == want


def test_blanks_beyond_the_fast_pattern(spark, documents, tokenizer):
    text = "\n" * 2_000_000 + "x"
    rows = pack_corpus(documents([(1, text)])).collect()
    assert sum(row.length for row in rows) == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1


def test_empty_table(documents):
    assert pack_corpus(documents([])).count() == 0
