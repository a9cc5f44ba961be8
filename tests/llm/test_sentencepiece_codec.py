"""Word-table encoding equals the library's own encoding of the whole text."""

from __future__ import annotations

import hashlib
from array import array

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cellforge.llm.sentencepiece_codec import WordTable, encode_documents, token_ids

ODD_TEXTS = ["", " ", "   ", "a", " a", "a ", "a  b", "  two  runs   ", "\n", "a \n b", "▁", "a▁ b", " ▁b",
             "<s> </s> <unk> <0x41>", "日本 語　x", "é \U0001f600‍", "\x00 \x01", "x" * 5000, "word " * 3000, "\t\t tab"]


def whole_text(library, text):
    ids = library.encode(text, add_bos=True, add_eos=True)
    return array("I", ids).tobytes(), library.decode(ids)


def test_odd_texts_equal_the_library(piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    table = WordTable(piece_model, max_chars=20)
    for _ in range(2):
        for text in ODD_TEXTS:
            assert table.encode_and_decode(text) == whole_text(library, text), repr(text[:50])


def test_any_text_equals_the_library(piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    table = WordTable(piece_model)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n▁abé.<"), st.characters(exclude_categories=["Cs"])), max_size=40))
    def check(text):
        assert table.encode_and_decode(text) == whole_text(library, text)

    check()


def test_rows_nulls_and_repeats(spark, documents, piece_model):
    rows = token_ids(documents([(1, None), (2, "a b"), (2, "a b"), (None, "")]), piece_model).collect()
    assert sorted((row.doc_id or 0, len(row.ids) // 4, row.decoded) for row in rows) == [
        (0, 2, ""), (1, 2, ""), (2, 4, "a b"), (2, 4, "a b")]
    assert token_ids(documents([]), piece_model).count() == 0


def test_table_digests_equal_the_library(spark, small_corpus, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()}
    got = encode_documents(spark, small_corpus).collect()
    assert len(got) == len(texts)
    for row in got:
        ids, decoded = whole_text(library, texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
