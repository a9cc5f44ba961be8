"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes each space as a marker and, with the vocabularies handled
here, no piece holds a marker after another character. So no piece crosses from
one marked word (a run of markers and the text up to the next run) into the
next, and a marked word has the same ids wherever it stands. Each task keeps a
table from marked word to its ids and decoded text, asks the library only for
words the table lacks, and joins the ids back by position.

The table belongs to one task: joining a corpus-wide table back would shuffle a
row per word occurrence, several times the size of the text itself.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellforge.llm.texts import map_texts, read_table, tokenizer_file

MARKER = "▁"
_BEFORE_SPACE_RUN = re.compile(r"(?<=[^ ])(?= )")


def marked_words(text: str) -> list[str]:
    """The text, with the space the library puts before it, cut before every run of spaces."""
    text = text.replace(MARKER, " ")
    if text[:1] == " " or "  " in text:
        return _BEFORE_SPACE_RUN.split(" " + text)
    return [" " + word for word in text.split(" ")]


class WordTable:
    """Ids (little-endian unsigned 32-bit) and decoded text of marked words, filled on demand.

    The table is emptied when its words outgrow ``max_chars``; words longer than
    ``long_word`` are segmented but not kept. Both only bound memory.
    """

    def __init__(self, model: bytes, max_chars: int = 6_000_000, long_word: int = 200):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("this vocabulary has pieces that cross a space marker")
        self.lone_marker = [self.library.piece_to_id(MARKER)]
        self.before = self.library.encode("a")
        self.known: dict[str, tuple[bytes, str]] = {}
        self.chars, self.max_chars, self.long_word = 0, max_chars, long_word

    def segment(self, words: list[str]) -> dict[str, tuple[bytes, str]]:
        """Ask the library. It adds a word's first space itself, and drops it when it decodes a text's start."""
        ids = [found or self.lone_marker for found in self.library.encode([word[1:] for word in words], num_threads=1)]
        decoded = self.library.decode([self.before + found for found in ids], num_threads=1)
        return {word: (array("I", found).tobytes(), text[1:]) for word, found, text in zip(words, ids, decoded)}

    def look_up(self, words: list[str]) -> list[tuple[bytes, str]]:
        values = list(map(self.known.get, words))
        if None in values:
            found = self.segment(list({word for word, value in zip(words, values) if value is None}))
            values = [value or found[word] for word, value in zip(words, values)]
            if self.chars > self.max_chars:
                self.known.clear()
                self.chars = 0
            kept = {word: value for word, value in found.items() if len(word) <= self.long_word}
            self.known.update(kept)
            self.chars += sum(map(len, kept))
        return values

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text between the begin and end ids, and the text that they decode to."""
        begin, end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        if not text:
            return begin + end, ""
        ids, decoded = zip(*self.look_up(marked_words(text)))
        return b"".join((begin, *ids, end)), "".join(decoded)[1:]


def encode_texts(docs: DataFrame, model: bytes, columns: Callable[[bytes, str], tuple], schema: str) -> DataFrame:
    """Encode every text; ``columns(ids, decoded)`` gives each row's added values, declared by ``schema``.

    One row per input row. A null text counts as empty: only the begin and end
    ids. Extra columns of ``docs`` are not read.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def rows_of():
        table = WordTable(model)

        def compute(texts: list[str]) -> dict[str, list]:
            values = [columns(*table.encode_and_decode(text)) for text in texts]
            return dict(zip(names, zip(*values))) if values else {name: [] for name in names}
        return compute

    return map_texts(docs, rows_of, schema)


def token_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: its ids, as binary of little-endian unsigned 32-bit integers, and the decoded text."""
    return encode_texts(docs, model, lambda ids, decoded: (ids, decoded), "ids binary, decoded string")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids and SHA-256 digests of the ids and of the decoded text."""
    return encode_texts(
        docs, model,
        lambda ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()),
        "n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the 32k piece vocabulary; digests let two runs be compared."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
