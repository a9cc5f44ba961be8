"""Pack tokenised documents into fixed-length training sequences with little padding.

Best-two-fit: a sequence is filled greedily, longest fitting document first. If
a gap is left, its smallest document is taken out and the two unpacked documents
that together fill the widened gap best go in, when they fill it better.

Documents of one length are interchangeable, so the packing is worked out on the
number of documents of each length: at most ``capacity`` counts, whatever the
corpus size. Each recipe (a multiset of lengths) is used as often as the counts
allow. Documents then find their place by their rank among documents of the same
length, which Spark computes in salted groups.
"""

from __future__ import annotations

import base64
import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cellforge.llm.durable import durable
from cellforge.llm.texts import id_and_text, read_table, tokenizer_file

CAPACITY = 2048
END_OF_DOCUMENT = 0

#: How byte-level BPE vocabularies of this family cut text before merging bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOT_SCHEMA = T.StructType([T.StructField(name, T.LongType(), False) for name in
                            ("length", "first_rank", "end_rank", "times", "first_sequence", "first_offset")])


def byte_encoder(ranks: bytes, vocabulary: bytes):
    """A function from text to ids of a byte-level BPE vocabulary, given as rank lines and as JSON.

    The rank form is several times faster and has the same ids. Texts that hold a
    special token, which becomes a single id, go through the JSON form, and so do
    texts that the pattern engine gives up on (millions of blanks in a row).
    """
    import numpy as np
    import tiktoken
    import tokenizers

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=merges, special_tokens={})
    steady = tokenizers.Tokenizer.from_str(vocabulary.decode())
    special = [token.content for token in steady.get_added_tokens_decoder().values()]

    def encode(text: str):
        if not any(token in text for token in special):
            try:
                return fast.encode_to_numpy(text)
            except ValueError:
                pass
        return np.array(steady.encode(text, add_special_tokens=False).ids, dtype="u4")
    return encode


def token_pieces(docs: DataFrame, ranks: bytes, vocabulary: bytes, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise each document, end it with id 0, and cut it into pieces of at most ``capacity`` ids.

    Only longer documents are cut; all their pieces are full except perhaps the
    first. A null or empty text is the end id alone. ``with_ids`` adds the ids
    as binary of little-endian unsigned 32-bit integers.
    """
    schema = PIECE_FIELDS + (", ids binary" if with_ids else "")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encode = byte_encoder(ranks, vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text), END_OF_DOCUMENT).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    content = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(content), content))
                    start, end = end, end + capacity
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())[:len(names)])], names)

    return id_and_text(docs).mapInArrow(run, schema)


def best_two(available: list[int], left: Counter, low: int, high: int) -> tuple[int, int] | None:
    """The two unused lengths with the largest sum above ``low`` and up to ``high``."""
    best, found = low, None
    i, j = 0, bisect.bisect_left(available, high) - 1
    while i <= j:
        small, large = available[i], available[j]
        if small + large > high:
            j -= 1
            continue
        if small + large > best and (i < j or left[small] > 1):
            best, found = small + large, (large, small)
        i += 1
    return found


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Recipes for all documents: (length to number of documents in a sequence, number of such sequences).

    Each recipe is repeated until one of its lengths runs short, so there are at
    most a few per length.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    available, recipes = sorted(left), []

    def take(recipe: Counter, length: int, n: int) -> None:
        recipe[length] += n
        left[length] -= n
        if left[length] == 0:
            available.pop(bisect.bisect_left(available, length))

    while available:
        recipe: Counter = Counter()
        gap = capacity
        while (at := bisect.bisect_right(available, gap)) > 0:
            length = available[at - 1]
            n = min(left[length], gap // length)
            take(recipe, length, n)
            gap -= n * length
        smallest = min(recipe)
        if gap and (pair := best_two(available, left, smallest, gap + smallest)):
            for length in pair:
                take(recipe, length, 1)
            recipe[smallest] -= 1
            if left[smallest] == 0:
                bisect.insort(available, smallest)
            left[smallest] += 1
        recipe = +recipe
        more = min(left[length] // n for length, n in recipe.items())
        if more:
            for length, n in recipe.items():
                take(Counter(), length, n * more)
        recipes.append((dict(recipe), 1 + more))
    return recipes


def slots_of(recipes: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """Which ranks of each length go to which sequences and offsets, as rows of SLOT_SCHEMA."""
    slots, next_rank, next_sequence = [], Counter(), 0
    for recipe, times in recipes:
        offset = 0
        for length, n in sorted(recipe.items(), reverse=True):
            first = next_rank[length]
            next_rank[length] += n * times
            slots.append((length, first, next_rank[length], times, next_sequence, offset))
            offset += n * length
        next_sequence += times
    return slots


def ranked_by_length(pieces: DataFrame, group_rows: int = 100_000) -> DataFrame:
    """Add ``rank``, from 0, among pieces of the same length, without gathering a length in one task.

    Pieces of a length are dealt into shares by a hash of their id; a piece's
    rank is its place in its share plus the sizes of the shares before it.
    """
    longest = pieces.groupBy("length").count().agg(F.max("count")).first()[0] or 0
    shares = 1 + longest // group_rows
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = (dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("before", F.sum("rows").over(Window.partitionBy("length").orderBy("share")) - F.col("rows"))
              .drop("rows"))
    place = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    return (dealt.withColumn("place", place).join(before, ["length", "share"])
            .withColumn("rank", F.col("before") + F.col("place") - 1).drop("share", "place", "before"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of known ``length`` (1 to ``capacity``).

    ``pieces`` needs doc_id, piece and length and is read several times, so pass
    stored rows. Within a sequence offsets leave no gaps.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(slots_of(pack_lengths(counts, capacity)), SLOT_SCHEMA)
    ranked, slot = ranked_by_length(pieces).alias("piece"), F.broadcast(slots).alias("slot")
    turn = F.col("rank") - F.col("first_rank")
    return (ranked.join(slot, (F.col("piece.length") == F.col("slot.length")) & (F.col("rank") >= F.col("first_rank"))
                        & (F.col("rank") < F.col("end_rank")))
            .select(*(f"piece.{name}" for name in pieces.columns),
                    (F.col("first_sequence") + turn % F.col("times")).alias("sequence_id"),
                    (F.col("first_offset") + F.floor(turn / F.col("times")) * F.col("piece.length")).alias("offset")))


def packed_ids(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ids of each, from packed pieces that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))


def pack_corpus(docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` with the 50k byte-level vocabulary and place every piece in a sequence."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken", folder),
                          tokenizer_file("byte_bpe_50k.json", folder), capacity)
    return pack_pieces(durable(pieces), capacity)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids for pre-training."""
    return pack_corpus(read_table(spark, data_dir, "documents"))
