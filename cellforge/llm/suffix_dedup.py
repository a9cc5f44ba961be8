"""Remove long passages that occur more than once, in exact bytes.

A byte goes if some string of ``length`` bytes that covers it also starts anywhere
else in the corpus. Finding those strings means sorting the suffixes of all texts;
only their first ``length`` bytes matter. The work is done one suffix bucket at a time:

1. A cover sample of positions is chosen by content: in every ``length`` bytes, the
   position whose next bytes, half as many, hash lowest. Like a difference cover, it
   guarantees that two equal strings have sample positions at the same distance
   from their starts; but the distance follows from the text, so that a suffix
   needs the rank of one sample position, not of one for every partner.
2. Suffixes with equal text at their sample position share a bucket. The stretch
   of text behind neighbouring suffixes of a bucket is counted by hash first: most
   stretches occur once and are done, as are those that recur as a whole.
3. Only in buckets where stretches differ is text compared. Sample positions are
   ranked by the text after them; suffixes are then told apart by the few bytes
   before the sample position, and ties by its rank.

Buckets of widespread passages are never gathered: the strings at their starts are
counted by hash, so no task has to hold every document that quotes one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.durable import durable
from cellforge.llm.few import free_name, join_few, split_by_id
from cellforge.llm.shingles import mixed, powers
from cellforge.llm.texts import few_rows, id_and_text, read_table

LENGTH = 400
#: Runs of starts are numbered with their size in eight bits.
LONGEST = 510
#: Buckets with more different stretches than this are counted start by start, not gathered.
LARGE_BUCKET = 4000
#: Bytes of text worked on at once; a longer single text is worked on alone.
CHUNK = 1_000_000


def sample_and_reach(length: int) -> tuple[int, int]:
    """Bytes that decide a sample position, and the number of starts that can share one."""
    return length // 2, length - length // 2 + 1


class Hashes:
    """Hashes of any stretch of some bytes, from one pass over them."""

    def __init__(self, data: bytes):
        factors, self.inverses = powers(1 << max(20, (len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype="u8")
        np.cumsum((np.frombuffer(data, dtype="u1").astype("u8") + np.uint64(1)) * factors[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each position, the least of the ``reach`` values from it on."""
    blocks = np.full(-(-(len(values) + reach) // reach) * reach, np.iinfo("u8").max, dtype="u8")
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, reach)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:len(values)], from_start[reach - 1:reach - 1 + len(values)])


def sampled_stretches(texts: list[bytes], length: int) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts that share a sample position: text number, first start, last start and sample position.

    Positions count from the beginning of all texts together.
    """
    sample, reach = sample_and_reach(length)
    data = b"".join(texts)
    hashes = Hashes(data)
    lengths = np.array([len(text) for text in texts], dtype="i8")
    offsets = np.cumsum(lengths) - lengths
    n_starts = np.maximum(lengths - length + 1, 0)
    text_of = np.repeat(np.arange(len(texts)), n_starts)
    starts = np.arange(n_starts.sum()) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts) + np.repeat(offsets, n_starts)
    if not len(starts):
        nothing = np.zeros(0, dtype="i8")
        return hashes, nothing, nothing, nothing, nothing
    place_bits = np.uint64(len(data).bit_length())
    places = np.arange(len(data) - sample + 1)
    ranked = hashes.of(places, places + sample) >> place_bits << place_bits | places.astype("u8")
    chosen = (lowest_in_reach(ranked, reach)[starts] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype("i8")
    new = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (text_of[1:] != text_of[:-1]))))
    last = np.concatenate((new[1:], [len(starts)])) - 1
    return hashes, text_of[new], starts[new], starts[last], chosen[new]


def in_chunks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in chunks of about CHUNK bytes, each with the number of its first text."""
    first, chunk, size = 0, [], 0
    for number, text in enumerate(texts):
        chunk.append(text.encode())
        size += len(chunk[-1])
        if size >= CHUNK or number == len(texts) - 1:
            yield first, chunk
            first, chunk, size = number + 1, [], 0


def _map_stretches(rows_of: Callable, schema: pa.Schema, length: int) -> Callable:
    """Run ``rows_of(batch, first text, texts, *sampled_stretches)`` on each chunk of a batch's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            for first, texts in in_chunks(batch.column("text").to_pylist()):
                columns = rows_of(batch, first, texts, *sampled_stretches(texts, length))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema.names)
    return run


def stretch_keys(docs: DataFrame, length: int) -> DataFrame:
    """A row for each run of starts: bucket and content hashes, doc_id, the run's first and last start, and times.

    Runs are counted within a chunk of texts first: the first of equal runs has
    their number as ``times``, and the others, which are known to recur, have 0.
    """
    def rows_of(batch, first, texts, hashes, text, low, high, sample):
        offsets = np.cumsum([0, *map(len, texts)])[text]
        bucket = hashes.of(sample, sample + length // 2)
        content = hashes.of(low, high + length) + (sample - low).astype("u8") * np.uint64(1_000_003)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[first + text]
        _, first_equal, counts = np.unique(content ^ mixed(bucket), return_index=True, return_counts=True)
        times = np.zeros(len(ids), dtype="i8")
        times[first_equal] = counts
        return bucket.view("i8"), content.view("i8"), ids, (low - offsets) << 8 | (high - low), times

    schema = pa.schema([(name, pa.int64()) for name in ("bucket", "content", "doc_id", "run", "times")])
    return docs.mapInArrow(_map_stretches(rows_of, schema, length), "bucket long, content long, doc_id long, run long, times long")


def bucket_texts(docs: DataFrame, length: int) -> DataFrame:
    """The text of chosen runs, for comparison: ``docs`` has ``runs``, an array of them."""
    def rows_of(batch, first, texts, hashes, text, low, high, sample):
        offsets = np.cumsum([0, *map(len, texts)])
        ids, chosen = batch.column("doc_id").to_pylist(), batch.column("runs")
        wanted = [set(chosen[first + number].as_py()) for number in range(len(texts))]
        rows = []
        for number, start, end, place in zip(text.tolist(), low.tolist(), high.tolist(), sample.tolist()):
            at = start - int(offsets[number])
            if at << 8 | (end - start) in wanted[number]:
                rows.append((place, ids[first + number], at, place - start, end - start, texts[number][at:at + end - start + length]))
        places, *columns = zip(*rows) if rows else [()] * 6
        places = np.array(places, dtype="i8")
        return hashes.of(places, places + length // 2).view("i8"), *columns

    fields = {"bucket": pa.int64(), "doc_id": pa.int64(), "start": pa.int32(), "before": pa.int32(), "more": pa.int32(), "bytes": pa.binary()}
    return docs.mapInArrow(_map_stretches(rows_of, pa.schema(fields), length),
                           "bucket long, doc_id long, start int, before int, more int, bytes binary")


def start_keys(docs: DataFrame, buckets: np.ndarray, length: int) -> DataFrame:
    """A row for each start in the given buckets (sorted hashes): bucket, hash of the string there, doc_id, run, start and times.

    As in ``stretch_keys``, equal strings are counted within a chunk of texts first.
    """
    def rows_of(batch, first, texts, hashes, text, low, high, sample):
        offsets = np.cumsum([0, *map(len, texts)])[text]
        bucket = hashes.of(sample, sample + length // 2).view("i8")
        chosen = np.flatnonzero(buckets[np.minimum(np.searchsorted(buckets, bucket), len(buckets) - 1)] == bucket)
        sizes = (high - low + 1)[chosen]
        run = np.repeat(chosen, sizes)
        start = low[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        content = hashes.of(start, start + length)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[first + text[run]]
        _, first_equal, counts = np.unique(content ^ mixed(bucket[run].view("u8")), return_index=True, return_counts=True)
        times = np.zeros(len(run), dtype="i8")
        times[first_equal] = counts
        return bucket[run], content.view("i8"), ids, (low - offsets)[run], start - offsets[run], times

    names = ("bucket", "content", "doc_id", "run", "start", "times")
    return docs.mapInArrow(_map_stretches(rows_of, pa.schema([(name, pa.int64()) for name in names]), length), ", ".join(f"{name} long" for name in names))


def counted_runs(docs: DataFrame, buckets: np.ndarray, length: int) -> DataFrame:
    """What ``compared_runs`` returns, for buckets of any size: only partial counts meet in a task.

    The starts of a run lie so close that the strings at its first and last repeated start overlap.
    """
    every_start = start_keys(docs, buckets, length)
    starts = every_start.where("times > 0")
    recurring = starts.groupBy("bucket", "content").agg(F.sum("times").alias("all_times")).where("all_times > 1").drop("all_times")
    repeated = starts.join(recurring, ["bucket", "content"], "left_semi").union(every_start.where("times = 0").select(starts.columns))
    return repeated.groupBy("doc_id", "run").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("run")


def _shared_prefixes(rows: list[bytes], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of (group, text), and how many first bytes each shares with the one before it (-1 in a new group)."""
    order = np.array(sorted(range(len(rows)), key=lambda i: (group[i], rows[i])), dtype="i8")
    width = max(map(len, rows)) + 1
    shared = np.full(len(rows), -1)
    for start in range(1, len(rows), 4096):
        part = order[start - 1:start + 4096]
        matrix = np.frombuffer(b"".join(rows[i].ljust(width, b"\0") for i in part), dtype="u1").reshape(-1, width)
        differ = matrix[1:] != matrix[:-1]
        same = np.where(differ.any(1), differ.argmax(1), width)
        shared[start:start + len(same)] = np.where(group[part[1:]] == group[part[:-1]], same, -1)
    return order, shared


def repeated_starts(group: np.ndarray, before: np.ndarray, more: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """For rows of text in buckets, which of their starts begin a string of ``length`` bytes found at another row's start too.

    A row's sample position is ``before`` bytes into its text; its starts are the
    first ``more`` + 1 bytes. Returns a matrix of rows by distance from the sample position.
    """
    right_order, right_shared = _shared_prefixes([text[n:] for text, n in zip(texts, before)], group)
    left_order, left_shared = _shared_prefixes([text[:n][::-1] for text, n in zip(texts, before)], group)
    reach = sample_and_reach(length)[1]
    found = np.zeros((len(texts), reach), dtype=bool)
    left, rank = np.empty(len(texts), dtype="i8"), np.empty(len(texts), dtype="i8")
    for distance in range(reach):
        rows = np.flatnonzero((before >= distance) & (before - more <= distance))
        if len(rows) < 2:
            continue
        left[left_order] = np.cumsum(left_shared < distance)
        rank[right_order] = np.cumsum(right_shared < length - distance)
        _, number, times = np.unique(left[rows] * (len(texts) + 1) + rank[rows], return_inverse=True, return_counts=True)
        found[rows, distance] = times[number] > 1
    return found


def compared_runs(buckets: DataFrame, length: int) -> DataFrame:
    """Sort each bucket and return doc_id, start, end of the stretches that its repeated strings cover."""
    rows = (buckets.groupBy("bucket").agg(F.collect_list(F.struct("doc_id", "start", "before", "more", "bytes")).alias("rows"))
            .where(F.size("rows") > 1).select("rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rows")
            sizes = np.diff(lists.offsets.to_numpy())
            every = lists.flatten()
            ends = np.cumsum(sizes)
            first = 0
            while first < len(sizes):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + 8192)))
                part = every.slice(ends[first] - sizes[first], ends[last - 1] - ends[first] + sizes[first])
                group = np.repeat(np.arange(last - first), sizes[first:last])
                doc_id, start, before, more = (part.field(name).to_numpy(zero_copy_only=False).astype("i8") for name in ("doc_id", "start", "before", "more"))
                found = repeated_starts(group, before, more, part.field("bytes").to_pylist(), length)
                edges = np.diff(np.pad(found[:, ::-1].astype("i1"), ((0, 0), (1, 1))), axis=1)
                row, begin = np.nonzero(edges == 1)
                _, end = np.nonzero(edges == -1)
                origin = start[row] + before[row] - (sample_and_reach(length)[1] - 1)
                yield pa.RecordBatch.from_arrays([pa.array(doc_id[row]), pa.array(origin + begin), pa.array(origin + end - 1 + length)], ["doc_id", "start", "end"])
                first = last

    return rows.mapInArrow(run, "doc_id long, start long, end long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Columns doc_id and spans: the byte ranges (start, end) covered by repeated strings of ``length`` bytes, where there are any.

    The ranges are sorted and may overlap. A null text counts as empty. Ids should
    be unique; rows that repeat an id and its text count as copies. Rows without an
    id are not searched.
    """
    if not 2 <= length <= LONGEST:
        raise ValueError(f"passages of {length} bytes are not supported; use 2 to {LONGEST}")
    texts = id_and_text(docs)
    every_run = stretch_keys(texts.where(F.col("doc_id").isNotNull()), length)
    runs = every_run.where("times > 0")
    contents = runs.groupBy("bucket", "content").agg(F.sum("times").alias("times"), F.min(F.struct("doc_id", "run")).alias("first"))
    buckets = contents.groupBy("bucket").agg(F.count(F.lit(1)).alias("contents"), F.sum("times").alias("rows")).where("rows > 1")
    repeated = contents.join(buckets, "bucket")
    known = every_run.where("times = 0").select("doc_id", "run", F.lit(True), F.lit(None).cast("long"), F.lit(False))
    large = F.col("contents") > LARGE_BUCKET
    marked = durable(runs.drop("times").join(repeated, ["bucket", "content"]).select(
        "doc_id", "run", (F.col("times") > 1).alias("whole"), F.when(large, F.col("bucket")).alias("large"),
        (~large & (F.col("contents") > 1) & (F.struct("doc_id", "run") == F.col("first"))).alias("compare")).union(known))
    chosen = marked.where("compare").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    compared = compared_runs(bucket_texts(split_by_id(texts, chosen)[0].join(chosen, "doc_id").select("doc_id", "text", "runs"), length), length)
    widespread = [row["large"] for row in marked.where("large IS NOT NULL").select("large").distinct().collect()]
    if widespread:  # few, as each stands for thousands of stretches
        compared = compared.union(counted_runs(texts.where(F.col("doc_id").isNotNull()), np.sort(np.array(widespread, dtype="i8")), length))
    start = F.shiftright("run", 8)
    whole = marked.where("whole").select("doc_id", start.alias("start"), (start + F.col("run").bitwiseAND(255) + length).alias("end"))
    return whole.union(compared).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    found: list[tuple[int, int]] = []
    for span in spans or ():
        if found and span["start"] <= found[-1][1]:
            found[-1] = found[-1][0], max(found[-1][1], span["end"])
        else:
            found.append((span["start"], span["end"]))
    return found


def without(data: bytes, spans: list[tuple[int, int]], whole_characters: bool = False) -> bytes:
    """The bytes outside the spans; perhaps also those of characters that a span cuts through."""
    parts, done = [], 0
    for start, end in spans:
        if whole_characters:
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
        parts.append(data[done:start])
        done = end
    return b"".join([*parts, data[done:]])


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with every passage of ``length`` bytes and more that is repeated cut out of text.

    A character is cut whole or not at all. Null texts become empty. Other columns can have any name.
    """
    spans = free_name(docs, "spans")
    names, place = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            *columns, found = batch.columns
            columns[place] = pa.array([without(text.encode(), merged(ranges), whole_characters=True).decode() if ranges else text
                                       for text, ranges in zip(columns[place].to_pylist(), found.to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = join_few(docs, repeated_spans(docs, length).toDF("doc_id", spans)).withColumn("text", F.coalesce("text", F.lit("")))
    return rows.mapInArrow(cut, rows.drop(spans).schema)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, what cutting repeated passages of 400 bytes removes, and a digest of what stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, found = text.encode(), merged(spans)
                rows.append((len(data), sum(end - start for start, end in found), len(found), hashlib.sha256(without(data, found)).hexdigest()))
            n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = read_table(spark, data_dir, "documents")
    return join_few(id_and_text(docs), repeated_spans(docs)).select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
