"""How the wording of a corpus differs from source to source.

Only terms that enough documents use are compared. They are found by iceberg
refinement of byte prefixes: few documents use a rare prefix, so no longer one can
be common. Prefixes of FIRST bytes are counted first; those in too few documents
are discarded, and only what extends the others is counted at twice the length,
until every term left is complete. Long junk is dropped at its first bytes.

The texts are read once. A task counts its documents' prefixes of every length,
so that what is stored and shuffled are partial counts, not occurrences.

All numbers are integers: a term's share of its source, smoothed by PRIOR
occurrences of every term, is counted in billionths and rounded down.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellforge.llm.durable import durable
from cellforge.llm.texts import read_table
from cellforge.session import run_id, work_path

MIN_DOCS = 30
FIRST = 4
PRIOR = 5
BILLION = 1_000_000_000
TOP_TERMS = 50
#: A task hands on its counts when it holds this many.
HELD = 1_000_000
#: Counts in a block of terms that is compared between all sources at once.
BLOCK = 200_000

#: Bytes of a term, with A-Z in lower case: ASCII letters and all bytes of other characters. Everything else parts terms.
TERM_BYTES = bytes(byte | 0x20 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or 0x61 <= byte <= 0x7A else 0x20 for byte in range(256))

GROUP = ["lang", "source"]
COUNTS = "size int, lang string, source string, prefix binary, whole boolean, n long"


def prefix_counts(docs: DataFrame) -> DataFrame:
    """Partial counts: size, lang, source, prefix, whole and n.

    With a ``size`` of FIRST, doubled as often as needed, ``n`` documents of the language
    have the prefix. ``whole`` marks complete terms of at most that many bytes (and
    more than half as many); other rows are prefixes of longer terms. With a
    ``size`` of 0, ``n`` is how often the source uses the complete term.
    """
    names = ["size", "lang", "source", "prefix", "whole", "n"]

    def rows(size: list[int] | int, lang: str, source: str | None, prefix: list[bytes], whole: list[bool] | bool, n: list[int]) -> pa.RecordBatch:
        columns = [pa.array([value] * len(prefix) if not isinstance(value, list) else value, kind) for value, kind in (
            (size, pa.int32()), (lang, pa.string()), (source, pa.string()), (prefix, pa.binary()), (whole, pa.bool_()), (n, pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, names)

    def counted(documents: dict, uses: dict) -> Iterator[pa.RecordBatch]:
        for lang, (terms, prefixes) in documents.items():
            for counts, whole in ((terms, True), (prefixes, False)):
                sizes = [FIRST << max(0, (-(-len(prefix) // FIRST) - 1).bit_length()) for prefix in counts]
                yield rows(sizes, lang, None, list(counts), whole, list(counts.values()))
        for (lang, source), counts in uses.items():
            yield rows(0, lang, source, list(counts), True, list(counts.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, uses = defaultdict(lambda: (Counter(), Counter())), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.encode().translate(TERM_BYTES).split()
                uses[lang, source].update(terms)
                whole, prefixes = documents[lang]
                different = set(terms)
                whole.update(different)
                size = FIRST
                while different := [term for term in different if len(term) > size]:
                    prefixes.update({term[:size] for term in different})
                    size *= 2
            if sum(map(len, uses.values())) > HELD:
                yield from counted(documents, uses)
                documents.clear()
                uses.clear()
        yield from counted(documents, uses)

    return docs.mapInArrow(run, COUNTS)


def common_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """Columns lang and prefix: the complete terms found in at least ``min_docs`` documents of a language."""
    size, kept, parents = FIRST, [], None
    while True:
        level = counts.where(F.col("size") == size)
        if parents is not None:
            parent = F.substring("prefix", 1, size // 2).alias("parent")
            level = level.withColumn("parent", parent).join(parents, ["lang", "parent"], "left_semi")
        found = durable(level.groupBy("lang", "prefix", "whole").agg(F.sum("n").alias("docs")).where(F.col("docs") >= min_docs))
        kept.append(found.where("whole").select("lang", "prefix"))
        parents = found.where("NOT whole").select("lang", F.col("prefix").alias("parent"))
        if parents.isEmpty():
            break
        size *= 2
    terms = kept[0]
    for level in kept[1:]:
        terms = terms.union(level)
    return terms


def share(times: Column, total: str, n_terms: str) -> Column:
    """A smoothed share in billionths, at least 1; whole-number arithmetic in decimals, so nothing rounds or overflows."""
    wide = "decimal(38,0)"
    above = (times + PRIOR).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    below = F.col(total).cast(wide) + F.col(n_terms) * PRIOR
    return F.call_function("div", above.cast(wide), below.cast(wide)) + 1


def pair_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Columns lang, source, item and value: the sum over all terms of the difference between two sources' shares.

    ``shares`` has lang, source, prefix and p where a source uses a term, ``sources``
    has every source of a language and its share ``unused`` of a term it lacks. Terms
    are dealt into blocks, each with a row for every source, and a block is compared
    between all sources as a matrix; only sums leave a task.
    """
    n_blocks = 1 + shares.count() // BLOCK
    every_source = sources.select(*GROUP, F.lit(None).cast("binary").alias("prefix"), F.col("unused").alias("p"),
                                  F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))
    used = shares.select(*GROUP, "prefix", "p", F.pmod(F.xxhash64("prefix"), F.lit(n_blocks)).alias("block"))
    blocks = used.union(every_source).groupBy("lang", "block").agg(F.collect_list(F.struct("source", "prefix", "p")).alias("rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in zip(batch.column("lang").to_pylist(), batch.column("rows")):
                source, prefix, p = (rows.values.field(name) for name in ("source", "prefix", "p"))
                p, unused = np.array(p), np.array(prefix.is_null())
                names = source.filter(pa.array(unused)).to_pylist()
                place = {name: i for i, name in enumerate(names)}
                terms = prefix.filter(pa.array(~unused)).dictionary_encode()
                matrix = np.repeat(p[unused][:, None], len(terms.dictionary), axis=1)
                matrix[[place[name] for name in source.filter(pa.array(~unused)).to_pylist()], np.array(terms.indices)] = p[~unused]
                for i, name in enumerate(names):
                    others = [*names[:i], *names[i + 1:]]
                    sums = np.delete(np.abs(matrix - matrix[i]).sum(1), i)
                    yield pa.RecordBatch.from_arrays([pa.array([value] * len(others), pa.string()) for value in (lang, name)]
                                                     + [pa.array(others, pa.string()), pa.array(sums, pa.int64())], ["lang", "source", "item", "value"])

    parts = blocks.select("lang", "rows").mapInArrow(run, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms it stands out.

    Columns lang, source, part, item, value and rank. Part ``pair`` ranks every other
    source of the language, the most different first; part ``term`` ranks the terms
    that the source uses more than its language does, at most ``top_terms`` of them.
    Ties go to the smaller item in byte order. Terms are runs of letters; only those
    in at least ``min_docs`` documents of the language count. Null text, lang and
    source are read as empty; a row that repeats another counts as a document of its own.
    """
    rows = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in [*GROUP, "text"]))
    path = work_path(docs.sparkSession, f"prefixes-{run_id()}")
    prefix_counts(rows).write.partitionBy("size").parquet(path)
    counts = docs.sparkSession.read.schema(COUNTS).parquet(path)
    terms = durable(common_terms(counts, min_docs))
    used = durable(counts.where("size = 0").join(terms, ["lang", "prefix"], "left_semi").groupBy(*GROUP, "prefix").agg(F.sum("n").alias("times")))

    n_terms = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    totals = used.groupBy(*GROUP).agg(F.sum("times").alias("total"))
    nothing = F.lit(0).cast("long")
    total = F.coalesce("total", nothing)
    sources = durable(rows.select(*GROUP).distinct().join(totals, GROUP, "left").join(n_terms, "lang", "left").select(
        *GROUP, total.alias("total"), F.sum(total).over(Window.partitionBy("lang")).alias("lang_total"), F.coalesce("n_terms", nothing).alias("n_terms")))
    of_lang = F.sum("times").over(Window.partitionBy("lang", "prefix"))
    shares = durable(used.join(sources, GROUP).select(
        *GROUP, "prefix", share(F.col("times"), "total", "n_terms").alias("p"), share(of_lang, "lang_total", "n_terms").alias("q")))
    unused = F.when(F.col("n_terms") > 0, share(F.lit(0), "total", "n_terms")).otherwise(0)
    pairs = pair_distances(shares, sources.select(*GROUP, unused.alias("unused")))
    over = shares.where("p > q").select(*GROUP, F.col("prefix").cast("string").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).union(
        over.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
    return ranked.select(*GROUP, "part", "item", "value", "rank")


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
