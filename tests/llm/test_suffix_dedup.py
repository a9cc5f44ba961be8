"""Repeated passages against a plain dictionary of all strings of the length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from cellforge.llm import suffix_dedup
from cellforge.llm.suffix_dedup import LENGTH, cut_repeats, merged, repeated_passage_report, repeated_spans


def brute_force(rows, length=LENGTH):
    """Per row number, the maximal repeated byte ranges."""
    data = [(text or "").encode() for _, text in rows]
    times = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    return [merged([{"start": i, "end": i + length} for i in range(len(text) - length + 1) if times[text[i:i + length]] > 1]) for text in data]


def built_texts(seed=3):
    """Random texts with quoted passages of about the length, near copies, periodic stretches and accents."""
    rng = random.Random(seed)

    def noise(n):
        return "".join(rng.choice("abcdef é") for _ in range(n))
    passages = [noise(rng.choice([250, 370, 399, 400, 401, 450, 900])) for _ in range(12)]
    texts = []
    for _ in range(70):
        parts = [noise(rng.randrange(300)) if rng.random() < .5 else rng.choice(passages) for _ in range(rng.randrange(1, 6))]
        if rng.random() < .15:
            parts.append(rng.choice(["ab", "x", "cira "]) * rng.randrange(100, 500))
        texts.append("".join(parts))
    for text in texts[:25]:
        at = rng.randrange(len(text) + 1)
        texts.append(text[:at] + rng.choice(["", "Z", "ZZZ"]) + text[at + rng.randrange(2):])
    return list(enumerate([*texts, *texts[:4]], 1))


def check(documents, rows, length=LENGTH):
    found = {row.doc_id: merged([span.asDict() for span in row.spans or []]) for row in repeated_spans(documents(rows), length).collect()}
    want = brute_force(rows, length)
    for number, (doc_id, _) in enumerate(rows):
        assert found.get(doc_id, []) == want[number], doc_id


def test_built_texts_equal_brute_force(documents):
    check(documents, built_texts())


def test_shorter_passages_equal_brute_force(documents):
    check(documents, built_texts(5), 250)


def test_extra_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1), (2, "b" * 500, None, 2)], "doc_id long, text string, spans string, Repeated_Spans int")
    assert sorted(row.spans or "" for row in cut_repeats(docs).collect()) == ["", "x"]


def test_split_buckets_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "LARGE_BUCKET", 1)
    check(documents, built_texts(4))


def test_widespread_passages_are_not_gathered(documents, monkeypatch):
    gathered = []

    def compared_runs(buckets, length):
        gathered.extend(row["count"] for row in buckets.groupBy("bucket").count().collect())
        return compare(buckets, length)
    compare = suffix_dedup.compared_runs
    monkeypatch.setattr(suffix_dedup, "compared_runs", compared_runs)
    monkeypatch.setattr(suffix_dedup, "LARGE_BUCKET", 20)
    rng = random.Random(6)
    passage, *around = ("".join(rng.choice("abcdef é") for _ in range(n)) for n in [700] + [300] * 120)
    check(documents, [(i, before + passage + after) for i, (before, after) in enumerate(zip(around[::2], around[1::2]))])
    assert max(gathered, default=0) <= 20


def test_odd_rows(documents):
    long = "word and more " * 40
    rows = [(1, None), (2, ""), (3, "short"), (4, "x" * 400), (5, "y" * 401), (6, long + "A"), (7, long + "B"), (8, "\0" * 500)]
    check(documents, rows)
    kept = {row.doc_id: row.text for row in cut_repeats(documents([*rows, (9, "é" * 150 + "q" * 300), (10, "Ã" * 150 + "q" * 300)])).collect()}
    assert kept[1] == kept[2] == kept[5] == "" and kept[3] == "short" and kept[4] == "x" * 400 and kept[6] == "A"
    repeated = cut_repeats(documents([(1, long), (1, long), (None, long), (None, "z")])).collect()
    assert sorted((row.doc_id or 0, row.text) for row in repeated) == [(0, long), (0, "z"), (1, ""), (1, "")]
    assert repeated_spans(documents([])).count() == 0


def test_table_equals_brute_force(spark, small_corpus):
    rows = [(row.doc_id, row.text) for row in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()]
    got = {row.doc_id: row for row in repeated_passage_report(spark, small_corpus).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), spans in zip(rows, brute_force(rows)):
        data = text.encode()
        kept = bytes(byte for i, byte in enumerate(data) if not any(a <= i < b for a, b in spans))
        assert tuple(got[doc_id]) == (doc_id, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
