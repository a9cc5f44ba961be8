"""The comparison of sources against a direct computation with Python's exact integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from cellforge.llm import source_divergence as module
from cellforge.llm.source_divergence import source_divergence, source_divergence_report

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(term):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)


def brute_force(rows, min_docs, top=50):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [lowered(term) for term in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()
    for lang, counts in documents.items():
        kept = [term for term, n in counts.items() if n >= min_docs]
        groups = {source: uses for (other, source), uses in uses.items() if other == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10 ** 9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}
        p = {source: shares(count) for source, count in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for source, own in p.items():
            pairs = [(-sum(abs(own[term] - p[item][term]) for term in kept), item.encode(), "pair") for item in p if item != source]
            terms = [(q[term] - own[term], term.encode(), "term") for term in kept if groups[source][term] and own[term] > q[term]]
            for ranked in (sorted(pairs), sorted(terms)[:top]):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item, part) in enumerate(ranked, 1)}
    return result


def check(spark, rows, min_docs):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, size int, item string")
    got = [tuple(row) for row in source_divergence(docs, min_docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, min_docs)


def test_built_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "HELD", 10)
    monkeypatch.setattr(module, "BLOCK", 3)
    odd = [(None, "en", "a"), ("", None, None), ("word", None, "a"), ("123 ...", "fr", "c"), ("x" * 100_000, "en", "a"), ("x" * 100_000, "en", "b")]
    texts = ["Wörter und Wort, WORT wor", "worte Wörterbuch abcd abcde", "İstanbul ÀB àb a_b", "abcdefgh abcdefghi Abcdefgh x", "the-end the the"]
    rows = [(text, lang, source) for i, text in enumerate(texts) for lang in ("en", "de") for source in ("a", "b", "É")[:1 + i % 3]]
    check(spark, [*rows, *rows[:9], *odd], 2)
    check(spark, [*rows, *odd], 1000)


def test_no_rows(spark):
    check(spark, [], 1)


def test_table(spark, small_corpus):
    rows = [tuple(row) for row in spark.read.parquet(f"{small_corpus}/documents.parquet").select("text", "lang", "source").collect()]
    assert {tuple(row) for row in source_divergence_report(spark, small_corpus).collect()} == brute_force(rows, 30)
