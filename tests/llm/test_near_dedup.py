"""Near-duplicates and components against brute force on built texts."""

from __future__ import annotations

import random
import re

from cellforge.llm import near_dedup
from cellforge.llm.components import connected_components
from cellforge.llm.near_dedup import near_duplicate_groups, near_duplicates


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(pairs, nodes):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node
    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in nodes}


def brute_force(rows):
    sets = {i: shingles(text) for i, text in rows}
    ids = sorted(i for i in sets if sets[i])
    links = [(a, b) for x, a in enumerate(ids) for b in ids[x + 1:]
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = groups(links, sets)
    return {i: (len(sets[i]), found[i], found[i] == i) for i in sets}


def result(df):
    return {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in df.collect()}


def built_texts(n, seed=7):
    """Texts, copies with some words changed, copies of those, and exact copies."""
    rng = random.Random(seed)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 6, 40, 90]))) for _ in range(n // 6)]
    while len(texts) < n:
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


def test_built_texts_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rows = built_texts(400)
    assert result(near_duplicates(documents(rows))) == brute_force(rows)


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "One"), (5, "one"), (6, "a b c d"), (7, "A B C D"), (8, "a b c d e"),
            (9, "é É"), (10, "É é"), (11, "long " * 50_000), (12, "LONG " * 40_000)]
    assert result(near_duplicates(documents(rows))) == brute_force(rows)
    repeated = near_duplicates(documents([*rows, (6, "a b c d"), (None, "one")])).collect()
    assert len(repeated) == 14 and [row.kept for row in repeated if row.doc_id in (6, None)] == [True] * 3
    assert near_duplicates(documents([])).count() == 0


def test_table_equals_brute_force(spark, small_corpus):
    rows = [(row.doc_id, row.text) for row in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()]
    assert result(near_duplicate_groups(spark, small_corpus)) == brute_force(rows)


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(500, 500)]
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    nodes = {node for a, b in links if a != b for node in (a, b)}
    assert sorted(map(tuple, found)) == sorted(groups([(a, b) for a, b in links if a != b], nodes).items())
