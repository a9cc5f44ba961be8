"""Repeated lines against a plain dictionary of all lines."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cellforge.llm import line_dedup
from cellforge.llm.line_dedup import LineRuns, drop_repeated_lines, repeated_line_report

BLANKS = " \t\n\v\f\r"


def lowered(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def brute_force(rows):
    """Per row, the lines that stay."""
    holders = defaultdict(list)
    for number, (doc_id, text) in enumerate(rows):
        for key in {lowered(line) for line in (text or "").split("\n")}:
            if doc_id is not None and len(key) >= 40:
                holders[key].append(doc_id)
    return [[line for line in (text or "").split("\n")
             if doc_id is None or len(holders[lowered(line)]) < 5 or max(holders[lowered(line)]) == doc_id]
            for doc_id, text in rows]


def built_rows(seed=1):
    """Made-up documents that share lines of all lengths, in several spellings."""
    rng = random.Random(seed)
    lines = ["".join(rng.choice("abcÉé ß") for _ in range(rng.choice([0, 5, 39, 40, 41, 80]))) for _ in range(25)]
    rows = []
    for doc_id in rng.sample(range(1000), 120):
        chosen = [rng.choice(lines[:12] if rng.random() < .6 else lines) for _ in range(rng.randrange(6))]
        rows.append((doc_id, "\n".join(rng.choice(["", " ", "\t\v"]) + (line.upper() if rng.random() < .3 and "ß" not in line else line) for line in chosen)))
    return rows


def check(documents, rows):
    got = sorted((row.doc_id or -1, row.text) for row in drop_repeated_lines(documents(rows)).collect())
    assert got == sorted((doc_id or -1, "\n".join(lines)) for (doc_id, _), lines in zip(rows, brute_force(rows)))


def test_built_rows_equal_brute_force(documents):
    check(documents, built_rows())


def test_odd_rows(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "BATCHES", 2)
    notice = "All rights reserved by the people who wrote this page."
    rows = [(i, f"{notice}\n{i}\n{notice}") for i in range(1, 8)]
    check(documents, [*rows, (20, None), (21, ""), (22, "\n\n"), (None, notice), (None, None), (23, "x" * 300_000), (3, notice)])
    check(documents, rows[:4])
    check(documents, [])


def test_extra_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a", "x", "y", 2)], "doc_id long, keys string, text string, last string, row int")
    assert drop_repeated_lines(docs).collect() == docs.collect()


def test_runs_are_compacted_and_hold_each_key_once(spark):
    runs = LineRuns(spark)
    for batch in range(9):
        last = 100 - batch
        runs.add(spark.createDataFrame([(bytes([key]), 1, last) for key in {0, batch, batch + 1}], "key binary, docs long, last long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    keys = [row.key for run in runs.runs() for row in run.collect()]
    assert len(keys) == len(set(keys))
    assert {(row.key[0], row["last"]) for row in runs.common(9).collect()} == {(0, 100)}


def test_table_equals_brute_force(spark, small_corpus, monkeypatch):
    monkeypatch.setattr(line_dedup, "FANOUT", 3)
    rows = [(row.doc_id, row.text) for row in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()]
    got = {tuple(row) for row in repeated_line_report(spark, small_corpus).collect()}
    want = {(doc_id, text.count("\n") + 1, text.count("\n") + 1 - len(lines), hashlib.sha256("\n".join(lines).encode()).hexdigest())
            for (doc_id, text), lines in zip(rows, brute_force(rows))}
    assert got == want and any(row[2] for row in want)
