"""Repeated lines against a plain count of every line; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from rfmlens.llm import line_dedup, perfect_hash

SCHEMA = "doc_id long, text string, n_lines string, source string"
NOTICE = "All rights reserved; copying needs written permission."


def plain(rows, min_chars=40, min_documents=5):
    fold = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(fold(line)) >= min_chars:
                holders.setdefault(fold(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(fold(x), ())) < min_documents or max(holders[fold(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def run(spark, rows, **limits):
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    got = line_dedup.drop_repeated_lines(docs, **limits)
    assert sorted(got.columns) == ["doc_id", "n_dropped", "n_lines", "source", "text"]
    return sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect())


ROWS = [(i, f"text {i}\n  {NOTICE.upper()}\t\nend {i}\n{NOTICE}") for i in range(6)] + [
    (6, None), (7, ""), (8, NOTICE), (8, NOTICE), (9, "é" * 39 + "\n" + "É" * 40), (10, "\n\n"),
    *((20 + i, "É" * 40 + "\r") for i in range(4)), (30, "é" * 40), (40, "x" * 200_000 + "\n" + NOTICE + "\n"),
]


def test_lines_of_many_documents_stay_only_in_the_last(spark):
    assert run(spark, ROWS) == plain(ROWS)


def test_index_in_several_blocks_gives_the_same(spark, monkeypatch):
    rows = [(d, "\n".join(f"line {k} repeated in several of the documents here" for k in range(d, d + 40))) for d in range(60)]
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 10)
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", 2_000)
    assert run(spark, rows) == plain(rows)


def test_no_rows_and_no_repeats(spark):
    assert run(spark, []) == []
    assert run(spark, [(1, "only one")]) == [(1, "only one", 1, 0)]


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_perfect_hash_numbers_every_key_once(n):
    high, low = np.random.default_rng(3).integers(0, 2**63, (2, n)).astype(np.uint64)
    table = perfect_hash.build(high, low)
    assert sorted(perfect_hash.lookup(table, high, low)) == list(range(n))


def test_report_matches_plain_count_on_a_table(spark, sf001):
    import hashlib

    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted(map(tuple, line_dedup.repeated_line_report(spark, sf001).collect()))
    assert got == [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in plain(rows)]
