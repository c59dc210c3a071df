"""Repeated passages against a dictionary of all 50-byte strings; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from rfmlens.llm import suffix_array, suffix_dedup


def plain(rows):
    first, out = {}, []
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(doc_id, first.get(data[i:i + 50], doc_id))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept))
    return sorted(out)


def removed(spark, rows):
    got = suffix_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect())


@pytest.mark.parametrize("letters, n", [("ab", 3000), ("a", 500), ("abcdefgh é", 5000), ("", 0), ("x", 1), ("ba", 2)])
def test_suffix_order(letters, n):
    text = "".join(random.Random(n).choices(letters, k=n)).encode() if n else b""
    text += text[: n // 3]
    depth = suffix_array.DEPTH
    order = suffix_array.suffix_order(text).tolist()
    assert sorted(order) == list(range(len(text)))
    if len(set(text)) > 1 or n < 3:
        keys = [text[i:i + depth] for i in order]
        assert keys == sorted(keys)


def test_removal_equals_a_dictionary_of_all_strings(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdeé ", k=9))
    shared = ["".join(word() for _ in range(40)) for _ in range(6)]
    rows = []
    for i in range(60):
        a = pick.randint(0, 100)
        rows.append((pick.randint(0, 10_000), "".join(word() for _ in range(pick.randint(0, 30))) + pick.choice(shared)[a:a + pick.randint(0, 200)] + word()))
    rows += [(20_000 + i, shared[0] * 3) for i in range(30)] + [(5, "z" * 49), (6, "z" * 50), (7, "z" * 500), (8, None), (9, ""), (7, "z" * 500), (10, "z" * 49 + "y" + "z" * 50)]
    rows += [(30_000, "".join(word() for _ in range(30_000)) + shared[1])]
    assert removed(spark, rows) == plain(rows)


def test_repeats_far_into_a_long_text(spark):
    pick = random.Random(3)
    shared, long = pick.randbytes(1000).hex(), pick.randbytes(1 << 23).hex()
    rows = [(1, shared), (2, long + shared)]
    assert [r[:4] for r in removed(spark, rows)] == [(1, 2000, 0, 0), (2, len(long) + 2000, 2000, 1)]


def test_no_rows_and_no_id(spark):
    assert removed(spark, []) == []
    docs = spark.createDataFrame([(None, "q" * 80), (1, "q" * 80)], "doc_id long, text string")
    assert {r.n_removed for r in suffix_dedup.remove_repeated_passages(docs).collect()} == {0}


def test_report_equals_a_dictionary_over_a_table(spark, sf0001):
    import hashlib

    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = sorted(map(tuple, suffix_dedup.repeated_passage_report(spark, sf0001).collect()))
    assert got == [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in plain(rows)]
