"""Benchmark passages in documents against a plain scan; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from rfmlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
fold = lambda text: WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        words = fold(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    sizes, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words, hit, found = fold(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if items := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= items
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


LONG = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, LONG), (2, "Short é item"), (11, "short É item"), (3, None), (4, "?!"), (5, LONG.upper()), (1, LONG), (7, "short é item")]
DOCS = [
    (1, f"Before. {LONG.title()}! after"), (2, "two three four five six seven eight nine ten eleven"), (3, "one two three"), (4, None), (5, ""),
    (6, "a Short, é ... ITEM b"), (6, "a Short, é ... ITEM b"), (7, "short É item"), (8, (LONG + " ") * 3_000), (None, "x " * 50_000 + "short é item"),
]


def frames(spark, docs=DOCS, items=ITEMS):
    return spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, n_hit string"), spark.createDataFrame(items, "item_id long, text string")


def reported(found):
    F = decontamination.F
    key = F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256)
    return sorted(map(tuple, found.select(F.coalesce("doc_id", F.lit(-1)), "n_words", "n_hit", F.size("items"), key, "contaminated").collect()))


def test_hits_equal_a_plain_scan(spark, monkeypatch):
    want = plain([(-1 if i is None else i, t) for i, t in DOCS], ITEMS)
    assert reported(decontamination.find_benchmark_words(*frames(spark))) == want
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", 2)
    assert reported(decontamination.find_benchmark_words(*frames(spark))) == want


def test_removal_of_documents_or_of_words(spark):
    docs, items = frames(spark)
    left = decontamination.remove_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 5]
    cut = {r.doc_id: r.text for r in decontamination.remove_contaminated(docs, items, whole_documents=False).collect()}
    assert (cut[1], cut[3], cut[4], cut[6], cut[8]) == ("Before. after", "one two three", None, "a b", "")


def test_empty_tables(spark):
    docs, items = frames(spark, items=[])
    assert {r.contaminated for r in decontamination.find_benchmark_words(docs, items).collect()} == {False}
    assert decontamination.find_benchmark_words(*frames(spark, docs=[])).count() == 0


def test_report_equals_a_plain_scan_of_a_table(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, decontamination.contamination_report(spark, sf001).collect())) == plain(docs, items)
