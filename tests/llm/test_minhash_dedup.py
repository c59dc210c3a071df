"""Near-duplicate groups against all pairs compared one by one; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rfmlens.llm import minhash_dedup
from rfmlens.llm.components import connected_components
from rfmlens.session import materialize_partitioned

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_groups(rows, threshold=0.8):
    """The smallest doc_id that chains of similar shingle sets lead to."""
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] > group[b] and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return sorted((i, group[i]) for i, _ in rows)


def groups(spark, rows):
    got = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.kept == (r.doc_id == r.group_id or r.doc_id is None) for r in got)
    return sorted((r.doc_id, r.group_id) for r in got)


def corpus():
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdefghij", k=7))
    rows = []
    for family in range(12):
        base = [word() for _ in range(200)]
        for copy in range(family + 1):
            words = list(base)
            for at in pick.sample(range(200), k=copy % 4):
                words[at] = word()
            rows.append((len(rows), " ".join(words)))
    # Each text shares nine tenths with the next, but the first and last share little.
    long = [word() for _ in range(400)]
    rows += [(500 - k, " ".join(long[10 * k:10 * k + 200])) for k in range(12)]
    return rows


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = corpus() + [(900, "Two words"), (901, "two, WORDS!"), (902, None), (903, ""), (904, "!?"), (904, "!?"), (0, corpus()[0][1])]
    want = plain_groups(rows)
    assert groups(spark, rows) == want
    monkeypatch.setattr(minhash_dedup, "BLOCK", 3)
    monkeypatch.setattr(minhash_dedup, "SLICE", 50)
    assert groups(spark, rows) == want


def test_exact_copies_and_no_rows(spark):
    text = "the same sentence stands in every one of these documents " * 3_000
    assert groups(spark, [(i, text) for i in range(5, 50)]) == [(i, 5) for i in range(5, 50)]
    assert groups(spark, []) == []
    without_id = spark.createDataFrame([(None, text), (3, text)], "doc_id long, text string")
    assert {(r.doc_id, r.group_id, r.kept) for r in minhash_dedup.near_duplicates(without_id).collect()} == {(None, None, True), (3, 3, True)}


def test_counted_words_and_repeats_weigh_in():
    a, b = b"a b c d e a b c d e", b"a b c d e"
    # Of six shingles in a, one (held twice) is shared once.
    assert abs(minhash_dedup.weighted_similarity(a, b, [None, None], 2) - 1 / 6) < 1e-6
    shared, total = minhash_dedup._shared_weights([a, b, b""], [None] * 3, 3)
    assert abs(shared[0, 1] - 1) < 1e-6 and total.tolist() == [6, 1, 0]


def test_the_rest_of_the_table_does_not_change_weights(spark):
    pick = random.Random(12)
    words = lambda n: [str(pick.getrandbits(40)) for _ in range(n)]
    # The notice stands in 8 texts; without its lower weight, the first two would be alike.
    notice = words(184)
    rows = [(i, " ".join(notice + words(18))) for i in range(8)]
    assert groups(spark, rows) == [(i, i) for i in range(8)]
    rows += [(i, " ".join(words(62_500))) for i in range(8, 48)]
    assert groups(spark, rows) == [(i, i) for i in range(48)]


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(205, 201), (201, 203), (203, 205), (300, 300)]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    want = {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 201: 201, 203: 201, 205: 201}
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_stored_texts_stay_where_they_are(spark):
    """Only the pairs move to the texts, and then the text that many share to its partners."""
    rows = [(i, bytes(f"one two three four five six {i // 2}", "utf-8"), []) for i in range(4)]
    texts = spark.createDataFrame(rows, "id long, text binary, common array<binary>").groupBy("id").agg(
        *[F.first(c).alias(c) for c in ("text", "common")]
    )
    pairs = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (3, 2)], "a long, b long")
    near = minhash_dedup.verified(pairs, materialize_partitioned(texts), 4, 0.8)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in x for x in plan.splitlines()) <= 2, plan
    assert sorted(map(tuple, near.collect())) == [(1, 0), (3, 2)]
