"""Spelling variants against a comparison of all pairs; words are made up for the tests."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from rfmlens.llm import spelling_variants as sv


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts: dict[str, int], ratio=10):
    rows, forms = {}, {}
    for word, n in counts.items():
        own = sorted((-counts[w], w) for w in counts if near(word, w))
        if own and -own[0][0] >= ratio * n:
            forms[word] = own[0][1]
        rows[word] = len(own)

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted((w, counts[w], rows[w], forms.get(w), counts.get(forms.get(w)), root(w)) for w in counts)


def got(spark, counts):
    found = sv.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    return sorted(tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in found.collect())


def made_up() -> dict[str, int]:
    draw = np.random.default_rng(5)
    counts = {}
    for _ in range(250):
        word = "".join(draw.choice(list("abé"), int(draw.integers(7, 13))))
        counts[word] = int(10 ** draw.uniform(0.4, 4))
        for _ in range(3):
            at, letter = int(draw.integers(0, len(word) + 1)), str(draw.choice(list("abéÿ")))
            for other in (word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]):
                if len(other) >= 7:
                    counts.setdefault(other, int(10 ** draw.uniform(0.4, 3)))
    return counts


@pytest.mark.parametrize("part_words, task_words", [(sv.PART_WORDS, sv.TASK_WORDS), (4, 50)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, part_words, task_words):
    monkeypatch.setattr(sv, "PART_WORDS", part_words)
    monkeypatch.setattr(sv, "TASK_WORDS", task_words)
    counts = made_up()
    assert got(spark, counts) == plain(counts)


def test_dense_words_repeated_letters_and_ties(spark):
    counts = {"".join(w): 2 for w in product("ab", repeat=7)} | {"a" * n: 10 ** (n - 6) for n in range(8, 12)} | {"b" * 8: 20, "b" * 6 + "ab": 20}
    assert got(spark, counts) == plain(counts)


def test_long_words_and_no_words(spark):
    long = "ab" * 20_000
    counts = {long: 500, long + "a": 30, long[:77] + "z" + long[77:]: 2, "x" + long[1:]: 3, "other words"[:7]: 2}
    assert [(r[1], r[2], r[4]) for r in got(spark, counts)] == [(500, 3, None), (30, 1, 500), (2, 1, 500), (2, 0, None), (3, 1, 500)]
    assert got(spark, {}) == []


def test_words_of_texts(spark):
    texts = ["Straßen STRASSEN straßen-bahnhof", None, "", "kürzere kürzere KÜRZERE", "bahnhof x1abcdefg2", "abcdefg Bahnhof " * 3000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    expected = Counter({"straßen": 2, "bahnhof": 3002, "kürzere": 2, "abcdefg": 3001})
    assert {r["word"]: r["n"] for r in sv.word_counts(docs).collect()} == expected
    assert sv.document_spelling_variants(docs.limit(0)).collect() == []
