"""Language prediction: accuracy on documents it did not learn from, and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from rfmlens.llm import language_id

#: A few common words of each language; texts are drawn from them for the tests.
WORDS = {
    "en": "the of and to in that was his with they which have from would there been".split(),
    "de": "der die und nicht von sich auch eine werden durch wurde über zwischen sind".split(),
    "es": "que de los las por una con para como pero más este también desde cuando".split(),
    "fr": "les des est une dans pour qui pas sur avec plus mais cette être après leur".split(),
}
PARTIAL = "doc_id long, text string, lang string, score string"


def drawn(languages, n=60):
    pick = random.Random(2)
    return [(i, " ".join(pick.choices(WORDS[lang], k=40)), lang, "old") for i, lang in enumerate(languages * n)]


def test_held_out_documents_of_a_table_are_told_apart(spark, sf001):
    got = language_id.document_language_report(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    judged = got.where("held_out").join(docs, "doc_id")
    right, total = judged.where("lang_pred = lang").count(), judged.count()
    assert got.count() == docs.count() and total > 100
    assert right / total >= 0.95


def test_odd_texts(spark):
    labelled = spark.createDataFrame(drawn(["en", "de", "es", "fr"]), PARTIAL)
    odd = [(1, None), (2, ""), (3, "12 -- 34\n"), (4, "les " * 400_000), (None, "und durch wurde zwischen"), (4, "they have been there")]
    docs = spark.createDataFrame([(i, t, None, "old") for i, t in odd], PARTIAL)
    got = language_id.identify_documents(docs, labelled).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "fr", "de", "en"]
    assert all(0 <= r.score <= 1 for r in got) and [r.score for r in got[:3]] == [0, 0, 0]


def test_neighbours_do_not_change_a_text(monkeypatch):
    weights = np.random.default_rng(5).normal(size=(3, language_id.FEATURES))
    texts = [b"le", b"", b"und durch", b"x", b"they have been there"]
    want = [weights[:, language_id._features(t)].sum(axis=1) / max(1, len(t)) for t in texts]
    assert np.allclose(language_id._sums(texts, weights), want)
    monkeypatch.setattr(language_id, "_PIECE", 4)
    assert np.allclose(language_id._sums(texts, weights), want)


def test_few_languages(spark):
    docs = spark.createDataFrame(drawn(["en", "fr"]), PARTIAL)
    assert language_id.identify_documents(docs, docs).where("lang_pred <> lang").count() == 0
    one = docs.where("lang = 'en'")
    assert {r.lang_pred for r in language_id.identify_documents(docs, one).collect()} == {"en"}
    none = docs.where("false")
    assert {r.lang_pred for r in language_id.identify_documents(docs, none).collect()} == {"und"}
    assert language_id.identify_documents(none, docs).count() == 0


def test_learning_does_not_copy_all_features():
    draw = np.random.default_rng(3)
    x, y = draw.random((1000, language_id.FEATURES), np.float32), draw.choice([-1.0, 1.0], 1000)
    tracemalloc.start()
    language_id._machine(x, y, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes / 2
