"""Toxicity scores on texts made up for the tests, in which one stem marks the toxic ones."""

from __future__ import annotations

import numpy as np
import pytest

from rfmlens.llm import recurrent, toxicity


def made_up(n: int, seed: int):
    """Texts of invented words; a toxic one also has, here and there, a word that begins with "grumfz"."""
    draw = np.random.default_rng(seed)
    syllables = ["ba", "co", "di", "fu", "ga", "lo", "mi", "ne", "po", "ru", "grum", "umf"]
    word = lambda: "".join(draw.choice(syllables, int(draw.integers(1, 5))))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(int(draw.integers(20, 400)))], int(i % 4 == 0)
        for at in draw.integers(0, len(words), toxic * (1 + len(words) // 60)):
            words[at] = "grumfz" + word()
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def weights(spark):
    docs = spark.createDataFrame(made_up(800, 1), "doc_id long, text string, toxic int")
    return toxicity.learn(docs.drop("toxic"), docs.drop("text"))


def test_unseen_texts_are_told_apart(spark, weights):
    rows = made_up(200, 2)
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), weights).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored]) > 0.97


def test_odd_and_very_long_texts(spark, weights):
    clean = made_up(2, 3)[1][1]
    long = (clean + " ") * (3 * recurrent.PIECE // len(clean))
    texts = [None, "", " \n.", clean, long, long + "grumfzba grumfzco", "x" * recurrent.PIECE * 2, "é"]
    docs = spark.createDataFrame([(t, 5.0, i) for i, t in enumerate(texts)], "text string, score double, `a.b` int")
    scored = toxicity.score_toxicity(docs, weights)
    assert scored.columns == ["text", "a.b", "score"]
    found = {r["a.b"]: r["score"] for r in scored.collect()}
    assert [found[i] for i in range(3)] == [0.0] * 3 and all(0 <= s <= 1 for s in found.values())
    assert found[3] < 0.5 and found[4] < 0.5 <= found[5]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 1), (None, "c", 1)], "doc_id long, text string, toxic int")
    labels = docs.drop("text")
    assert toxicity.learn(docs.drop("toxic"), labels.where("toxic = 1")) is None
    assert toxicity.learn(docs.drop("toxic"), labels.limit(0)) is None
    assert {r["score"] for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_gradients_equal_differences():
    weights = {k: v.astype(float) for k, v in recurrent.new_weights().items()}
    inputs = recurrent.read([b"abc def ghi abc", b"one two three", b"x y " * 50])
    target = np.array([1.0, 0.0, 0.0])[inputs.owner]

    def loss() -> float:
        score = recurrent._forward(weights, recurrent._vectors(weights, inputs), inputs.windows)[0]
        return float(np.mean(np.logaddexp(0, score) - target * score))

    for name, gradient in recurrent._gradients(weights, inputs, inputs.windows, target).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        sides = []
        for step in (1e-2, -2e-2):
            weights[name][at] += step
            sides.append(loss())
        weights[name][at] += 1e-2
        assert gradient[at] == pytest.approx((sides[0] - sides[1]) / 2e-2, rel=1e-2), name
