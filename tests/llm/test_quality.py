"""The quality model: its gradient, its scores on held-out texts and odd rows; all texts are made up for these tests."""

import random

import numpy as np

from tessera.llm import quality
from tessera.session import configure


def _loss(model, features, starts, labels, importance):
    attention, values, *_ = model.passages(features)
    odds, _ = model.pool(attention, values, starts)
    return (importance * (np.logaddexp(0, odds) - labels * odds)).sum() / importance.sum()


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    features, starts = rng.random((9, quality._FEATURES)), np.array([0, 1, 5])
    rest = starts, np.array([1, 0, 1]), np.array([1.0, 2.0, 0.5])
    model = quality.PassageModel()
    for name, slope in model.gradient(features, *rest).items():
        for at in [tuple(rng.integers(0, n) for n in slope.shape) for _ in range(5)]:
            kept, losses = model.weights[name][at], []
            for step in (1e-5, -1e-5):
                model.weights[name][at] = kept + step
                losses.append(_loss(model, features, *rest))
            model.weights[name][at] = kept
            assert abs((losses[0] - losses[1]) / 2e-5 - slope[at]) < 1e-6


def _texts(n):
    """Prose, and prose with one passage of shouting somewhere inside."""
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(400)]
    texts = []
    for i in range(n):
        text = [" ".join(rng.choices(words, k=70)).capitalize() + "." for _ in range(rng.randint(3, 9))]
        if i % 4 == 0:
            text.insert(rng.randrange(len(text)), " ".join(w.upper() + "!!" for w in rng.choices(words, k=120)))
        texts.append((i, "\n".join(text), int(i % 4 != 0), "label"))
    return texts


def test_one_bad_passage_is_found_in_held_out_texts(spark):
    configure(spark)
    docs = spark.createDataFrame(_texts(600), "doc_id long, text string, quality int, label string")
    model = quality.train(docs.where("doc_id < 400"), docs.select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 != 0) for i in range(400, 600)]
    assert sum(right) >= 194


def test_odd_rows_get_a_score(spark):
    configure(spark)
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b c"), (4, "word " * 500_000), (5, "\x00\U0001f600")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (2, 0), (None, 1), (5, None)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.limit(0)):
        got = quality.score_quality(docs, quality.train(docs, known)).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert quality.score_quality(docs.limit(0), quality.PassageModel()).count() == 0


def test_long_texts_are_scored_in_blocks(monkeypatch):
    texts = ["", "ab " * 900, "x", "Long text! " * 3000, "end."]
    model = quality.PassageModel()
    whole = model.score(texts)
    monkeypatch.setattr(quality, "_BLOCK", 3)
    assert np.allclose(model.score(texts), whole)
