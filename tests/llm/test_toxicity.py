"""Toxicity: gradients against finite differences, windows against a plain loop, held-out texts, odd input."""

from __future__ import annotations

import numpy as np
import pytest

from flowsentry.llm import gru, toxicity
from flowsentry.llm.tokens import split_words

KIND, RUDE = "garden river bread music window letter".split(), "blarg snorf grumph vexil".split()


def made_up(rng, n):
    """Texts of made-up words, every second one with made-up insults in it."""
    texts = []
    for i in range(n):
        words = list(rng.choice(KIND, rng.integers(5, 90)))
        if i % 2:
            at = rng.integers(0, len(words))
            words[at:at] = rng.choice(RUDE, 4)
        texts.append(" ".join(words))
    return texts, [i % 2 for i in range(n)]


def test_gradients_equal_finite_differences():
    net = {k: v.astype(np.float64) for k, v in gru.new_network().items()}
    words = split_words(["one two three two", "four one"])
    ids, *features = gru.word_features(words)
    _, start, size = toxicity.windows(words)
    index, live = toxicity.window_index(ids, start, size)
    label = np.array([1, 0])
    _, grads = gru.gradients(net, features, index, live, label)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before, losses = net[name][at], []
        for step in (0.02, -0.02):
            net[name][at] = before + step
            losses.append(gru.gradients(net, features, index, live, label)[0])
        net[name][at] = before
        assert grad[at] == pytest.approx((losses[0] - losses[1]) / 0.04, rel=0.03, abs=1e-5), name


def test_windows_cover_every_word():
    sizes = [0, 1, 31, 32, 33, 56, 57, 500]
    text, start, size = toxicity.windows(split_words([" ".join(["w"] * n) for n in sizes]))
    expected, first = [], 0
    for i, n in enumerate(sizes):
        at = 0
        while n:
            expected.append((i, first + at, min(toxicity.WINDOW, n - at)))
            if at + toxicity.WINDOW >= n:
                break
            at += toxicity.STRIDE
        first += n
    assert list(zip(text.tolist(), start.tolist(), size.tolist())) == expected


def test_held_out_texts_and_odd_ones(spark):
    rng = np.random.default_rng(4)
    model = toxicity.fit_model(*made_up(rng, 200))
    texts, labels = made_up(rng, 100)
    assert np.mean((toxicity.document_scores(model, texts) >= 0.5) == np.array(labels)) >= 0.95
    long = " ".join(["garden river"] * 40_000)
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (5, long + " blarg snorf grumph vexil " + long), (5, texts[1]), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, score string").select("doc_id", toxicity.toxicity(model, "score").alias("p"))
    found = [r.p for r in docs.collect()]
    assert found[:3] == [0, 0, 0] and found[3] < 0.5 and found[5] == found[6] >= 0.5
    assert found[4] > found[3]


def test_one_kind_of_label_and_none():
    assert toxicity.document_scores(toxicity.fit_model(["a b"], [1]), ["c"])[0] > 0.99
    assert toxicity.document_scores(toxicity.fit_model([], []), ["c", None]).tolist() == pytest.approx([0, 0], abs=1e-6)
