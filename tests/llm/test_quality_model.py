"""Quality classifier: statistics by hand, rules against a plain reading of the trees, held-out texts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flowsentry.llm import quality_model as qm


def test_statistics(spark):
    rows = [(1, "Ab, c.\nd1! d1!"), (2, None), (3, " \n "), (4, "x" * 100_000)]
    found = {r.doc_id: r for r in qm.with_statistics(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    first = found[1].asDict()
    assert first["log_words"] == pytest.approx(math.log(5))
    assert first["distinct"] == pytest.approx(3 / 4**0.8)
    assert [first[s] for s in ("word_chars", "bangs", "stops", "commas", "capitals", "digits", "line_words")] == pytest.approx(
        [11 / 4, 0.5, 0.25, 0.25, 0.25, 0.5, 2]
    )
    assert all(found[i][s] == 0 for i in (2, 3) for s in qm.STATISTICS)
    assert found[4].word_chars == 100_000


def test_every_path_is_a_rule():
    tree = """Forest
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     If (feature 4 <= 0.5)
      Predict: 1.0
     Else (feature 4 > 0.5)
      Predict: 0.0
    Else (feature 0 > 2.5)
     Predict: 0.0
"""
    low, high = ("log_words", "<=", 2.5), ("log_words", ">", 2.5)
    assert set(qm.tree_rules(tree)) == {(low,), (high,), tuple(sorted([low, ("bangs", "<=", 0.5)])), tuple(sorted([low, ("bangs", ">", 0.5)]))}


def test_held_out_texts(spark):
    rng = np.random.default_rng(2)
    # Made-up texts: good ones have sentences, bad ones shout.
    text = lambda good: " ".join(w + (rng.choice([".", ",", "", ""]) if good else rng.choice(["!", "!!", ""])) for w in rng.choice(["tree", "House", "walks", "blue"], 40))
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(240)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id long, quality int")
    model = qm.train_quality(docs, labels)
    assert model.rules
    scores = qm.with_statistics(docs.filter("doc_id >= 160"), "doc_id").select("doc_id", qm.rule_score(model).alias("p")).collect()
    assert len(scores) == 80 and np.mean([(r.p >= 0.5) == r.doc_id % 2 for r in scores]) >= 0.95


def test_no_labels_give_one_half(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = qm.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert qm.with_statistics(docs).select(qm.rule_score(model)).first()[0] == 0.5
