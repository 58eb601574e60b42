"""Boosted trees of all classes: splits against a search over all value sets, and the saved detector."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from flowsentry.operators import boosting, encoding as enc
from flowsentry.operators.bundle import DetectorBundle
from flowsentry.operators.training import holdout_predictions, train_detector
from flowsentry.plans import training


def test_first_splits_are_the_best_of_all_sets(spark):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 5, (600, 3))
    target = np.where(bins[:, 1] % 2 == 1, 0, np.where(bins[:, 0] > 2, 1, 2))
    target[:60] = rng.integers(0, 3, 60)
    rows = spark.createDataFrame([(b.tolist(), float(t)) for b, t in zip(bins, target)], "bins array<int>, target double")
    trees = boosting.boost(rows.repartition(3), 3, rounds=1, depth=1)
    for k in range(3):
        slope = (target == k) - 0.5

        def gain(feature, values):
            right = np.isin(bins[:, feature], values)
            return sum(slope[side].sum() ** 2 / (side.sum() / 4 + 1) for side in (right, ~right))

        best = max(gain(f, v) for f in range(3) for n in range(5) for v in combinations(range(5), n))
        sent = [v for v in range(5) if int(trees.values[k, 0, 0]) >> v & 1]
        assert np.isclose(gain(trees.feature[k, 0, 0], sent), best)


def test_more_rounds_learn_rules_and_tables_keep_them(spark, monkeypatch):
    monkeypatch.setattr(boosting, "REFRESH", 2)
    rng = np.random.default_rng(6)
    bins = rng.integers(0, 63, (2000, 4))
    target = (bins[:, 0] > 30).astype(int) + (bins[:, 2] % 3 == 0)
    rows = spark.createDataFrame([(b.tolist(), float(t)) for b, t in zip(bins, target)], "bins array<int>, target double")
    trees = boosting.boost(rows, 3, rounds=5, depth=3, step=0.5)
    same = boosting.BoostedTrees.of_table(trees.table(spark))
    assert np.array_equal(same.scores(bins), trees.scores(bins))
    assert (trees.scores(bins).argmax(axis=1) == target).mean() > 0.97
    assert rows.filter(boosting.predicted_class(trees, F.col("bins")) == F.col("target")).count() > 1940


def test_the_detector_is_saved_with_its_trees(spark, sf0001, tmp_path):
    rows = training.training_rows(spark, sf0001, enc.ALL_CATEGORICAL, 0.65).persist()
    trained = train_detector(rows, "gbt_one_vs_rest", enc.ALL_CATEGORICAL, params={"rounds": 3})
    pairs = {r.flow_id: (r.actual, r.predicted) for r in holdout_predictions(trained).collect()}
    most = max(sum(a == c for a, _ in pairs.values()) for c in {a for a, _ in pairs.values()})
    assert sum(a == p for a, p in pairs.values()) > most
    trained.bundle.save(str(tmp_path / "bundle"))
    again = DetectorBundle.load(spark, str(tmp_path / "bundle")).predict(trained.test, ["flow_id"]).collect()
    assert {r.flow_id: r.predicted for r in again} == {i: p for i, (_, p) in pairs.items()}
    rows.unpersist()


def test_numbers_keep_their_order_and_rare_values_a_bin(spark):
    """A rule on a field that is nearly always 0 is learned, as a threshold, for numbers between those of training too."""
    rng = np.random.default_rng(7)
    x = np.where(rng.random((4000, 2)) < 0.9, 0, rng.integers(1, 1000, (4000, 2))).astype(float)
    rows = spark.createDataFrame([(v.tolist(), float(v[0] > 500)) for v in x], "features array<double>, target double").repartition(3)
    cuts = boosting.number_cuts(rows, "features", [0, 1])
    assert all(20 < len(ends) < boosting.BINS for ends in cuts.values())
    trees = boosting.boost(rows.select(boosting.binned_numbers(F.col("features"), cuts).alias("bins"), "target"), [1], rounds=8, depth=2, cuts=cuts)
    sets = trees.values[0, :, 0]
    assert all((int(v) + (int(v) & -int(v))) == 1 << boosting.BINS for v in sets)  # all bins above the first one
    trees = boosting.BoostedTrees.of_table(trees.table(spark))
    new = spark.createDataFrame([([v, 3.5],) for v in (0.0, 0.5, 440.5, 560.5, 5000.0)], "features array<double>")
    found = new.select(boosting.predicted_class(trees, boosting.binned_numbers(F.col("features"), trees.cuts)).alias("p")).collect()
    assert [r.p for r in found] == [0, 0, 0, 1, 1]
