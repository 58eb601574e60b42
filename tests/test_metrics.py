"""Metrics on the ten-pair example: per-class rates and weighted summaries."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from flowsentry.operators import metrics

# (actual, predicted) pairs: a 3x4 confusion matrix whose class 2 is never
# predicted and whose class 3 is never true.
PAIRS = (
    [("0", "0")] * 3 + [("0", "1")]
    + [("1", "0")] + [("1", "1")] * 2
    + [("2", "0")] * 2 + [("2", "3")]
)


@pytest.fixture()
def pairs(spark):
    return spark.createDataFrame([("m", a, p) for a, p in PAIRS], "model string, actual string, predicted string")


def test_per_class_rates(pairs):
    rates, _ = metrics.pair_metrics(pairs)
    got = {r["class_name"]: r for r in rates.collect()}
    assert got["0"]["precision"] == pytest.approx(0.5) and got["0"]["recall"] == pytest.approx(0.75)
    assert got["0"]["fpr"] == pytest.approx(0.5)
    assert got["1"]["precision"] == pytest.approx(2 / 3) and got["1"]["fpr"] == pytest.approx(1 / 7)
    assert got["2"]["precision"] == 0.0 and got["2"]["recall"] == 0.0 and got["2"]["fpr"] == 0.0
    assert got["3"]["recall"] is None and got["3"]["n_true"] == 0 and got["3"]["n_predicted"] == 1
    assert sum(r["n_true"] for r in got.values()) == 10


def test_weighted_summary_matches_spark_evaluator(spark, pairs):
    _, summary = metrics.pair_metrics(pairs)
    s = summary.first()
    assert s["accuracy"] == pytest.approx(0.5) and s["weighted_recall"] == pytest.approx(0.5)
    assert s["weighted_precision"] == pytest.approx(0.4)
    assert s["weighted_f1"] == pytest.approx(0.44)
    assert s["weighted_fpr"] == pytest.approx(0.242857, abs=1e-6)
    as_double = spark.createDataFrame([(float(a), float(p)) for a, p in PAIRS], "label double, prediction double")
    for metric, key in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"), ("f1", "weighted_f1"),
                        ("weightedFalsePositiveRate", "weighted_fpr")]:
        want = MulticlassClassificationEvaluator(metricName=metric).evaluate(as_double)
        assert s[key] == pytest.approx(want, abs=1e-9), metric


def test_single_class_truth_gives_null_fpr(spark):
    one = spark.createDataFrame([("m", "a", "a"), ("m", "a", "b")], "model string, actual string, predicted string")
    _, summary = metrics.pair_metrics(one)
    assert summary.first()["weighted_fpr"] is None
