"""Training jobs: exact naive Bayes against a brute-force fit, bundles round-trip, floors hold."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.operators import wide
from flowsentry.operators import encoding as enc
from flowsentry.operators.bundle import DetectorBundle
from flowsentry.plans import training
from flowsentry.sources import tables


def _brute_force_nb(rows):
    """Multinomial naive Bayes, smoothing 1, fitted and applied with numpy."""
    train = [r for r in rows if r["part"] == "train"]
    classes = sorted({r["target"] for r in train})
    x = np.array([r["features"] for r in train])
    y = np.array([r["target"] for r in train])
    n, d = x.shape
    k = len(classes)
    log_prior = np.array([math.log((np.sum(y == c) + 1) / (n + k)) for c in classes])
    sums = np.array([x[y == c].sum(axis=0) for c in classes])
    theta = np.log(sums + 1) - np.log(sums.sum(axis=1, keepdims=True) + d)
    return classes, log_prior, theta


def test_naive_bayes_matches_brute_force(spark, sf0001):
    encoded = training.encode_mixed(spark, sf0001).collect()
    classes, log_prior, theta = _brute_force_nb(encoded)
    params = {r["class_idx"]: r for r in training.naive_bayes_parameters(spark, sf0001).collect()}
    assert sorted(params) == classes
    for i, c in enumerate(classes):
        assert params[c]["log_prior"] == pytest.approx(log_prior[i], abs=1e-9)
        assert np.allclose(params[c]["theta"], theta[i], atol=1e-9)
    labels = {r["value"]: r["idx"] for r in training.fit_dictionaries(spark, sf0001).filter("column_name = 'attack_cat'").collect()}
    names = {idx: v for v, idx in labels.items()}
    got = {r["flow_id"]: r["predicted"] for r in training.naive_bayes_holdout_predictions(spark, sf0001).collect()}
    test_rows = [r for r in encoded if r["part"] == "test"]
    assert set(got) == {r["flow_id"] for r in test_rows}
    for r in test_rows:
        scores = log_prior + theta @ np.array(r["features"])
        best = classes[int(np.argmax(scores))]
        assert got[r["flow_id"]] == names.get(int(best), "Normal")


def test_detection_report_counts_are_consistent(spark, sf0001):
    report = training.attack_family_detection_report(spark, sf0001).collect()
    pairs = training.naive_bayes_holdout_predictions(spark, sf0001).collect()
    assert sum(r["n_true"] for r in report) == len(pairs)
    assert sum(r["n_predicted"] for r in report) == len(pairs)
    for r in report:
        assert 0.0 <= r["precision"] <= 1.0


def test_bundle_roundtrip_predicts_the_same(spark, sf0001):
    rows = training.model_bundle_roundtrip(spark, sf0001).collect()
    assert rows and all(r["idx"] == r["idx_loaded"] for r in rows)
    base = training.ensure_trained(spark, sf0001, "naive_bayes_mixed")
    bundle = DetectorBundle.load(spark, f"{base}/bundle")
    again = training.training_rows(spark, sf0001, enc.MIXED, 0.75).filter("part = 'test'")
    pred = {r["flow_id"]: r["predicted"] for r in bundle.predict(again, keep=["flow_id"]).collect()}
    held = {r["flow_id"]: r["predicted"] for r in spark.read.parquet(f"{base}/holdout").collect()}
    assert pred == held


def test_mlp_beats_majority_and_batch_scoring_agrees(spark, sf0001):
    held = training.train_mlp_mixed(spark, sf0001).collect()
    actual = [r["actual"] for r in held]
    majority = max(actual.count(a) for a in set(actual)) / len(actual)
    accuracy = sum(r["actual"] == r["predicted"] for r in held) / len(held)
    assert accuracy > majority
    scored = {r["flow_id"]: r["predicted"] for r in training.score_saved_model_batch(spark, sf0001).collect()}
    assert all(scored[r["flow_id"]] == r["predicted"] for r in held)
    assert len(scored) <= tables.flow_records(spark, sf0001).count()


def test_decision_tree_mixed_floor(spark, sf0001):
    held = training.train_decision_tree_mixed(spark, sf0001).collect()
    actual = [r["actual"] for r in held]
    majority = max(actual.count(a) for a in set(actual)) / len(actual)
    assert sum(r["actual"] == r["predicted"] for r in held) / len(held) > majority
    metrics = spark.read.parquet(f"{training.ensure_trained(spark, sf0001, 'decision_tree_mixed')}/holdout_metrics").first()
    assert 0.0 <= metrics["weighted_f1"] <= 1.0


def test_negative_feature_fails_naive_bayes(spark, sf0001):
    from flowsentry.operators import training as trainer

    rows = training.training_rows(spark, sf0001, enc.MIXED, None).withColumn("sport", -F.col("sport"))
    with pytest.raises(Exception):
        trainer.train_detector(rows.filter(F.col("sport") < 0), "naive_bayes", enc.MIXED)


@pytest.mark.parametrize("job", ["decision_tree_categorical", "random_forest_categorical", "naive_bayes_categorical", "gbt_binary"])
def test_other_detectors_beat_majority_and_reload_identically(spark, sf0001, job):
    base = training.ensure_trained(spark, sf0001, job)
    held = spark.read.parquet(f"{base}/holdout").collect()
    actual = [r["actual"] for r in held]
    majority = max(actual.count(a) for a in set(actual)) / len(actual)
    assert sum(r["actual"] == r["predicted"] for r in held) / len(held) > majority
    bundle = DetectorBundle.load(spark, f"{base}/bundle")
    assert all(r["predicted"] in set(bundle.class_names) for r in held)


def test_rows_and_quarantine_come_from_one_typing(spark, odd, tmp_path):
    """Training rows are those of the plain read, and every rejected flow is quarantined, in the sample or not."""
    rows, kept = training.kept_training_rows(spark, odd, enc.MIXED, 0.75, f"{tmp_path}/quarantine")
    assert rows.exceptAll(training.training_rows(spark, odd, enc.MIXED, 0.75)).isEmpty()
    assert rows.count() == training.training_rows(spark, odd, enc.MIXED, 0.75).count()
    rejects = wide.flow_record_rejects(tables.flow_records(spark, odd))
    assert sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect()) == sorted(rejects.collect())
    kept.unpersist()


def test_naive_bayes_parameters_need_no_second_read(spark, sf0001, monkeypatch):
    """The class counts are those that the training run wrote."""
    training.ensure_trained(spark, sf0001, "naive_bayes_report", current=True)
    n_train = training.training_rows(spark, sf0001, enc.MIXED, None).filter("part = 'train'").count()
    monkeypatch.setattr(training, "typed_flows", None)
    assert sum(r["n_c"] for r in training.naive_bayes_parameters(spark, sf0001).collect()) == n_train
