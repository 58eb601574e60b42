"""Reports over all saved detectors, with naive Bayes and a tree in place of the slow learners."""

from __future__ import annotations

import pytest

from flowsentry.plans import training


@pytest.fixture
def two_jobs(monkeypatch):
    jobs = ("naive_bayes_mixed", "decision_tree_mixed")
    monkeypatch.setattr(training, "TRAINING_SPECS", {job: training.TRAINING_SPECS[job] for job in jobs})
    return [f"train_{job}" for job in jobs]


def test_metrics_are_those_of_the_holdout_rows(spark, sf0001, two_jobs):
    found = {r.job: r for r in training.holdout_metrics_by_job(spark, sf0001).collect()}
    assert sorted(found) == sorted(two_jobs)
    for name, row in found.items():
        path = training.ensure_trained(spark, sf0001, name.removeprefix("train_"), current=True)
        pairs = [(r.actual, r.predicted) for r in spark.read.parquet(f"{path}/holdout").collect()]
        total, precision, fpr = len(pairs), 0.0, 0.0
        for c in {a for a, _ in pairs}:
            n, chosen = sum(a == c for a, _ in pairs), sum(p == c for _, p in pairs)
            right = sum(a == p == c for a, p in pairs)
            precision += n / total * (right / chosen if chosen else 0)
            fpr += n / total * (chosen - right) / (total - n)
        assert row.n_test == total
        assert row.accuracy == pytest.approx(sum(a == p for a, p in pairs) / total)
        assert (row.weighted_precision, row.weighted_fpr) == pytest.approx((precision, fpr))


def test_jobs_on_the_same_flows_look_up_categories_once(spark, sf0001, two_jobs, monkeypatch):
    looked_up, plain = [], training.training.stored_indexes
    monkeypatch.setattr(training.training, "stored_indexes", lambda *a: looked_up.append(a) or plain(*a))
    shared: dict = {}
    runs = [training.ensure_trained(spark, sf0001, name.removeprefix("train_"), retrain=True, shared=shared) for name in two_jobs]
    assert len(looked_up) == 1
    rows = training.training_rows(spark, sf0001, "mixed", 0.75).filter("part = 'test'")
    for run in runs:
        scored = training.DetectorBundle.load(spark, f"{run}/bundle").predict(rows, ["flow_id"])
        held = spark.read.parquet(f"{run}/holdout").select("flow_id", "predicted")
        assert sorted(held.collect()) == sorted(scored.select("flow_id", "predicted").collect())
