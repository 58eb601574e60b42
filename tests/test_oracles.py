"""Spark jobs against their DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from flowsentry.plans import flows, oracle, scores
from tests.helpers import assert_same, duck

JOBS = {
    "normalize_labels": flows.normalize_labels,
    "class_distribution": flows.class_distribution,
    "distinct_labels": flows.distinct_labels,
    "label_consistency_check": flows.label_consistency_check,
    "unseen_attack_families": flows.unseen_attack_families,
    "top_attack_sources": flows.top_attack_sources,
    "top_targeted_destinations": flows.top_targeted_destinations,
    "duplicate_flows": flows.duplicate_flows,
    "keyed_sample_rows": flows.keyed_sample_rows,
    "keyed_train_test_split": flows.keyed_train_test_split,
    "preview_rows": flows.preview_rows,
    "table_shape": flows.table_shape,
    "parse_flows_wide": flows.parse_flows_wide,
    "confusion_matrix": scores.confusion_matrix,
    "per_class_metrics": scores.per_class_metrics,
    "accuracy": scores.accuracy,
    "test_error": scores.test_error,
    "weighted_precision": scores.weighted_precision,
    "weighted_f1": scores.weighted_f1,
    "weighted_fpr": scores.weighted_fpr,
    "model_leaderboard": scores.model_leaderboard,
    "false_alarms": scores.false_alarms,
    "alerts_by_source": scores.alerts_by_source,
    "daily_accuracy_by_model": scores.daily_accuracy_by_model,
    "binary_detection_metrics": scores.binary_detection_metrics,
    "decode_prediction_names": scores.decode_prediction_names,
    "project_verdicts": scores.project_verdicts,
    "fill_missing_verdicts": scores.fill_missing_verdicts,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, folder):
    import os

    data_dir = os.path.join(data_root, folder)
    df = JOBS[name](spark, data_dir)
    rows = duck(data_dir).execute(oracle.ORACLE_SQL[name]).fetchall()
    assert_same(df, rows)


def test_every_reference_has_a_job():
    assert set(oracle.ORACLE_SQL) <= set(JOBS)
