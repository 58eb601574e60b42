"""Experiments: backtests that don't see the future, honest permutation, and a repeatable choice of depth."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from flowsentry.plans import training


def test_a_run_on_other_flows_is_not_current(spark, sf0001, tmp_path):
    table = str(tmp_path / "flow_records.parquet")
    flows = spark.read.parquet(f"{sf0001}/flow_records.parquet").limit(300)
    flows.write.parquet(table)
    before = {r.class_idx: r.n_c for r in training.naive_bayes_parameters(spark, str(tmp_path)).collect()}
    flows.withColumn("flow_id", F.col("flow_id") + 10**6).write.mode("append").parquet(table)
    after = training.naive_bayes_parameters(spark, str(tmp_path)).collect()
    total = sum(r.n_c for r in after)
    assert total > sum(before.values())
    assert all(2.718281828 ** r.log_prior == pytest.approx(r.n_c / total, abs=0.02) for r in after)
