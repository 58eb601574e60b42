"""Streaming jobs: restarts add no copies, stream output equals batch output."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from flowsentry.streaming.documents import DocumentStore
from flowsentry.streaming.first_messages import _add_to_tally, state_session


def test_document_store_replay_adds_no_copies(spark):
    store, other = (DocumentStore(path, writer) for path in [tempfile.mkdtemp(prefix="docs-") + "/store"] for writer in ("a", "b"))
    schema = "doc_id string, partition int, offset bigint, v string"
    batch = spark.createDataFrame([("d1", 0, 5, "x"), ("d2", 1, 1, "z"), *((f"m{i}", 0, i, None) for i in range(3000))], schema)
    store.write_batch(batch.repartition(5), 0)
    store.write_batch(batch.repartition(3), 0)

    # A task fails after others have sent their documents: nothing of the batch counts.
    broken = spark.createDataFrame([(f"b{i}", 0, i, "") for i in range(50)], schema).repartition(5)
    with pytest.raises(Exception):
        store.write_batch(broken.withColumn("v", F.when(F.col("doc_id") == "b7", F.raise_error(F.lit("lost"))).otherwise("v")), 1)
    # Another job starts at batch 0 again; its new documents count, and so does an earlier message that comes late.
    other.write_batch(spark.createDataFrame([("d3", 0, 7, "n"), ("d2", 0, 2, "early")], schema).coalesce(1), 0)
    found = {r["doc_id"]: r["v"] for r in store.read(spark, schema).collect()}
    assert len(found) == 3003 == store.read(spark, schema).count()
    assert (found["d1"], found["d2"], found["d3"], found["m9"]) == ("x", "early", "n", None)
    published = spark.read.json(f"{store.path}/batches").select("file").distinct().count()
    assert published == 4  # three tasks of the repeated batch, one of the other job


def test_no_task_of_the_tally_adds_up_the_whole_shuffle(spark):
    """Each part of the shuffle takes memory of its own, so parts are added up by tasks of their own."""
    base, session = tempfile.mkdtemp(prefix="tally-"), state_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream's batches
    facts = session.range(1000).select((F.col("id") % 7).alias("family"), F.lit(1).alias("change"))
    facts.coalesce(1).write.parquet(f"{base}/changes/epoch=0")
    spark.sparkContext.setJobGroup("tally", "tally")
    try:
        _add_to_tally(session, base, 0, ["family"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("tally") for s in status.getJobInfo(job).stageIds]
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    assert parts in [status.getStageInfo(s).numTasks for s in stages]
    written = session.read.parquet(f"{base}/tally/epoch=0")
    assert {r.family: r.n for r in written.collect()} == {i: 143 if i < 6 else 142 for i in range(7)}
