"""Session helpers: the shared work folder for checkpoints, bundles and tables.

Jobs that write (model bundles, stream checkpoints, sink tables) put their
output under the folder the cluster names in ``spark.checkpoint.dir``. In
local mode, when that setting is absent, a fresh scratch folder is created
and registered; on a cluster an unset setting is an error, because a
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    base = configured or current
    if base:
        if current is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="flowsentry-")
    spark.conf.set(CHECKPOINT_KEY, base)
    sc.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A deterministic folder under the shared work folder (reused across jobs)."""
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in key)
    return f"{shared_dir(spark)}/{purpose}/{safe}"
