"""One live message for each document id, followed through late and repeated deliveries.

Of all messages that share an id only the first counts (smallest partition,
then offset), and it may arrive last. A streaming aggregation keeps the first
message of every id in its checkpointed state. Whenever that changes, the batch's
change log gains a row of +1 for the new first message, and one of -1 for the
one it replaces. Sums over the log are therefore right at any time, in any order
of arrival, and history is never counted again. Batches are told apart by the
time they start, so the clock of a restarted job must not run behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.streaming.detect import run_available

# Keeps the state on the executors' disks, so that ids may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_session(spark: SparkSession) -> SparkSession:
    """A session for streams with large state; settings of ``spark`` stay as they are."""
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return session


def _folder(base: str, part: str, epoch_id: int) -> str:
    return f"{base}/{part}/epoch={epoch_id}"


def follow_first_messages(events: DataFrame, base: str, tally: bool = False, deliver: Callable[[DataFrame, int], None] | None = None) -> None:
    """Take all available messages of a stream into the change log under ``base``.

    ``events`` has ``doc_id, partition, offset`` and any other columns. Run again
    with the same ``base``, it goes on from its checkpoint. A batch that is
    repeated after a failure replaces its own rows. With ``tally``, every batch also
    writes the number of messages for each combination of the other columns
    (meant for few combinations): the last batch's numbers plus its changes.
    ``deliver`` gets each batch's new first messages and the batch's number; an id
    comes again only if its message replaces one delivered before.
    """
    spark = events.sparkSession
    facts = [c for c in events.columns if c not in ("doc_id", "partition", "offset")]
    # The time of a batch is fixed in the checkpoint, so a repeated batch sees the same.
    marked = events.withColumn("_arrived", F.current_timestamp())
    firsts = marked.groupBy("doc_id").agg(
        F.min(F.struct("partition", "offset", "_arrived", *facts)).alias("first"), F.min("_arrived").alias("since"), F.max("_arrived").alias("now")
    )

    def record(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.filter("first._arrived = now").persist()
        try:
            added = changed.select("doc_id", "first.*", F.lit(1).alias("change")).drop("_arrived")
            replaced = changed.filter("since < now").select("doc_id")
            if not replaced.isEmpty():
                before = batch.sparkSession.read.parquet(f"{base}/changes").filter(F.col("epoch") < epoch_id)
                last = before.filter("change = 1").join(replaced, "doc_id").groupBy("doc_id").agg(F.min(F.struct("partition", "offset", *facts)).alias("first"))
                added = added.unionByName(last.select("doc_id", "first.*", F.lit(-1).alias("change")))
            added.write.mode("overwrite").parquet(_folder(base, "changes", epoch_id))
            if deliver is not None:
                written = batch.sparkSession.read.schema(added.schema).parquet(_folder(base, "changes", epoch_id))
                deliver(written.filter("change = 1").drop("change"), epoch_id)
            if tally:
                _add_to_tally(batch.sparkSession, base, epoch_id, facts)
        finally:
            changed.unpersist()

    run_available(firsts.writeStream.outputMode("update").foreachBatch(record), f"{base}/checkpoint")


def _add_to_tally(spark: SparkSession, base: str, epoch_id: int, facts: list[str]) -> None:
    counts = spark.read.parquet(_folder(base, "changes", epoch_id)).groupBy(*facts).agg(F.sum("change").alias("n"))
    if epoch_id:
        before = spark.read.schema(counts.schema).parquet(_folder(base, "tally", epoch_id - 1))
        counts = counts.unionByName(before).groupBy(*facts).agg(F.sum("n").alias("n"))
    # Not coalesced: one task would then add up all parts of the shuffle, with memory for each of them.
    counts.filter("n > 0").repartition(1).write.mode("overwrite").parquet(_folder(base, "tally", epoch_id))


def first_messages(spark: SparkSession, base: str) -> DataFrame:
    """How often each combination of facts occurs among the first messages: the facts and ``n``."""
    changes = spark.read.parquet(f"{base}/changes")
    facts = [c for c in changes.columns if c not in ("doc_id", "partition", "offset", "change", "epoch")]
    return changes.groupBy(*facts).agg(F.sum("change").alias("n")).filter("n > 0")


def tallied(spark: SparkSession, base: str) -> DataFrame:
    """The numbers that the last batch wrote: the facts and ``n``."""
    written = spark.read.parquet(f"{base}/tally")
    last = written.agg(F.max("epoch")).first()[0]
    return written.filter(F.col("epoch") == last).drop("epoch")
