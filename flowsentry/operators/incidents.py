"""Alerts of one source grouped into incidents: runs without a long pause.

Time is cut into slots as long as the pause. Alerts within a slot always
belong together, and only neighbouring slots can join, so a source is summed up
by slot before its slots are put in order. However busy a source is, it
brings that step no more than one row for each slot of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alert_incidents(alerts: DataFrame, pause: int = 1800) -> DataFrame:
    """Longest runs of a source's alerts in which each starts at most ``pause`` seconds after the one before.

    ``alerts`` has ``srcip, stime, dstip, prediction`` and ``n``, the number of
    alerts that a row stands for. Returns ``srcip, first_stime, last_stime,
    n_alerts, n_targets, families``.
    """
    slot = (F.col("stime") - F.pmod("stime", F.lit(pause))) / pause
    parts = alerts.withColumn("slot", slot.cast("long")).groupBy("srcip", "slot", "dstip", "prediction").agg(
        F.sum("n").alias("n"), F.min("stime").alias("first"), F.max("stime").alias("last")
    )
    slots = parts.groupBy("srcip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("srcip").orderBy("slot")
    begins = F.col("first") - F.lag("last").over(in_time) <= pause
    slots = slots.withColumn("begin", F.when(~F.coalesce(begins, F.lit(False)), F.col("first")))
    slots = slots.select("srcip", "slot", F.last("begin", ignorenulls=True).over(in_time).alias("first_stime"))
    placed = parts.join(slots, ["srcip", "slot"])
    # Targets are counted one row each, so that an incident with many is never gathered.
    by_target = placed.groupBy("srcip", "first_stime", "dstip").agg(
        F.sum("n").alias("n"), F.max("last").alias("last"), F.collect_set("prediction").alias("families")
    )
    incidents = by_target.groupBy("srcip", "first_stime").agg(
        F.max("last").alias("last_stime"), F.sum("n").alias("n_alerts"), F.count("dstip").alias("n_targets"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("families")))).alias("families"),
    )
    return incidents.select("srcip", "first_stime", "last_stime", "n_alerts", "n_targets", "families")
