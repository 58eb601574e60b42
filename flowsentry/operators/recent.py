"""Counters of recent connections, for captures that don't deliver them.

Flows are numbered in order of time, cut into blocks of equal size, and every
block also gets the last flows before it. So each block is counted on its own,
and a busy address or service fills no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.session import shared_dir

# The fields in which earlier flows must equal a flow to be counted.
COUNTERS = {
    "ct_srv_src": ("service", "srcip"),
    "ct_srv_dst": ("service", "dstip"),
    "ct_dst_ltm": ("dstip",),
    "ct_src_ltm": ("srcip",),
    "ct_src_dport_ltm": ("srcip", "dsport"),
    "ct_dst_sport_ltm": ("dstip", "sport"),
    "ct_dst_src_ltm": ("srcip", "dstip"),
}


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, from 0, in the order of columns that no two rows share."""
    shared_dir(df.sparkSession)
    # Slices depend on sampled bounds, so they are fixed before sizes and places use them.
    sliced = df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("slice").count().select("slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("slice").orderBy(*order)) - 1
    # One row for each slice, so this side stays as small as the number of partitions.
    return sliced.withColumn("place", place).join(F.broadcast(starts), "slice").withColumn("position", F.col("start") + F.col("place")).drop("slice", "start", "place")


def connection_counters(flows: DataFrame, recent: int = 100, block: int = 100_000) -> DataFrame:
    """For each flow, how many of the last ``recent`` flows, itself included, equal it in the fields of each counter.

    ``flows`` has ``flow_id, ltime`` (a number) and the compared text fields. Flows
    without ``ltime`` are left out; ties are in order of ``flow_id``. A counter is
    NULL where the flow lacks a field that it compares.
    """
    fields = sorted({field for compared in COUNTERS.values() for field in compared})
    placed = numbered(flows.select("flow_id", "ltime", *fields).filter("ltime is not null"), "ltime", "flow_id")
    own = F.floor(F.col("position") / block)
    border = F.col("position") % block >= block - (recent - 1)
    blocks = F.when(border, F.array(own, own + 1)).otherwise(F.array(own))
    rows = placed.withColumn("own", own).withColumn("block", F.explode(blocks)).repartition("block")
    for name, compared in COUNTERS.items():
        alike = Window.partitionBy("block", *compared).orderBy("position").rangeBetween(1 - recent, 0)
        complete = F.lit(True)
        for field in compared:
            complete &= F.col(field).isNotNull()
        rows = rows.withColumn(name, F.when(complete, F.count(F.lit(1)).over(alike)))
    return rows.filter("block = own").select("flow_id", *COUNTERS)
