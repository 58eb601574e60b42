"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.tables import stored


def _toward_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the least node among them and ``a``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = pairs.join(least, "a")
    linked = linked.filter("b > a") if larger_only else linked
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the least node of the component. Stars are linked to ever
    smaller centres until nothing changes (the alternating large-star and
    small-star steps), so the number of passes grows with the logarithm of the
    longest chain. Each pass is stored, and only two totals reach the driver.
    """
    rows = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    total = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := rows.agg(total).first()[0]) != before:
        before = now
        both = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both, larger_only=True).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        own = down.groupBy("a").agg(F.min("b").alias("b"))
        small = _toward_least(down, larger_only=False).unionByName(own)
        rows = stored(small.filter("a <> b").distinct(), "components")
    return rows.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        rows.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
