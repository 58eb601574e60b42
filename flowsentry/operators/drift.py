"""Distance between two tables' distributions, feature by feature.

Both tables are reduced to counts for each feature and value. For numbers, the
counts are put in order by range over the whole cluster; running totals within a
slice, on top of the totals of the slices before it, give both cumulative shares
at every value. No feature's values meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.schema import FEATURE_FIELDS, TEXT_FEATURES, WIDE_DOUBLE_FIELDS
from flowsentry.session import shared_dir

SIDES = ("training", "live")


def _value_counts(flows: DataFrame, side: str) -> DataFrame:
    """``feature, text, whole, real`` (the value, by its kind) and rows of each side; all NULL for missing values."""
    kinds = {"text": "string", "whole": "long", "real": "double"}
    cells = []
    for name in FEATURE_FIELDS:
        own = "text" if name in TEXT_FEATURES else "real" if name in WIDE_DOUBLE_FIELDS else "whole"
        value = [(F.col(name) if kind == own else F.lit(None)).cast(t).alias(kind) for kind, t in kinds.items()]
        cells.append(F.struct(F.lit(name).alias("feature"), *value))
    counts = flows.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    return counts.select("cell.*", *[(F.col("n") if s == side else F.lit(0).cast("long")).alias(s) for s in SIDES])


def _largest_gap(numbers: DataFrame, totals: DataFrame) -> DataFrame:
    """``feature, gap``: the largest difference between the cumulative shares of both sides."""
    spark = numbers.sparkSession
    shared_dir(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Slices depend on sampled bounds, so they are fixed before they are used twice.
    sliced = numbers.repartitionByRange(slices, "feature", "whole", "real").withColumn("slice", F.spark_partition_id()).checkpoint()
    sizes = sliced.groupBy("feature", "slice").agg(*[F.sum(s).alias(s) for s in SIDES])
    earlier = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("feature", "slice", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_ahead") for s in SIDES])
    so_far = Window.partitionBy("feature", "slice").orderBy("whole", "real").rowsBetween(Window.unboundedPreceding, 0)
    running = sliced.select("feature", "slice", *[F.sum(s).over(so_far).alias(s) for s in SIDES])
    # One row for each feature and slice, and one for each feature.
    placed = running.join(F.broadcast(ahead), ["feature", "slice"]).join(F.broadcast(totals), "feature")
    training, live = (F.try_divide(F.col(s) + F.col(f"{s}_ahead"), F.col(f"n_{s}")) for s in SIDES)
    return placed.groupBy("feature").agg(F.max(F.abs(training - live)).alias("gap"))


def feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """One row for each of the 47 features of two tables of typed flows.

    ``distance`` runs from 0 (equal shares of all values) to 1 (nothing in
    common): for numbers the largest difference between cumulative shares, for
    text half the summed difference of the shares. It is NULL if a side has no values.
    ``unseen_share`` is the share of live texts that no training flow has.
    """
    counts = _value_counts(training, "training").unionByName(_value_counts(live, "live"))
    counts = counts.groupBy("feature", "text", "whole", "real").agg(*[F.sum(s).alias(s) for s in SIDES]).persist()
    missing = F.coalesce("text", F.col("whole").cast("string"), F.col("real").cast("string")).isNull()
    known = counts.groupBy("feature").agg(
        *[F.sum(F.when(~missing, F.col(s)).otherwise(0)).alias(f"n_{s}") for s in SIDES], *[F.sum(s).alias(f"rows_{s}") for s in SIDES]
    )
    texts = counts.filter("text is not null").join(F.broadcast(known), "feature")
    shares = [F.try_divide(F.col(s), F.col(f"n_{s}")) for s in SIDES]
    texts = texts.groupBy("feature").agg(
        (F.sum(F.abs(shares[0] - shares[1])) / 2).alias("apart"), F.sum(F.when(F.col("training") == 0, F.col("live")).otherwise(0)).alias("unseen")
    )
    numbers = _largest_gap(counts.filter("text is null").filter(~missing).drop("text"), known)
    both = (F.col("n_training") > 0) & (F.col("n_live") > 0)
    features = training.sparkSession.createDataFrame([(f,) for f in FEATURE_FIELDS], "feature string")
    rows = features.join(known, "feature", "left").join(texts, "feature", "left").join(numbers, "feature", "left")
    rows = rows.na.fill(0, [f"{kind}_{s}" for kind in ("n", "rows") for s in SIDES])
    return rows.select(
        "feature", "n_training", "n_live",
        *[F.try_divide(F.col(f"rows_{s}") - F.col(f"n_{s}"), F.col(f"rows_{s}")).alias(f"null_share_{s}") for s in SIDES],
        F.when(both, F.coalesce("apart", "gap")).alias("distance"),
        F.when(F.col("feature").isin(TEXT_FEATURES), F.try_divide(F.coalesce("unseen", F.lit(0)), F.col("n_live"))).alias("unseen_share"),
    )
