"""Exploratory reports over flows: duplicates, top talkers, sketches, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.labels import class_name, clean_attack_cat
from flowsentry.schema import FLOW_FIELDS, NUMERIC_FIELDS, TARGET


def duplicate_flows(flows: DataFrame, key: str = "flow_id") -> DataFrame:
    """Groups of two or more records equal in all 49 fields (NULL equals NULL).

    Grouping on the full record is exact; the partial aggregation before the
    shuffle folds copies together map-side, so a hot group of copies costs
    one row per map task, not one per copy.
    """
    groups = flows.groupBy(*FLOW_FIELDS).agg(F.min(key).alias("first_flow_id"), F.count(F.lit(1)).alias("n_copies"))
    return groups.filter(F.col("n_copies") >= 2).select("first_flow_id", "n_copies", "srcip", "dstip", "stime")


def top_attack_sources(flows: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` sources by attack flows, with distinct families and the main one."""
    fam = clean_attack_cat(TARGET)
    per_pair = (
        flows.select("srcip", fam.alias("family"))
        .filter(F.col("family").isNotNull() & F.col("srcip").isNotNull())
        .groupBy("srcip", "family")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_source = per_pair.groupBy("srcip").agg(
        F.sum("n").cast("bigint").alias("n_attacks"),
        F.count(F.lit(1)).alias("n_families"),
        # Most frequent family; ties go to the smallest name.
        F.min_by("family", F.struct(-F.col("n"), F.col("family"))).alias("top_family"),
    )
    top = per_source.orderBy(F.desc("n_attacks"), F.asc("srcip")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_attacks"), F.asc("srcip"))).cast("int").alias("rank"),
        "srcip", "n_attacks", "n_families", "top_family",
    )


def top_targeted_destinations(flows: DataFrame, k: int = 5) -> DataFrame:
    """Per attack family, the ``k`` destinations hit most often.

    The rank filter lets Spark cut each family to its top rows inside every
    map task before the shuffle (window group limit), so no family's full
    destination list has to meet in one task.
    """
    fam = clean_attack_cat(TARGET)
    counts = (
        flows.select(fam.alias("family"), "dstip")
        .filter(F.col("family").isNotNull() & F.col("dstip").isNotNull())
        .groupBy("family", "dstip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("family").orderBy(F.desc("n"), F.asc("dstip"))
    return counts.select("family", F.row_number().over(w).alias("rank"), "dstip", "n").filter(
        F.col("rank") <= k
    ).select("family", F.col("rank").cast("int"), "dstip", "n")


def approx_distinct_sources_per_class(flows: DataFrame, log_size: int = 14) -> DataFrame:
    """Per class: exact flow count and a sketch estimate of distinct sources.

    A theta sketch of up to ``2 ** log_size`` hashes is exact below that many
    sources and within about one percent above, in one pass.
    """
    labelled = flows.select(class_name(clean_attack_cat(TARGET)).alias("class_name"), "srcip")
    return labelled.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("srcip", log_size)), F.lit(0)).cast("bigint").alias("approx_sources"),
    )


def approx_feature_quantiles(
    typed: DataFrame, columns: list[str] | None = None, accuracy: int = 1000
) -> DataFrame:
    """Deciles of numeric fields from one pass of Greenwald-Khanna sketches.

    ``accuracy`` bounds the rank error by ``n / accuracy``; 1000 keeps it
    ten times under one percent of the values.
    """
    columns = columns or NUMERIC_FIELDS
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"q__{c}"))
        aggs.append(F.count(c).alias(f"n__{c}"))
    wide = typed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"q__{c}").alias("values"),
                F.col(f"n__{c}").alias("n_values"),
            )
            for c in columns
        ]
    )
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    return long.select(
        "column_name",
        F.posexplode(F.coalesce(F.col("values"), F.array_repeat(F.lit(None).cast("double"), len(qs)))).alias("i", "value"),
        "n_values",
    ).select(
        "column_name",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        "value",
        "n_values",
    )


def feature_profile(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per field: NULL count, exact distinct count and range rendered as text.

    One pass counts every (field, value) pair, combined map-side; NULLs,
    distinct values and ranges all come from these counts. Numbers stay numbers
    until the range is rendered, as writing each one out costs more than counting it.
    """
    columns = columns or FLOW_FIELDS
    kinds = dict(typed.dtypes)

    def pair(c: str) -> Column:
        whole, real, none = kinds[c] in ("int", "bigint"), kinds[c] == "double", F.lit(None)
        # 0.0 and -0.0 are equal as numbers, so their texts tell them apart.
        text = F.when(F.col(c) == 0, F.col(c).cast("string")) if real else none if whole else F.col(c).cast("string")
        return F.struct(
            F.lit(columns.index(c)).alias("i"), (F.col(c) if whole else none).cast("bigint").alias("whole"),
            (F.col(c) if real else none).cast("double").alias("real"), text.cast("string").alias("text"),
        )

    counts = typed.select(F.inline(F.array(*map(pair, columns)))).groupBy("i", "whole", "real", "text").agg(F.count(F.lit(1)).alias("n"))
    missing = F.coalesce(F.col("whole").cast("double"), "real", F.when(F.col("text").isNotNull(), 0.0)).isNull()
    # Numbers first shrink to a row for each field: texts can't be compared in a hash table, and these are few.
    fields = counts.groupBy("i", "text").agg(
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("n_null"), F.count_if(~missing).alias("n_distinct"),
        *[f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("whole", "real")],
    ).groupBy("i").agg(
        F.sum("n_null").alias("n_null"), F.sum("n_distinct").alias("n_distinct"),
        *[f(f"{name}_{c}").alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("whole", "real")],
        F.min("text").alias("min_text"), F.max("text").alias("max_text"),
    )

    def rendered(end: str) -> Column:
        real = F.col(f"{end}_real")
        return F.coalesce(F.col(f"{end}_whole").cast("string"), F.when(real != 0, real.cast("string")), f"{end}_text").alias(f"{end}_value")

    found = fields.select("i", "n_null", "n_distinct", rendered("min"), rendered("max"))
    names = typed.sparkSession.createDataFrame(list(enumerate(columns)), "i int, column_name string")
    return names.join(F.broadcast(found), "i", "left").select(
        "column_name", F.coalesce("n_null", F.lit(0)).alias("n_null"), F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "min_value", "max_value"
    )
