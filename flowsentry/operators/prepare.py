"""Label cleaning, inspection and keyed sampling of flow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.keyed import keyed_part, keyed_sample_condition
from flowsentry.functions.labels import binary_truth, class_name, clean_attack_cat
from flowsentry.schema import KNOWN_FAMILIES, TARGET


def normalize_labels(flows: DataFrame, column: str = TARGET, key: str = "flow_id") -> DataFrame:
    """Raw family, cleaned family and class name of every flow; no row dropped."""
    return flows.select(
        key,
        F.col(column).alias("attack_cat"),
        clean_attack_cat(column).alias("attack_cat_clean"),
        class_name(clean_attack_cat(column)).alias("class_name"),
    )


def with_clean_labels(flows: DataFrame, column: str = TARGET) -> DataFrame:
    """Replace the family column by its cleaned value (other columns untouched)."""
    return flows.withColumn(column, clean_attack_cat(column))


def distinct_labels(flows: DataFrame, column: str = TARGET) -> DataFrame:
    """Distinct family values (NULL included) before and after cleaning, with counts.

    Grouping the raw value first (map-side combined) leaves a tiny table, so
    the cleaned counts come from re-grouping that table, not a second scan.
    """
    raw = flows.groupBy(F.col(column).alias("attack_cat")).agg(F.count(F.lit(1)).alias("n"))
    clean = raw.groupBy(clean_attack_cat("attack_cat").alias("attack_cat")).agg(F.sum("n").alias("n"))
    return raw.select(F.lit("raw").alias("stage"), "attack_cat", "n").unionByName(
        clean.select(F.lit("clean").alias("stage"), "attack_cat", F.col("n").cast("bigint").alias("n"))
    )


def class_distribution(flows: DataFrame, column: str = TARGET) -> DataFrame:
    """Flows per class name with their share of all flows and a competition rank."""
    per_raw = flows.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    per_class = per_raw.groupBy(class_name(clean_attack_cat("v")).alias("class_name")).agg(
        F.sum("n").cast("bigint").alias("n")
    )
    everything = Window.partitionBy()
    return per_class.select(
        "class_name",
        "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("n"))).cast("int").alias("rank"),
    )


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Rows (all of them) and top-level columns of one table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def preview_rows(flows: DataFrame, n: int = 6, key: str = "flow_id") -> DataFrame:
    """The ``n`` rows with the smallest key, unchanged: a repeatable preview."""
    return flows.orderBy(key).limit(n)


def keyed_sample(flows: DataFrame, fraction: float, seed: int = 0, key: str = "flow_id") -> DataFrame:
    """Bernoulli sample without replacement, decided per key (layout independent)."""
    return flows.filter(keyed_sample_condition(key, fraction, seed))


def keyed_split(flows: DataFrame, train_fraction: float = 0.7, seed: int = 0, key: str = "flow_id") -> DataFrame:
    """Tag each row ``part`` = train or test; disjoint and covering, not stratified."""
    return flows.withColumn("part", keyed_part(key, train_fraction, seed))


def label_consistency_check(flows: DataFrame, key: str = "flow_id") -> DataFrame:
    """Flows whose attack flag contradicts their family, with the kind of conflict."""
    fam = clean_attack_cat(TARGET)
    flag = F.trim(F.col("label"))
    issue = (
        F.when(flag.isNull() | ~flag.isin("0", "1"), F.lit("bad_label"))
        .when((flag == "1") & fam.isNull(), F.lit("attack_without_family"))
        .when((flag == "0") & fam.isNotNull(), F.lit("family_on_benign"))
    )
    return flows.select(key, "label", "attack_cat", issue.alias("issue")).filter(F.col("issue").isNotNull())


def unseen_attack_families(flows: DataFrame) -> DataFrame:
    """Cleaned family values outside the known nine, with flows and distinct sources."""
    fam = clean_attack_cat(TARGET)
    unseen = flows.select(fam.alias("attack_cat_clean"), "srcip").filter(
        F.col("attack_cat_clean").isNotNull() & ~F.col("attack_cat_clean").isin(*KNOWN_FAMILIES)
    )
    # Count per (family, source) first so hot sources are combined map-side.
    per_source = unseen.groupBy("attack_cat_clean", "srcip").agg(F.count(F.lit(1)).alias("n"))
    return per_source.groupBy("attack_cat_clean").agg(
        F.sum("n").cast("bigint").alias("n"), F.count("srcip").alias("n_sources")
    )


def binary_targets(flows: DataFrame) -> DataFrame:
    """Add ``truth`` = attack / benign from the label flag (NULL when invalid)."""
    return flows.withColumn("truth", binary_truth("label"))
