"""Jobs over the labelled flow table: cleaning, inspection, typing and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.parse import parse_fields
from flowsentry.functions.wire import flow_json
from flowsentry.operators import prepare, profile, recent, wide
from flowsentry.sources import csv_lines, tables
from flowsentry.schema import NUMERIC_FIELDS


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow with its raw family, cleaned family and class name (benign = Normal)."""
    return prepare.normalize_labels(tables.flow_records(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct family values before and after cleaning, NULL included, with counts."""
    return prepare.distinct_labels(tables.flow_records(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per class name with share and rank."""
    return prepare.class_distribution(tables.flow_records(spark, data_dir))


def duplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of flows captured more than once under different ids."""
    return profile.duplicate_flows(tables.flow_records(spark, data_dir))


def label_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose attack flag contradicts their attack family."""
    return prepare.label_consistency_check(tables.flow_records(spark, data_dir))


def unseen_attack_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family values outside the nine known families, so new attacks get noticed."""
    return prepare.unseen_attack_families(tables.flow_records(spark, data_dir))


def top_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 source addresses by attack flows, with their main family."""
    return profile.top_attack_sources(tables.flow_records(spark, data_dir), 20)


def top_targeted_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attack family, the five destinations it hit most often."""
    return profile.top_targeted_destinations(tables.flow_records(spark, data_dir), 5)


def approx_distinct_sources_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct sources per class (exact on small classes)."""
    return profile.approx_distinct_sources_per_class(tables.flow_records(spark, data_dir))


def parse_flows_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows typed under the wide profile; unparsable records left out (see flow_rejects)."""
    return wide.parse_flows(tables.flow_records(spark, data_dir), "wide")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of the 42 numeric fields of the typed flows."""
    typed = parse_flows_wide(spark, data_dir)
    return profile.approx_feature_quantiles(typed, NUMERIC_FIELDS)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values and range of every typed field."""
    return profile.feature_profile(parse_flows_wide(spark, data_dir))


def flow_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records and CSV lines the wide profile rejects, with the reason."""
    records = wide.flow_record_rejects(tables.flow_records(spark, data_dir)).select(
        F.lit("flow_records").alias("source"), "*"
    )
    lines = csv_lines.csv_line_rejects(tables.flow_csv_lines(spark, data_dir)).select(
        F.lit("flow_csv_lines").alias("source"), "*"
    )
    return records.unionByName(lines).select(
        "source", "record_id", "reason", "bad_column", "bad_text", F.col("n_fields").cast("int")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six flows with the smallest ids, unchanged."""
    return prepare.preview_rows(tables.flow_records(spark, data_dir), 6)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each input table."""
    out = None
    for name in tables.FLOW_TABLES:
        shape = prepare.table_shape(tables.read_table(spark, data_dir, name), name)
        out = shape if out is None else out.unionByName(shape)
    return out


def keyed_sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.65, seed: int = 0) -> DataFrame:
    """Ids of a repeatable Bernoulli sample of flows."""
    return prepare.keyed_sample(tables.flow_records(spark, data_dir).select("flow_id"), fraction, seed)


def keyed_train_test_split(spark: SparkSession, data_dir: str, train_fraction: float = 0.7, seed: int = 0) -> DataFrame:
    """Every flow id tagged train or test."""
    return prepare.keyed_split(tables.flow_records(spark, data_dir).select("flow_id"), train_fraction, seed)


def encode_flow_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow rendered as its wire message (compact JSON, NULL fields left out)."""
    return tables.flow_records(spark, data_dir).select("flow_id", flow_json().alias("json"))


def connection_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven counters of recent connections, worked out from the flows themselves."""
    end, _ = parse_fields("wide", ["ltime"])
    return recent.connection_counters(tables.flow_records(spark, data_dir).withColumn("ltime", end[0]))
