"""Parquet tables of a data directory, read lazily so scans prune and push down."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FLOW_TABLES = ("flow_records", "flow_csv_lines", "flow_messages", "flow_scores", "model_classes")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_if_there(spark: SparkSession, path: str, schema: str | None = None, kind: str = "parquet") -> DataFrame | None:
    """The table at ``path`` (Parquet unless ``kind`` says otherwise), or None if the path does not exist; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet keeps its declared schema (nothing is inferred)."""
    return spark.read.parquet(table_path(data_dir, name))


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled flows: ``flow_id`` plus the 49 fields as exported text."""
    return read_table(spark, data_dir, "flow_records")


def flow_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text: ``line_id, file_name, line_no, line``."""
    return read_table(spark, data_dir, "flow_csv_lines")


def flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-log records (broker layout: key, value, topic, partition, offset, ...)."""
    return read_table(spark, data_dir, "flow_messages")


def flow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions: ``flow_id, model, prediction, scored_at``."""
    return read_table(spark, data_dir, "flow_scores")


def model_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label dictionaries saved with each model: ``model, class_index, class_value``."""
    return read_table(spark, data_dir, "model_classes")
