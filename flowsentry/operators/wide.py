"""Typing text flows under the lossless wide profile, with a reject table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.parse import failed_rows, judged_rows, parsed_rows
from flowsentry.schema import FLOW_FIELDS


def parse_flows(flows: DataFrame, profile: str = "wide", key: str = "flow_id") -> DataFrame:
    """Typed flows that parse under ``profile``; text fields are left unchanged."""
    return parsed_rows(flows, [key], profile)


def judged_flows(flows: DataFrame, profile: str = "wide", key: str = "flow_id") -> DataFrame:
    """Typed flows and rejected ones together, told apart by ``bad_column``; for jobs that need both."""
    return judged_rows(flows, [key], profile)


def flow_record_rejects(flows: DataFrame, profile: str = "wide", key: str = "flow_id") -> DataFrame:
    """Records the profile rejects: the first failing field and its raw text."""
    return reject_records(failed_rows(flows, [key], profile), key)


def reject_records(failed: DataFrame, key: str = "flow_id") -> DataFrame:
    """Failed rows in the shape of the quarantine."""
    return failed.select(
        F.col(key).alias("record_id"),
        F.lit("bad_value").alias("reason"),
        "bad_column",
        "bad_text",
        F.lit(len(FLOW_FIELDS)).alias("n_fields"),
    )
