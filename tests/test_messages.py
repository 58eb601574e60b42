"""Message judging, stable ids and wire-format round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from flowsentry.functions.wire import flow_json
from flowsentry.schema import FLOW_FIELDS
from flowsentry.sources import tables

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _messages(spark, values, topic="flows-live"):
    import datetime

    ts = datetime.datetime(2026, 3, 2)
    rows = [(None, None if v is None else v.encode(), topic, 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_flow_json_round_trips_through_decoding(spark, sf001):
    flows = tables.flow_records(spark, sf001)
    encoded = flows.select("flow_id", flow_json().alias("json"))
    back = encoded.select(
        "flow_id", F.from_json("json", ", ".join(f"`{c}` string" for c in FLOW_FIELDS)).alias("r")
    ).select("flow_id", "r.*")
    diff = back.exceptAll(flows.select("flow_id", *FLOW_FIELDS))
    assert diff.count() == 0
    assert encoded.filter(F.col("json").contains(":null")).count() == 0
