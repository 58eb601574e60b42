"""Counters of recent connections against a plain loop over the flows in order."""

from __future__ import annotations

import random

import pytest

from flowsentry.operators.recent import COUNTERS, connection_counters
from flowsentry.plans import flows as jobs

FIELDS = ("srcip", "sport", "dstip", "dsport", "service")


def counted(flows, recent):
    """Flows as dictionaries, counted one after the other."""
    flows = sorted((f for f in flows if f["ltime"] is not None), key=lambda f: (f["ltime"], f["flow_id"]))
    out = {}
    for i, flow in enumerate(flows):
        window = flows[max(0, i - recent + 1) : i + 1]
        out[flow["flow_id"]] = tuple(
            None if any(flow[c] is None for c in compared) else sum(all(w[c] == flow[c] for c in compared) for w in window)
            for compared in COUNTERS.values()
        )
    return out


@pytest.mark.parametrize(("recent", "block"), [(100, 100_000), (100, 130), (7, 7), (1, 5)])
def test_equal_to_a_plain_loop(spark, recent, block):
    rng = random.Random(recent)
    # Made-up flows: one source has a third of them, many share a time, and some lack fields.
    flows = [
        {"flow_id": i, "ltime": rng.choice([None, *range(40)])} | {c: rng.choice(["a", "a", "b", "c", "-", None]) for c in FIELDS}
        for i in range(700)
    ]
    schema = "flow_id long, ltime long, " + ", ".join(f"{c} string" for c in FIELDS)
    rows = connection_counters(spark.createDataFrame(flows, schema), recent, block).collect()
    assert len(rows) == sum(f["ltime"] is not None for f in flows)
    assert {r.flow_id: tuple(r)[1:] for r in rows} == counted(flows, recent)


def test_no_flows(spark):
    schema = "flow_id long, ltime long, " + ", ".join(f"{c} string" for c in FIELDS)
    assert connection_counters(spark.createDataFrame([], schema)).count() == 0


def test_flow_table(spark, odd):
    rows = jobs.connection_counters(spark, odd).collect()
    typed = spark.read.parquet(f"{odd}/flow_records.parquet").selectExpr(
        "flow_id", "try_cast(trim(ltime) as long) ltime", *FIELDS
    )
    assert {r.flow_id: tuple(r)[1:] for r in rows} == counted([r.asDict() for r in typed.collect()], 100)
