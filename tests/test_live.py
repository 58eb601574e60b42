"""Live monitoring: incidents, detection quality, hourly counts and drift against plain Python."""

from __future__ import annotations

import datetime
import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from flowsentry.operators.drift import feature_drift
from flowsentry.operators.incidents import alert_incidents
from flowsentry.plans import live
from flowsentry.schema import FEATURE_FIELDS, TEXT_FEATURES, flow_schema


def incidents_of(alerts, pause=1800):
    """Alerts as (srcip, stime, dstip, prediction), grouped one after the other."""
    by_source, out = defaultdict(list), set()
    for alert in alerts:
        by_source[alert[0]].append(alert)
    for source, own in by_source.items():
        own.sort(key=lambda a: a[1])
        run = []
        for alert in own + [(source, float("inf"), None, None)]:
            if run and alert[1] - run[-1][1] > pause:
                targets = {a[2] for a in run} - {None}
                out.add((source, run[0][1], run[-1][1], len(run), len(targets), tuple(sorted({a[3] for a in run}))))
                run = []
            run.append(alert)
    return out


def as_set(incidents):
    return {(*r[:5], tuple(r[5])) for r in incidents.collect()}


def test_incidents_equal_plain_grouping(spark):
    rng = random.Random(4)
    alerts = [("busy", rng.randrange(-50_000, 400_000), f"t{rng.randrange(99)}", rng.choice(["DoS", "Worms"])) for _ in range(3000)]
    alerts += [(f"s{rng.randrange(30)}", rng.randrange(0, 100) * 900, rng.choice([None, "a", "b"]), "Generic") for _ in range(900)]
    # Pauses of exactly the limit and one second more, at the edges of slots.
    alerts += [("edge", t, "a", "DoS") for t in (0, 1800, 3600, 5401, 7199, 8999, 10_800, 10**18)]
    table = spark.createDataFrame([(*a, 1) for a in alerts], "srcip string, stime long, dstip string, prediction string, n long")
    assert as_set(alert_incidents(table)) == incidents_of(alerts)
    assert alert_incidents(table.limit(0)).count() == 0


def message(partition, offset, uuid=None, **fields):
    value = json.dumps(fields | ({"UUID": uuid} if uuid else {})).encode()
    return (None, bytearray(value), "flows-live", partition, offset, datetime.datetime(2026, 3, 2), 0)


# Made-up messages: redeliveries that replace the first message, and times in nanoseconds or missing.
MESSAGES = [
    message(1, 5, "a", stime="7200", attack_cat="DoS"), message(0, 9, "a", stime="3600", attack_cat=" Fuzzers"),
    message(0, 3, "a", stime="10", attack_cat="Backdoor"), message(1, 6, "a", stime="0", attack_cat="Worms"),
    message(0, 1, stime="20"), message(0, 2, stime="3599"), message(1, 1, "b", stime="-1", attack_cat="DoS"), message(1, 7, "b", stime="-1", attack_cat="DoS"),
    message(0, 4, "c", stime="1772442000000000000", attack_cat="DoS"), message(0, 5, srcip="x"), message(0, 6, stime="12s"),
]


def test_drift_equals_a_direct_calculation(spark):
    schema = flow_schema("wide")
    rng = random.Random(8)

    def flows(n, shift):
        rows = []
        for _ in range(n):
            row = {f.name: None for f in schema}
            row |= {"srcip": rng.choice(["a", "b", f"c{shift}"]), "dur": rng.random() + shift / 4, "sbytes": rng.randrange(5) * 2**60, "proto": rng.choice(["tcp", None])}
            row |= {"stime": rng.choice([None, 2**62 + rng.randrange(3) + shift]), "sload": 1.0 if shift else None}
            rows.append(row)
        return rows

    before, after = flows(500, 0), flows(300, 1)
    got = {r.feature: r for r in feature_drift(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()}
    assert set(got) == set(FEATURE_FIELDS)
    for name, r in got.items():
        a, b = ([row[name] for row in rows if row[name] is not None] for rows in (before, after))
        assert (r.n_training, r.n_live, r.null_share_live) == (len(a), len(b), 1 - len(b) / 300)
        if not a or not b:
            assert r.distance is None
        elif name in TEXT_FEATURES:
            assert r.distance == pytest.approx(sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2)
            assert r.unseen_share == pytest.approx(sum(v not in a for v in b) / len(b))
        else:
            assert r.distance == pytest.approx(max(abs(np.mean([v <= x for v in a]) - np.mean([v <= x for v in b])) for x in {*a, *b}))


def test_a_flow_file_with_odd_times_and_quotes_is_loaded(spark, tmp_path):
    from flowsentry.plans.csv_files import ingest_flow_csv
    from flowsentry.schema import FLOW_FIELDS

    plain = dict.fromkeys(FLOW_FIELDS, "") | {"srcip": '"a\\"', "sport": "7", "stime": "1772442000000000000", "service": '"say ""hi"", then"'}
    lines = [(0, "f", 1, ",".join(FLOW_FIELDS)), (1, "f", 2, ",".join(plain[c] for c in FLOW_FIELDS))]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    row = ingest_flow_csv(table, os.path.join(tmp_path, "flows")).first()
    assert (row.srcip, row.sport, row.service, row.stime, row.flow_day) == ("a\\", 7, 'say "hi", then', 1772442000000000000, None)
