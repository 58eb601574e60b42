"""Sketch-based and profiling reports against exact brute-force answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowsentry.operators import profile
from flowsentry.plans import csv_files, flows
from flowsentry.schema import FLOW_FIELDS, NUMERIC_FIELDS
from flowsentry.sources import tables
from flowsentry.functions.labels import class_name, clean_attack_cat


def test_distinct_sources_within_bound(spark, sf001):
    got = {r["class_name"]: r for r in flows.approx_distinct_sources_per_class(spark, sf001).collect()}
    rows = tables.flow_records(spark, sf001).select(class_name(clean_attack_cat("attack_cat")).alias("c"), "srcip").collect()
    exact, n = defaultdict(set), Counter()
    for r in rows:
        n[r["c"]] += 1
        if r["srcip"] is not None:
            exact[r["c"]].add(r["srcip"])
    assert set(got) == set(n)
    for c, r in got.items():
        assert r["n_flows"] == n[c]
        true = len(exact[c])
        if true < 100:
            assert r["approx_sources"] == true
        else:
            assert abs(r["approx_sources"] - true) <= 0.05 * true


def test_quantiles_within_rank_bound(spark, sf001):
    got = flows.approx_feature_quantiles(spark, sf001).collect()
    typed = flows.parse_flows_wide(spark, sf001).select(*NUMERIC_FIELDS).collect()
    assert len(got) == 9 * len(NUMERIC_FIELDS)
    for r in got:
        values = sorted(float(x[r["column_name"]]) for x in typed if x[r["column_name"]] is not None)
        assert r["n_values"] == len(values)
        if not values:
            assert r["value"] is None
            continue
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        target = r["q"] * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values), r


def test_feature_profile_counts(spark, sf001):
    got = {r["column_name"]: r for r in flows.feature_profile(spark, sf001).collect()}
    typed = flows.parse_flows_wide(spark, sf001).collect()
    assert set(got) == set(FLOW_FIELDS)
    for c in ["srcip", "sport", "dur", "ct_flw_http_mthd", "attack_cat"]:
        vals = [r[c] for r in typed]
        assert got[c]["n_null"] == sum(v is None for v in vals)
        assert got[c]["n_distinct"] == len({v for v in vals if v is not None})
    assert got["sport"]["max_value"] == str(max(r["sport"] for r in typed if r["sport"] is not None))


def test_feature_profile_reads_flows_once(spark, sf0001):
    plan = flows.feature_profile(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_feature_profile_ranges(spark):
    """Numbers range as numbers, text by bytes; a field without values has no range."""
    rows = [(9, -1.5, "b", None), (10, 0.0, "B", None), (None, None, None, None), (9, 2.0, "b", None)]
    got = profile.feature_profile(spark.createDataFrame(rows, "n bigint, x double, t string, none double"), ["n", "x", "t", "none"])
    assert sorted(map(tuple, got.collect())) == [
        ("n", 1, 2, "9", "10"), ("none", 4, 0, None, None), ("t", 1, 2, "B", "b"), ("x", 1, 3, "-1.5", "2.0"),
    ]


def test_csv_file_summary_matches_scans(spark, sf001):
    summary = {r["file_name"]: r for r in csv_files.csv_file_summary(spark, sf001).collect()}
    for profile, fn in [("kept_raw", csv_files.csv_scan_raw), ("kept_int", csv_files.csv_scan_typed_int),
                        ("kept_mixed", csv_files.csv_scan_typed_mixed)]:
        counts = Counter(r["file_name"] for r in fn(spark, sf001).select("file_name").collect())
        for f, r in summary.items():
            assert r[profile] == counts.get(f, 0), (profile, f)
    ingested = Counter(r["file_name"] for r in csv_files.ingest_csv_to_flow_table(spark, sf001).select("file_name").collect())
    for f, r in summary.items():
        assert r["kept_wide"] == ingested.get(f, 0)
        assert r["n_rejected"] == r["n_data"] - r["kept_wide"]
        assert r["header_ok"] is True


def test_reloading_a_file_replaces_its_rows(spark, sf0001, tmp_path):
    lines = tables.flow_csv_lines(spark, sf0001)
    table = str(tmp_path / "flows")
    before = csv_files.ingest_flow_csv(lines, table)
    counts = Counter(r["file_name"] for r in before.select("file_name").collect())
    name = max(counts, key=counts.get)
    flows = before.filter(F.col("file_name") == name).orderBy("flow_day", "line_no")
    kept = flows.first()["line_no"]
    # A corrected file: its header and a single flow, so that its other days lose all their rows.
    corrected = lines.filter((F.col("file_name") == name) & F.col("line_no").isin(1, kept))
    after = csv_files.ingest_flow_csv(corrected, table).select("file_name", "line_no").collect()
    assert Counter(r["file_name"] for r in after) == {**counts, name: 1}
    assert [r["line_no"] for r in after if r["file_name"] == name] == [kept]
    assert csv_files.read_quarantine(spark, table).filter(F.col("file_name") == name).count() == 0


def test_only_a_missing_table_counts_as_none(spark, tmp_path):
    assert tables.read_if_there(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        tables.read_if_there(spark, str(tmp_path / "broken"))
