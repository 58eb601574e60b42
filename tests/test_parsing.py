"""Typed parsing, CSV splitting, label cleaning and keyed draws on small built rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.functions.keyed import keyed_uniform
from flowsentry.functions.labels import class_name, clean_attack_cat
from flowsentry.functions.parse import strict_parse, wide_parse
from flowsentry.schema import FLOW_FIELDS
from flowsentry.sources import csv_lines


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_wide_integer_rules(spark):
    values = ["7", " 7 ", "", "   ", None, "+5", "-3", "0x000b", "-", "0.5", "4000000000", "99999999999999999999", "1e3"]
    v, ok = wide_parse("v", T.LongType())
    got = {r["v_in"]: (r["val"], r["ok"]) for r in _one_col(spark, values).select(F.col("v").alias("v_in"), v.alias("val"), ok.alias("ok")).collect()}
    assert got["7"] == (7, True) and got[" 7 "] == (7, True)
    assert got[""] == (None, True) and got["   "] == (None, True) and got[None] == (None, True)
    assert got["+5"] == (5, True) and got["-3"] == (-3, True)
    assert got["4000000000"] == (4000000000, True)
    for bad in ["0x000b", "-", "0.5", "99999999999999999999", "1e3"]:
        assert got[bad][1] is False, bad


def test_wide_decimal_rules(spark):
    values = ["0.5", " 1.25 ", "3", ".5", "5.", "-1e-3", "2E5", "NaN", "0.5s", "inf", "", None]
    v, ok = wide_parse("v", T.DoubleType())
    got = {r["v_in"]: (r["val"], r["ok"]) for r in _one_col(spark, values).select(F.col("v").alias("v_in"), v.alias("val"), ok.alias("ok")).collect()}
    assert got["0.5"] == (0.5, True) and got[" 1.25 "] == (1.25, True) and got["3"] == (3.0, True)
    assert got[".5"] == (0.5, True) and got["5."] == (5.0, True) and got["-1e-3"] == (-0.001, True) and got["2E5"] == (200000.0, True)
    for bad in ["NaN", "0.5s", "inf"]:
        assert got[bad][1] is False, bad
    assert got[""] == (None, True) and got[None] == (None, True)


def test_strict_int_and_float_rules(spark):
    values = ["7", " 7 ", " ", "2147483647", "2147483648", "-2147483648", "NaN", "0.25", None]
    vi, oki = strict_parse("v", T.IntegerType())
    vf, okf = strict_parse("v", T.FloatType())
    rows = {
        r["v_in"]: r
        for r in _one_col(spark, values)
        .select(F.col("v").alias("v_in"), vi.alias("i"), oki.alias("ok_i"), vf.alias("f"), okf.alias("ok_f"))
        .collect()
    }
    assert rows["7"]["ok_i"] and rows["7"]["i"] == 7
    assert not rows[" 7 "]["ok_i"] and not rows[" "]["ok_i"]
    assert rows["2147483647"]["ok_i"] and not rows["2147483648"]["ok_i"] and rows["-2147483648"]["ok_i"]
    assert not rows["NaN"]["ok_i"] and rows["NaN"]["ok_f"]
    assert rows["0.25"]["ok_f"] and rows["0.25"]["f"] == 0.25 and not rows["0.25"]["ok_i"]
    assert rows[None]["ok_i"] and rows[None]["ok_f"]


def test_label_cleaning_is_idempotent_and_exact(spark):
    values = [" Fuzzers ", " Fuzzers", "Backdoor", "Backdoors", " Shellcode ", "backdoor", "DOS", "", "  ", None, "Ransomware"]
    df = _one_col(spark, values).select(
        F.col("v"), clean_attack_cat("v").alias("c"), clean_attack_cat(clean_attack_cat("v")).alias("cc"),
        class_name(clean_attack_cat("v")).alias("name"),
    )
    got = {r["v"]: (r["c"], r["cc"], r["name"]) for r in df.collect()}
    assert got[" Fuzzers "][0] == "Fuzzers" and got[" Fuzzers"][0] == "Fuzzers"
    assert got["Backdoor"][0] == "Backdoors" and got[" Shellcode "][0] == "Shellcode"
    assert got["backdoor"][0] == "backdoor" and got["DOS"][0] == "DOS"
    assert got[""][0] is None and got["  "][0] is None and got[None][2] == "Normal"
    assert all(c == cc for c, cc, _ in got.values())


def test_keyed_draws_are_layout_independent_and_nested(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "flow_id")
    u1 = {r["flow_id"]: r["u"] for r in df.repartition(7).select("flow_id", keyed_uniform("flow_id", "sample").alias("u")).collect()}
    u2 = {r["flow_id"]: r["u"] for r in df.coalesce(1).select("flow_id", keyed_uniform("flow_id", "sample").alias("u")).collect()}
    assert u1 == u2
    small = {k for k, u in u1.items() if u < 0.15}
    large = {k for k, u in u1.items() if u < 0.65}
    assert small <= large and 0 < len(small) < len(large) < 2000
    split = {r["flow_id"]: r["u"] for r in df.select("flow_id", keyed_uniform("flow_id", "split").alias("u")).collect()}
    assert split != u1


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_csv_split_counts_fields_outside_quotes(spark):
    header = ",".join(FLOW_FIELDS)
    good = ["x"] * 49
    good[47] = '"Generic"'
    quoted_comma = ["1"] * 49
    quoted_comma[0] = '"10.0.0.1,extra"'
    padded = ["1"] * 49
    padded[0] = " 10.0.0.2 "
    padded[1] = '""'
    rows = [
        (1, "f.csv", 1, header),
        (2, "f.csv", 2, ",".join(good)),
        (3, "f.csv", 3, ",".join(quoted_comma)),
        (4, "f.csv", 4, ",".join(["1"] * 48)),
        (5, "f.csv", 5, ",".join(["1"] * 50)),
        (6, "f.csv", 6, ""),
        (7, "f.csv", 7, "#" * 3000),
        (8, "f.csv", 8, ",".join(padded)),
    ]
    raw = csv_lines.scan_csv_lines(_lines(spark, rows), "raw")
    got = {r["line_no"]: r for r in raw.collect()}
    assert set(got) == {2, 3, 8}
    assert got[2]["attack_cat"] == "Generic"
    assert got[3]["srcip"] == "10.0.0.1,extra"
    assert got[8]["srcip"] == " 10.0.0.2 " and got[8]["sport"] is None
    rejects = {r["record_id"]: r for r in csv_lines.csv_line_rejects(_lines(spark, rows), "wide").collect()}
    assert rejects[4]["reason"] == "field_count" and rejects[4]["n_fields"] == 48
    assert rejects[5]["n_fields"] == 50 and rejects[7]["n_fields"] == 1
    assert rejects[2]["reason"] == "bad_value" and rejects[2]["bad_column"] == "sport" and rejects[2]["bad_text"] == "x"
    assert 6 not in rejects and 1 not in rejects
