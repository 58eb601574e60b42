"""Flow CSV text: split lines into the 49 fields and read them under a profile.

Input is a table of raw lines (``file_name, line_no, line`` plus an id), as a
line-oriented landing zone or ``spark.read.text`` would produce. Each file
starts with a header; data lines are CSV with fields split at commas outside
double quotes. Splitting uses Spark's own CSV parser (``from_csv``) with a
declared all-text schema, after counting fields so that short and long lines
can be rejected instead of padded or cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.parse import failed_rows, parsed_rows, profile_ok_flags
from flowsentry.schema import FLOW_FIELDS, csv_header, flow_schema

N_FIELDS = len(FLOW_FIELDS)

# Spark CSV options that keep padding and read empty and "" fields as NULL.
CSV_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    # Inside quotes only a doubled quote is special; a backslash is text.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside double-quoted segments, plus one."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_header``, ``is_data`` and ``n_fields`` to a table of raw lines."""
    is_header = F.col("line_no") == 1
    is_empty = F.col("line").rlike(r"^\s*$")
    return lines.select(
        "*",
        is_header.alias("is_header"),
        (~is_header & ~is_empty).alias("is_data"),
        field_count(F.col("line")).alias("n_fields"),
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Data lines with exactly 49 fields, split into 49 text columns.

    Keeps every input column except ``line`` and adds the fields by name.
    """
    classified = classify_lines(lines)
    good = classified.filter(F.col("is_data") & (F.col("n_fields") == N_FIELDS))
    parsed = F.from_csv(F.col("line"), flow_schema("raw").simpleString(), CSV_READ_OPTIONS)
    keep = [c for c in lines.columns if c != "line"]
    # inline() turns the parsed record into plain columns produced once per
    # line; later filters on the fields then cannot be rewritten into
    # repeated from_csv calls.
    return good.select(*keep, F.inline(F.array(parsed)))


def scan_csv_lines(lines: DataFrame, profile: str = "raw") -> DataFrame:
    """Read CSV lines under a schema profile, dropping records that do not parse.

    Every field of a record is validated (not only the ones a later step
    reads), so the kept set does not depend on column pruning.
    Returns ``file_name, line_no`` and the 49 typed fields.
    """
    return parsed_rows(split_fields(lines), ["file_name", "line_no"], profile)


def csv_line_rejects(lines: DataFrame, profile: str = "wide") -> DataFrame:
    """Data lines that a profile rejects, with the reason.

    ``reason`` is ``field_count`` for a line without 49 fields, else
    ``bad_value`` naming the first failing field and its raw text.
    """
    classified = classify_lines(lines).filter("is_data")
    count_bad = classified.filter(F.col("n_fields") != N_FIELDS).select(
        F.col("line_id").alias("record_id"),
        F.lit("field_count").alias("reason"),
        F.lit(None).cast("string").alias("bad_column"),
        F.lit(None).cast("string").alias("bad_text"),
        F.col("n_fields"),
    )
    value_bad = failed_rows(split_fields(lines), ["line_id"], profile).select(
        F.col("line_id").alias("record_id"),
        F.lit("bad_value").alias("reason"),
        "bad_column",
        "bad_text",
        F.lit(N_FIELDS).alias("n_fields"),
    )
    return count_bad.unionByName(value_bad)


def csv_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines read, records kept under each profile, rejects, header check.

    One scan and one aggregation: every line is split once and judged under
    all four profiles in the same projection.
    """
    classified = classify_lines(lines)
    parsed = F.from_csv(F.col("line"), flow_schema("raw").simpleString(), CSV_READ_OPTIONS)
    splittable = F.col("is_data") & (F.col("n_fields") == N_FIELDS)
    # Lines that cannot be split get an all-NULL record; their profile flags are ignored.
    rec = classified.select(
        "file_name", "is_header", "is_data", splittable.alias("ok_raw"),
        (F.col("is_header") & (F.col("line") == F.lit(csv_header()))).alias("header_match"),
        F.inline(F.array(F.when(splittable, parsed))),
    )
    keys = ["file_name", "is_header", "is_data", "ok_raw", "header_match"]
    per_line = profile_ok_flags(rec, keys, ("int", "mixed", "wide"))
    for profile in ("int", "mixed", "wide"):
        per_line = per_line.withColumn(f"ok_{profile}", F.col("ok_raw") & F.col(f"ok_{profile}"))
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("is_data"), 1)).alias("n_data"),
        F.count(F.when(F.col("ok_raw"), 1)).alias("kept_raw"),
        F.count(F.when(F.col("ok_int"), 1)).alias("kept_int"),
        F.count(F.when(F.col("ok_mixed"), 1)).alias("kept_mixed"),
        F.count(F.when(F.col("ok_wide"), 1)).alias("kept_wide"),
        F.max(F.when(F.col("is_header"), F.col("header_match"))).alias("header_ok"),
    ).select(
        "file_name", "n_lines", "n_data", "kept_raw", "kept_int", "kept_mixed", "kept_wide",
        (F.col("n_data") - F.col("kept_wide")).alias("n_rejected"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
    )


def read_flow_csv(spark, path: str, profile: str = "raw", header: bool = True) -> DataFrame:
    """Read flow CSV files directly with a declared schema (never inferred).

    Records are read as text first and typed afterwards, so malformed records
    are dropped by whole-record validation (every field checked), not only
    for the columns a later step happens to read.
    """
    raw = (
        spark.read.option("header", str(header).lower())
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "true")
        .schema(flow_schema("raw").add("_corrupt_record", "string"))
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .csv(path)
    )
    ok = raw.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    return parsed_rows(ok, [], profile)
