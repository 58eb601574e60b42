"""Jobs over raw flow CSV text: scans under each profile, file checks and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.times import utc_day
from flowsentry.schema import FLOW_FIELDS
from flowsentry.session import fresh_dir
from flowsentry.sources import csv_lines, tables

# Files that one load writes for each flow day, at most.
DAY_FILES = 8


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines read as 49 text fields: header skipped, padding kept, empty as NULL."""
    return csv_lines.scan_csv_lines(tables.flow_csv_lines(spark, data_dir), "raw")


def csv_scan_typed_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines under the integer profile; records that do not parse are dropped."""
    return csv_lines.scan_csv_lines(tables.flow_csv_lines(spark, data_dir), "int")


def csv_scan_typed_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines under the mixed profile (int and float32); bad records dropped."""
    return csv_lines.scan_csv_lines(tables.flow_csv_lines(spark, data_dir), "mixed")


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: lines, data lines, records kept per profile, rejects, header check."""
    return csv_lines.csv_file_summary(tables.flow_csv_lines(spark, data_dir))


def ingest_flow_csv(lines: DataFrame, table_path: str) -> DataFrame:
    """Load CSV lines into a typed flow table partitioned by flow day, with its rejects.

    Every load gets a number and folders of its own under ``table_path``:
    typed flows, rejected lines with their reason, and last a list of the
    files it holds. Readers take each file's rows from its latest load only,
    so a file loaded again replaces all its rows, on whatever days they lie,
    and a load that failed midway is never seen. One load runs at a time.
    Returns the table as stored.
    """
    spark = lines.sparkSession
    loads = tables.read_if_there(spark, f"{table_path}/loads")
    number = 0 if loads is None else (loads.agg(F.max("load")).first()[0] or 0) + 1
    typed = csv_lines.scan_csv_lines(lines, "wide").withColumn("flow_day", utc_day("stime"))
    # Rows of one day go to a few tasks, not to a file from every task.
    spread = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(DAY_FILES))
    typed.repartition("flow_day", spread).write.partitionBy("flow_day").parquet(f"{table_path}/flows/load={number}")
    rejects = csv_lines.csv_line_rejects(lines, "wide").join(
        lines.select(F.col("line_id").alias("record_id"), "file_name", "line_no"), "record_id"
    )
    rejects.write.parquet(f"{table_path}/rejects/load={number}")
    files = lines.select("file_name").distinct().withColumn("load", F.lit(number))
    files.write.mode("append").parquet(f"{table_path}/loads")
    return read_flow_table(spark, table_path)


def _current(spark: SparkSession, table_path: str, part: str) -> DataFrame:
    """Rows of ``part`` that come from the latest load of their file."""
    latest = spark.read.parquet(f"{table_path}/loads").groupBy("file_name").agg(F.max("load").alias("load"))
    return spark.read.parquet(f"{table_path}/{part}").join(latest, ["file_name", "load"])


def read_flow_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the typed flow table back in its documented column order."""
    return _current(spark, table_path, "flows").select(
        "file_name", "line_no", *FLOW_FIELDS, F.col("flow_day").cast("date").alias("flow_day")
    )


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Lines that the latest load of each file rejected, with their reason."""
    return _current(spark, table_path, "rejects").drop("load")


def ingest_csv_to_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV lines of ``data_dir`` into a fresh typed table under the shared folder."""
    return ingest_flow_csv(tables.flow_csv_lines(spark, data_dir), fresh_dir(spark, "flow_table"))
