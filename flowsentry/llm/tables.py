"""Reading corpus tables, intermediate tables on shared storage, and labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str, tidy: bool = False) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps neither repeat the work nor lose it with an executor. With
    ``tidy``, Spark removes the shuffle files of the work as soon as the table is written.
    """
    path = fresh_dir(df.sparkSession, purpose)
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, tidy or before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(key, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_fewer_texts(spark: SparkSession, rows: int = 500) -> None:
    """Let this session hand Python ``rows`` rows at a time instead of Spark's 10,000.

    Ten thousand long texts take hundreds of megabytes in each task, on both sides.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def id_remainder(column: str, divisor: int) -> Column:
    """Repeatable number below ``divisor`` drawn from an id's decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int = 20_000
) -> DataFrame:
    """Columns ``text, label`` of at most ``per_class`` labelled documents of each class (0 and 1).

    The sample is fixed by the ids. Texts over ``longest`` characters are left
    out of it, so its size has a bound whatever the corpus holds.
    """
    picked = None
    for value in (0, 1):
        ids = (
            labels.filter(F.col(label) == value).select(F.col("doc_id").alias("_id"))
            .orderBy(F.xxhash64("_id"), "_id").limit(per_class).select("_id", F.lit(value).alias("label"))
        )
        picked = ids if picked is None else picked.unionByName(ids)
    rows = docs.filter(F.char_length("text") <= longest).select(F.col("doc_id").alias("_id"), "text")
    return rows.join(F.broadcast(picked.distinct()), "_id").select("text", "label")
