"""From raw documents to a training mix.

Each stage takes all documents that the one before kept, and is stored before
the next begins, so that a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry.llm.decontaminate import drop_contaminated
from flowsentry.llm.mixing import mix_sources
from flowsentry.llm.secrets import redact_secrets
from flowsentry.llm.simhash import drop_near_duplicates
from flowsentry.llm.tables import read_table, send_fewer_texts, stored
from flowsentry.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    send_fewer_texts(spark)
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    send_fewer_texts(spark)
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    send_fewer_texts(spark)
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials inside texts; every document stays."""
    send_fewer_texts(spark)
    return redact_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the training mix: pieces of documents in slots and shards."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("secrets", remove_secrets),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
