"""Connectors of the verdict sinks and the flow topic.

:func:`search_index_options` and :func:`document_store_options` give the options
for an Elasticsearch index and a MongoDB collection, both written by document id;
they need the connector packages. What reaches them is already the first
message of its id (see ``first_messages``), so a write by id never replaces a
better document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def first_per_id(batch: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Keep the first message (smallest partition, then offset) of each id in a batch."""
    w = Window.partitionBy(id_col).orderBy("partition", "offset")
    return batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def search_index_options(resource: str, nodes: str, id_col: str = "doc_id") -> dict[str, str]:
    """Elasticsearch connector options: upsert each document under its id."""
    return {
        "es.resource": resource,
        "es.nodes": nodes,
        "es.mapping.id": id_col,
        "es.write.operation": "upsert",
        "es.batch.size.entries": "5000",
    }


def document_store_options(uri: str, database: str, collection: str, id_col: str = "doc_id") -> dict[str, str]:
    """MongoDB connector options: replace-or-insert by id, NULL fields kept absent."""
    return {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "operationType": "replace",
        "idFieldList": id_col,
        "upsertDocument": "true",
        "ignoreNullValues": "true",
    }


def connector_batch_writer(fmt: str, options: dict[str, str]):
    """``foreachBatch`` function writing each batch (first message per id) through a connector."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        first_per_id(batch).write.format(fmt).options(**options).mode("append").save()

    return write


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write keyless messages (a ``value`` column) to a Kafka topic from the executors.

    Each task produces its own rows in bulk; nothing passes through the
    driver. Needs the ``spark-sql-kafka`` package on the classpath.
    """
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
