"""Bulk delivery of documents: a Spark data source with one client for each task.

A store is reached through a client, opened once for each partition of a batch.
Documents go to it in bulk and are staged; when all tasks are done the batch is
published as a whole. A failed batch is discarded, and a batch that is delivered
again replaces itself, so neither leaves a copy.

:class:`FolderClient` keeps documents as JSON lines in a folder on any file
system that Arrow can write. A client of a database has the same four methods: bulk
upserts by id need no staging, so there ``publish`` and ``discard`` do nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from flowsentry.sources.tables import read_if_there
from flowsentry.streaming.sinks import first_per_id

BULK = 1000


class FolderClient:
    """Writes the documents of one task to a file of its own, and publishes batches by listing their files."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.out = f"{uuid.uuid4().hex}.json", None

    def stage(self, documents: list[dict]) -> None:
        """Send documents in bulk."""
        if self.out is None:
            self.files.create_dir(f"{self.folder}/parts")
            self.out = self.files.open_output_stream(f"{self.folder}/parts/{self.name}")
        self.out.write("".join(json.dumps(d, default=str) + "\n" for d in documents).encode())

    def close(self) -> str | None:
        """End the task's work; returns what ``publish`` needs to know about it."""
        if self.out is None:
            return None
        self.out.close()
        return self.name

    def publish(self, batch: str, staged: list[str]) -> None:
        """Make the staged documents the contents of ``batch``."""
        self.files.create_dir(f"{self.folder}/batches")
        with self.files.open_output_stream(f"{self.folder}/batches/{batch}.json") as out:
            out.write("".join(json.dumps({"batch": batch, "file": name}) + "\n" for name in staged).encode())

    def discard(self, staged: list[str]) -> None:
        """Forget staged documents: files that no batch lists are never read."""


@dataclass
class Staged(WriterCommitMessage):
    part: str | None


class BulkWriter(DataSourceWriter):
    """Sends each partition's rows in bulk through a client of its own."""

    def __init__(self, connect: Callable[[dict], FolderClient], options: dict):
        self.connect, self.options = connect, options

    def write(self, rows: Iterator) -> Staged:
        client = self.connect(self.options)
        try:
            for some in batched(rows, BULK):
                client.stage([row.asDict(recursive=True) for row in some])
        finally:
            part = client.close()
        return Staged(part)

    def commit(self, messages: list) -> None:
        self.connect(self.options).publish(self.options["batch"], [m.part for m in messages if m and m.part])

    def abort(self, messages: list) -> None:
        self.connect(self.options).discard([m.part for m in messages if m and m.part])


def bulk_source(name: str, connect: Callable[[dict], FolderClient]) -> type[DataSource]:
    """A data source ``name`` that writes through ``connect(options)``; the option ``batch`` names what is written."""

    class BulkSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema, overwrite: bool) -> BulkWriter:
            return BulkWriter(connect, dict(self.options))

    return BulkSource


class DocumentStore:
    """Documents in a folder, one for each id; ``writer`` tells the batches of several jobs apart."""

    def __init__(self, path: str, writer: str = "job"):
        self.path, self.writer = path, writer

    def write_batch(self, documents: DataFrame, epoch_id: int) -> None:
        """Deliver a batch; the same batch again replaces what it wrote before."""
        documents.sparkSession.dataSource.register(bulk_source("document_folder", lambda options: FolderClient(options["folder"])))
        options = {"folder": self.path, "batch": f"{self.writer}-{epoch_id}"}
        documents.write.format("document_folder").options(**options).mode("append").save()

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The published documents. Where a better message replaced an id's first one, only the better counts."""
        staged = read_if_there(spark, f"{self.path}/parts", schema, "json")
        if staged is None:
            return spark.createDataFrame([], schema)
        batches = spark.read.schema("batch string, file string").json(f"{self.path}/batches").select("file").distinct()
        return first_per_id(staged.withColumn("file", F.col("_metadata.file_name")).join(batches, "file").drop("file"))
