"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has one bit for each bit position that most hashes of
its word shingles set. Documents link where fingerprints differ in few bits.

Only distinct fingerprints are compared, and only those that agree in at least
``BLOCKS - max_bits`` of ``BLOCKS`` blocks of bits, which no linked pair
fails to do. Within such a bucket, each fingerprint's distances to fixed
reference fingerprints (its pivot coordinates) are tabled once: two
fingerprints whose coordinates differ by more than ``max_bits`` anywhere can't
be that close, and the survivors are compared bit by bit. A bucket gives a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.components import connected_components
from flowsentry.llm.tables import read_table, stored
from flowsentry.llm.tokens import mix

SEED = 42
BLOCKS = 7
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def fingerprint_of(text: str | None, shingle: int = 4) -> int:
    """SimHash of one text: lower-case A-Z, words joined by one space, shingles of ``shingle`` words.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts, stops = [0, *ends[:-1].tolist()], (ends[shingle - 1 :] - 1).tolist() or [len(line)]
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def simhash(text: str | Column, shingle: int = 4) -> Column:
    """Fingerprints of a text column, as signed 64-bit integers."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprint(text)


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join each set of fingerprints reachable from one another, one fewer than the set has."""
    pivots = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest, queue = np.arange(len(prints)), []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        close = np.flatnonzero(np.abs(pivots[rest] - pivots[at]).max(axis=1, initial=0) <= max_bits)
        close = close[np.bitwise_count(prints[rest[close]] ^ prints[at]) <= max_bits]
        for other in rest[close]:
            yield at, other
            queue.append(other)
        rest = np.delete(rest, close)


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within whole buckets, given in order of their keys."""
    begin = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    size = np.diff(np.append(begin, len(keys)))
    two = begin[size == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
    left, right = [two], [two + 1]
    for b, n in zip(begin[size > 2], size[size > 2]):
        pairs = np.array(list(_forest(prints[b : b + n], max_bits)), dtype=np.int64).reshape(-1, 2)
        left.append(b + pairs[:, 0])
        right.append(b + pairs[:, 1])
    a, b = (prints[np.concatenate(x)].view(np.int64) for x in (left, right))
    return pd.DataFrame({"a": a, "b": b})


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints (column ``print``) differing in at most ``max_bits``."""
    width = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = []
    for kept in combinations(range(BLOCKS), BLOCKS - max_bits):
        mask = sum(((1 << width[i + 1]) - (1 << width[i])) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    keyed = prints.select("print", F.explode(keys).alias("key")).repartition("key").sortWithinPartitions("key", "print")

    def linked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["key"].iloc[-1]
            if held and held[-1]["key"].iloc[-1] == last and batch["key"].iloc[0] == last:
                held.append(batch)
                continue
            whole = pd.concat([*held, batch[batch["key"] != last]])
            yield _links(whole["key"].to_numpy(), whole["print"].to_numpy().view(np.uint64), max_bits)
            held = [batch[batch["key"] == last]]
        if held:
            whole = pd.concat(held)
            yield _links(whole["key"].to_numpy(), whole["print"].to_numpy().view(np.uint64), max_bits)

    return keyed.mapInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents by near-equal text: ``doc_id, print, component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents
    link where fingerprints differ in at most ``max_bits`` bits (below
    ``BLOCKS``), and ``component_id`` is the least ``doc_id`` reachable over
    links, its own included. Null and empty texts have fingerprint 0 and link
    like any other. Repeated rows stay repeated; an empty table gives no rows.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    prints = stored(docs.select("doc_id", simhash("text", shingle).alias("print")), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(link_fingerprints(first.select("print"), max_bits))
    named = first.join(groups.withColumnRenamed("node", "print"), "print")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = named.join(least, "component").select("print", "component_id")
    whole = first.join(linked, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(whole, "print").select("doc_id", "print", "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id, fingerprint, component_id``."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the least ``doc_id``; columns unchanged.

    Rows without a ``doc_id`` can't be told apart and are all kept.
    """
    groups = near_duplicates(docs.filter("doc_id is not null"), shingle, max_bits)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
