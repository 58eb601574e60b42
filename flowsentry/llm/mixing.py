"""Mixing the documents of several sources to target weights.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words. The mix is a row of slots, grouped into output shards. How many
of a shard's slots each source gets is a multinomial draw; what the draws leave
over or short of the sources' targets is made up for in the last shards. A slot's
number within its source, sent through a pseudorandom permutation of that
source's blocks, names the block to join. A source's last slot takes only as many
words as its target still needs, so small sources reach theirs too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.llm.tables import read_table, stored
from flowsentry.llm.tokens import WORD, mix

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
# Documents of one source are numbered in groups of about this many words.
GROUP_WORDS = 1_000_000
# Shards whose counts one task adds up.
GROUP_SHARDS = 65_536


def word_count(text: str | Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words that the mix takes from each source: adds ``target`` to ``source, source_size``.

    Sources in code-point order, null last, get the weights in turn and share
    ``share`` times all words by weight. A target stops at ``most`` times its
    source's words, and what that leaves over goes to the others by weight
    until no target is above. The table has one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limit in order of limit / weight. The first whose limit exceeds its share
    # of what is left, and all behind it, stay below theirs.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    reach = F.col("limit") / F.col("weight")
    free = F.when(reach > left / heavy, F.struct(reach.alias("reach"), (left / heavy).alias("level")))
    rows = rows.withColumn("free", free).withColumn("level", F.min("free").over(everything)["level"])
    target = F.least("limit", F.col("weight") * F.coalesce("level", F.lit(float("inf"))))
    return rows.select("source", "source_size", target.alias("target"))


def permuted(k: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1``, one for each key, sends ``k``.

    A four-round Feistel network permutes the next even power of two; what
    falls outside is sent on until it falls inside.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = k.astype(np.uint64), np.arange(len(k))
    while len(todo):
        h, m = half[todo], low[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(1, 5):
            left, right = right, left ^ (mix(right + key[todo] * np.uint64(turn * 2 + 1)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _placed(docs: DataFrame) -> DataFrame:
    """Adds to each document with words where its first word stands among its source's words.

    Documents are numbered by two sums, one within groups fixed by a hash and
    one over the groups, so that no task needs all documents of a source.
    """
    groups = F.greatest(F.lit(1), F.ceil(F.col("source_size") / GROUP_WORDS))
    rows = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), groups)).filter("size > 0")
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("at", F.sum("size").over(inside) - F.col("size"))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    parts = parts.withColumn("ahead", F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words"))
    same = F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.part") == F.col("p.part"))
    return rows.alias("r").join(parts.alias("p"), same).select("r.*", (F.col("at") + F.col("ahead")).alias("place"))


def _drawn(shares: np.ndarray, total: int, seed: int, spark: SparkSession) -> DataFrame:
    """For each shard and source with slots there: ``shard, which, count``, and ``begin``, the source's slots in earlier shards."""

    def draw(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                size = min(SHARD_SLOTS, total - shard * SHARD_SLOTS)
                count = np.random.default_rng([seed, shard]).multinomial(size, shares)
                which = np.flatnonzero(count)
                yield pd.DataFrame({"shard": shard, "which": which, "count": count[which], "place": (np.cumsum(count) - count)[which]})

    drawn = spark.range(-(-total // SHARD_SLOTS)).mapInPandas(draw, "shard long, which int, count long, place long")
    drawn = drawn.withColumn("part", F.floor(F.col("shard") / GROUP_SHARDS))
    inside = Window.partitionBy("which", "part").orderBy("shard")
    parts = drawn.groupBy("which", "part").agg(F.sum("count").alias("slots"))
    parts = parts.withColumn("ahead", F.sum("slots").over(Window.partitionBy("which").orderBy("part")) - F.col("slots")).drop("slots")
    drawn = drawn.withColumn("inside", F.sum("count").over(inside) - F.col("count")).join(parts, ["which", "part"])
    return drawn.select("shard", "which", "count", "place", (F.col("inside") + F.col("ahead")).alias("begin"))


def _slots(targets: DataFrame, seed: int) -> DataFrame:
    """Slots of the mix: ``shard, slot, source, block, take``, with ``take`` words wanted of the block.

    The driver holds one row for each source.
    """
    spark, schema = targets.sparkSession, "shard long, slot long, source string, block long, take long"
    plan = targets.filter("source_size > 0").orderBy(F.col("source").asc_nulls_last()).collect()
    size, words = (np.array([r[c] for r in plan], dtype=np.float64).round().astype(np.int64) for c in ("source_size", "target"))
    if not words.sum():
        return spark.createDataFrame([], schema)
    names, blocks, (turns, rest) = np.array([r["source"] for r in plan], dtype=object), -(-size // BLOCK_WORDS), np.divmod(words, size)
    slots = turns * blocks + -(-rest // BLOCK_WORDS)
    total = int(slots.sum())
    drawn = stored(_drawn(slots / total, total, seed, spark), "shard-counts")
    had = {r["which"]: r["n"] for r in drawn.groupBy("which").agg(F.sum("count").alias("n")).collect()}
    short, shard = [], -(-total // SHARD_SLOTS)
    for which, wanted in enumerate(slots.tolist()):
        for begin in range(had.get(which, 0), wanted, SHARD_SLOTS):
            short.append((shard + len(short), which, min(SHARD_SLOTS, wanted - begin), 0, begin))
    drawn = drawn.unionByName(spark.createDataFrame(short, drawn.schema))

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = batch.iloc[i : i + 256]
                count = rows["count"].to_numpy()
                which, shard, begin, place = (np.repeat(rows[c].to_numpy(), count) for c in ("which", "shard", "begin", "place"))
                step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                nth = begin + step
                turn, k = np.divmod(nth, blocks[which])
                # A source's last block may be short; it comes last in every turn, so that all before it are full.
                full = np.maximum(blocks[which] - 1, 1)
                keys = mix((which.astype(np.uint64) << np.uint64(32)) + turn.astype(np.uint64) + np.uint64(seed))
                block = np.where(k == blocks[which] - 1, k, permuted(np.minimum(k, full - 1), full, keys))
                take = np.where(turn == turns[which], np.minimum(BLOCK_WORDS, rest[which] - k * BLOCK_WORDS), BLOCK_WORDS)
                slot = permuted(place + step, np.full(len(which), SHARD_SLOTS), mix(shard.astype(np.uint64) + np.uint64(seed)))
                dealt = pd.DataFrame({"shard": shard, "slot": shard * SHARD_SLOTS + slot, "source": names[which], "block": block, "take": take})
                yield dealt[nth < slots[which]]

    return drawn.mapInPandas(deal, schema)


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17, with_text: bool = True
) -> DataFrame:
    """The mix, one row for each piece of a document in a slot.

    Columns ``shard, slot, source, block, doc_id, start, words`` and, unless
    ``with_text`` is false, ``text``: ``words`` words of the document from word
    ``start`` on, with the white space before each. ``docs`` needs ``doc_id,
    source, text``; others are ignored. A null source is a source; documents
    without words take no part. Sources reach their targets (``source_targets``)
    to within a word, and no word is taken more often than ``most`` rounded up. The
    same documents always give the same mix. An empty table gives no rows.
    """
    sized = docs.select("doc_id", "source", "text", word_count("text").alias("size"))
    return _mixed(sized, _targets(sized, weights, share, most), seed, with_text)


def _targets(sized: DataFrame, weights=(3, 1, 2), share=1.5, most=2.0) -> DataFrame:
    return stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")


def _mixed(sized: DataFrame, targets: DataFrame, seed: int, with_text: bool) -> DataFrame:
    text = F.col("text") if with_text else F.lit(None).cast("string")
    rows = sized.select("doc_id", "source", "size", text.alias("text"))
    known = F.broadcast(targets.select(F.col("source").alias("named"), "source_size"))
    # Equal rows are told apart by number alone, as any order among them gives the same pieces.
    placed = _placed(rows.join(known, F.col("source").eqNullSafe(F.col("named"))).withColumn("row", F.xxhash64("text")))
    first, last = (F.floor(x / BLOCK_WORDS) for x in (F.col("place"), F.col("place") + F.col("size") - 1))

    def piece(words: Column | None):
        def cut(block: Column) -> Column:
            start = F.greatest(F.lit(0), block * BLOCK_WORDS - F.col("place"))
            end = F.least(F.col("size"), (block + 1) * BLOCK_WORDS - F.col("place"))
            before = F.col("place") + start - block * BLOCK_WORDS
            fields = [block.alias("block"), start.alias("start"), (end - start).alias("whole"), before.alias("before")]
            if words is not None:
                fields.append(F.array_join(F.slice(words, start.cast("int") + 1, (end - start).cast("int")), "").alias("text"))
            return F.struct(*fields)

        return cut

    blocks = F.sequence(first, last)
    if with_text:
        # The words are one lambda variable, so that each text is split once, not once for each block.
        split = F.array(_spaced_words("text"))
        pieces = F.flatten(F.transform(split, lambda words: F.transform(blocks, piece(words))))
    else:
        pieces = F.transform(blocks, piece(None))
    cut = placed.select("doc_id", F.col("source").alias("of"), F.explode(pieces).alias("piece")).select("doc_id", "of", "piece.*")
    slots = _slots(targets, seed)
    joined = slots.join(cut, slots["source"].eqNullSafe(cut["of"]) & (slots["block"] == cut["block"]))
    joined = joined.withColumn("words", F.least("whole", F.col("take") - F.col("before"))).filter("words > 0")
    if with_text:
        some = F.array_join(F.slice(_spaced_words("text"), 1, F.col("words").cast("int")), "")
        joined = joined.withColumn("text", F.when(F.col("words") < F.col("whole"), some).otherwise(F.col("text")))
    return joined.select("shard", "slot", "source", slots["block"], "doc_id", "start", "words", *(["text"] if with_text else []))


def _spaced_words(text: str) -> Column:
    """Words of a text, each with the white space before it."""
    return F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes from every document: ``doc_id, size, source_size, target, taken``."""
    docs = read_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = _targets(sized)
    taken = _mixed(sized, targets, seed=17, with_text=False).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    of_source = F.broadcast(targets.withColumnRenamed("source", "named"))
    rows = sized.join(of_source, F.col("source").eqNullSafe(F.col("named"))).join(taken, "doc_id", "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
