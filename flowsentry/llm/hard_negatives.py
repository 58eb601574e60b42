"""Hard negatives: for an anchor and a row like it, the closest rows of other classes.

Every vector is turned by a fixed rotation and kept as one bit for each
component, with the alignment of that code with the vector. Bit counts against
a coarsely rounded anchor estimate an inner product, and by the Cauchy-Schwarz
inequality the parts that code and rounding leave out can't move it beyond a
known interval. Rows whose whole interval lies too low or outside the range asked
for are passed over; the others are scored exactly, in integers.

All rows are dealt into blocks of bounded size. Each anchor visits every block
as one row of a stream and leaves behind its few best matches there, so no task
holds more than one block, whatever the number of rows, anchors or classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.tables import stored

SCALE = 256
LEVELS = 15  # an anchor's components are rounded to 4 bits
BLOCK_ROWS = 65_536
LEAST_BLOCK_ROWS = 4096
# Anchors compared with a block at a time: their intervals fit a processor's cache.
ANCHORS_AT_ONCE = 16


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``size`` components."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]


def whole_numbers(vectors: Iterable) -> np.ndarray:
    """Vectors with every component x as the whole number floor(256 x)."""
    return np.floor(SCALE * np.stack(list(vectors)).astype(np.float64)).astype(np.int64)


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes (64 bits in a word), their alignment with the vectors, and the vectors' lengths."""
    rows, size = numbers.shape
    turned = numbers @ rotation(size)
    length = np.sqrt((turned**2).sum(axis=1))
    aligned = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(max(size, 1))
    return _words(turned > 0), np.minimum(aligned, 1.0), length


def _words(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), max(1, -(-bits.shape[1] // 64)) * 64), dtype=bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def intervals(anchors: np.ndarray, codes: np.ndarray, aligned: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each anchor (rows) with each encoded vector (columns)."""
    size = anchors.shape[1]
    turned = anchors @ rotation(size)
    low = turned.min(axis=1, initial=0)[:, None]
    step = np.maximum((turned.max(axis=1, initial=0)[:, None] - low) / LEVELS, 1e-300)
    level = np.rint((turned - low) / step).astype(np.uint8)
    rounded = low + step * level
    left_out = np.sqrt(((turned - rounded) ** 2).sum(axis=1))[:, None]
    counts = np.zeros((len(anchors), len(codes)))
    for word in range(codes.shape[1]):
        column = codes[:, word]
        counts += low * np.bitwise_count(column)
        for bit in range(4):
            plane = _words(level >> bit & 1 == 1)[:, word, None]
            counts += step * (1 << bit) * np.bitwise_count(plane & column)
    # The code is a unit vector with components of equal size: plus where a bit is set, else minus.
    along = (2 * counts - rounded.sum(axis=1)[:, None]) / np.sqrt(max(size, 1))
    across = np.sqrt(np.maximum((rounded**2).sum(axis=1)[:, None] - along**2, 0))
    reach = (across * np.sqrt(1 - aligned**2) + left_out) * length
    middle = along * aligned * length
    slack = 1e-6 + 1e-9 * np.sqrt((turned**2).sum(axis=1))[:, None] * length  # for rounding in floating point
    return middle - reach - slack, middle + reach + slack


class Block:
    """Rows of one block, in order of their ids."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels, self.vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), rows["embedding"].to_numpy()
        self.codes = np.frombuffer(b"".join(rows["code"]), dtype=np.uint64).reshape(len(rows), -1)
        self.aligned, self.length = rows["aligned"].to_numpy(), rows["length"].to_numpy()

    def best(self, anchor: np.ndarray, wanted: np.ndarray, ranges: list, least: np.ndarray, greatest: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows among ``wanted`` that may be one of the ``most`` best of a range of scores, with their scores."""
        keep = np.zeros(len(self.ids), dtype=bool)
        for low, high in ranges:
            inside = np.sort(least[wanted & (least >= low) & (greatest <= high)])
            bar = inside[-most] if len(inside) >= most else low
            keep |= wanted & (greatest >= max(bar, low)) & (least <= high)
        at = np.flatnonzero(keep)
        if not len(at):
            return at, np.zeros(0, dtype=np.int64)
        scores = whole_numbers(self.vectors[at]) @ anchor
        order = np.lexsort((self.ids[at], -scores))
        at, scores = at[order], scores[order]
        chosen = np.zeros(len(at), dtype=bool)
        for low, high in ranges:
            chosen[np.flatnonzero((scores >= low) & (scores <= high))[:most]] = True
        return at[chosen], scores[chosen]


def _matches(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, most: int) -> DataFrame:
    """``anchor_id, vec_id, score``: rows that hold every anchor's ``most`` best matches, and few others.

    ``anchors`` carry ``ranges``, the bounds of the scores wanted.
    """
    home = F.lit(blocks).cast("long") * F.size("embedding")  # vectors of another size don't meet
    dealt = rows.withColumn("block", home + F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("visits", F.lit(False))
    dealt = dealt.withColumn("ranges", F.lit(None).cast("array<array<long>>"))
    nowhere = F.lit(None)
    visits = anchors.select(
        "vec_id", "label", "embedding", nowhere.cast("binary").alias("code"), nowhere.cast("double").alias("aligned"),
        nowhere.cast("double").alias("length"), F.explode(F.sequence(home, home + (blocks - 1))).alias("block"), F.lit(True).alias("visits"), "ranges",
    )

    def meet(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, held, block = None, [], None
        for batch in batches:
            for (number, visiting), part in batch.groupby(["block", "visits"], sort=True):
                if number != here:
                    here, held, block = number, [], None
                if not visiting:
                    held.append(part)
                elif held:
                    block = block or Block(pd.concat(held))
                    yield from _visit(block, part, same_label, most)

    together = dealt.unionByName(visits).repartition(blocks, "block").sortWithinPartitions("block", "visits", "vec_id")
    return together.mapInPandas(meet, "anchor_id long, vec_id long, score long")


def _visit(block: Block, anchors: pd.DataFrame, same_label: bool, most: int) -> Iterator[pd.DataFrame]:
    for begin in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.iloc[begin : begin + ANCHORS_AT_ONCE]
        numbers = whole_numbers(some["embedding"])
        least, greatest = intervals(numbers, block.codes, block.aligned, block.length)
        for i, (anchor, label, ranges) in enumerate(zip(some["vec_id"], some["label"], some["ranges"])):
            wanted = (block.labels == label) & (block.ids != anchor) if same_label else block.labels != label
            at, scores = block.best(numbers[i], wanted, [tuple(r) for r in ranges], least[i], greatest[i], most)
            yield pd.DataFrame({"anchor_id": anchor, "vec_id": block.ids[at], "score": scores})


def _encoded(vectors: DataFrame) -> DataFrame:
    """Usable rows, one for each id, with the code, alignment and length of their vectors."""

    @F.pandas_udf("code binary, aligned double, length double")
    def code(embeddings: pd.Series) -> pd.DataFrame:
        made = pd.DataFrame(index=embeddings.index, columns=["code", "aligned", "length"])
        for _, same in embeddings.groupby(embeddings.map(len)):
            words, aligned, length = encode(whole_numbers(same))
            made.loc[same.index, "code"] = pd.Series([w.tobytes() for w in words], index=same.index, dtype=object)
            made.loc[same.index, "aligned"], made.loc[same.index, "length"] = aligned, length
        return made.astype({"aligned": float, "length": float})

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("one")).select("vec_id", "one.*")
    return stored(one.select("*", code("embedding").alias("coded")).select("vec_id", "label", "embedding", "coded.*"), "coded-vectors")


def _first(matches: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` highest-scored rows for each key, ties by smaller id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Callable[[Column], Column] = lambda vec_id: vec_id % 100 == 0,
    positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id, label, embedding``; other columns are ignored. The
    score of two rows is the inner product of their vectors, each component x
    taken as floor(256 x). An anchor's positives are the ``positives``
    best-scored other rows of its label. For each of them, the ``negatives``
    best-scored rows of other labels come back whose score is at least ``least`` and
    at most ``most`` percent of the positive's: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Ties go to the smaller id.

    Rows with a null id, label, vector or component, a component that isn't
    finite, or an empty vector take no part. Of rows that share an id, the one
    with the least label, then vector, counts. Only vectors with equally many
    components are compared. Scores must fit 64 bits. An empty table gives no rows.
    """
    rows = _encoded(vectors)
    parallel = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = rows.count()
    blocks = max(1, -(-total // BLOCK_ROWS), min(parallel, -(-total // LEAST_BLOCK_ROWS)))
    anchors = rows.filter(is_anchor(F.col("vec_id"))).select("vec_id", "label", "embedding")
    everything = F.array(F.array(F.lit(-(2**63)), F.lit(2**63 - 1)))
    near = _matches(rows, anchors.withColumn("ranges", everything), blocks, True, positives)
    near = stored(_first(near, ["anchor_id"], positives).drop("rank"), "positives")

    # The least and greatest whole number n with least * score <= 100 n <= most * score.
    low = -F.expr(f"(-score * {least} - pmod(-score * {least}, 100)) div 100")
    high = F.expr(f"(score * {most} - pmod(score * {most}, 100)) div 100")
    wanted = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), low.alias("low"), high.alias("high"))
    ranges = wanted.filter("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.array("low", "high")).alias("ranges"))
    far = _matches(rows, anchors.join(ranges, "vec_id"), blocks, False, negatives)
    pairs = far.join(wanted, "anchor_id").filter("score between low and high")
    return _first(pairs, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
