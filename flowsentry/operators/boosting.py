"""Boosted trees for many classes at once: every class against the rest, in shared passes.

The trees of all classes grow together. A pass over the data sums up gradients
for every class, node, feature and value, and gives all classes their next
level, so the number of passes depends on rounds and depth alone, not on the number
of classes. Features come as bins: of a category, a split sends a set of values to the
right; of a number, all above a threshold.

Rows are packed into blocks, which Spark keeps and spreads. What a task
returns has a fixed size, and the driver sees only the chosen splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.session import fresh_dir

# The most frequent values have bins of their own. Rarer ones share the last with values never
# seen: to new flows, a value that few training flows had is as good as unknown.
BINS = 64
# Rounds after which the blocks are stored with their scores, so that a lost one is soon made again.
REFRESH = 20
STEADY = 1.0  # added to every sum of curvatures, so that few rows move a score little


def binned(indexes: list[str]) -> Column:
    """Dictionary indexes, the most frequent value first, as an array of bins."""
    return F.array(*[F.least(F.col(c), F.lit(BINS - 1)).cast("int") for c in indexes])


def number_cuts(rows: DataFrame, features: str, numbers: list[int]) -> dict[int, np.ndarray]:
    """Upper ends of the bins of the features that are ``numbers``, so that each bin has about as many rows.

    A value that fills several bins gets one of its own, and the rest are dealt anew
    among the other values. Otherwise a field that is mostly 0 would have hardly any.
    """

    def quantiles(values: dict[int, Column], shares: list[float]) -> dict[int, list[float]]:
        found = rows.agg(*[F.percentile_approx(v, shares, 1000) for v in values.values()]).first() if values else []
        return {i: q or [] for i, q in zip(values, found)}

    column = {i: F.col(features)[i] for i in numbers}
    cuts, common = {}, {}
    for i, q in quantiles(column, [n / BINS for n in range(1, BINS)]).items():
        values, times = np.unique(q, return_counts=True)
        cuts[i], common[i] = values, values[times > 1]
    others = {i: F.when(~column[i].isin(common[i].tolist()), column[i]) for i in numbers if len(common[i])}
    for i, q in quantiles(others, [n / BINS for n in range(1, BINS + 1)]).items():
        own = np.unique([np.nextafter(common[i], -np.inf), common[i]])
        room = BINS - 1 - len(own)
        rest = np.unique(q)
        cuts[i] = np.unique([*own, *rest[np.linspace(0, len(rest) - 1, min(room, len(rest))).astype(int)]])
    return cuts


@dataclass
class BoostedTrees:
    """Complete binary trees of every class and round.

    ``feature`` and ``values`` (the set of bins sent to the right, a bit each)
    have shape (classes, rounds, inner nodes), ``score`` (classes, rounds, leaves).
    ``cuts`` has the upper ends of the bins of each feature that is a number.
    """

    feature: np.ndarray
    values: np.ndarray
    score: np.ndarray
    cuts: dict[int, np.ndarray] = field(default_factory=dict)

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Summed scores of each row (rows, features) for every class."""
        return self._scores(np.ascontiguousarray(np.asarray(bins).T)).T

    def _scores(self, bins: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.feature), bins.shape[1]))
        for k, rounds in enumerate(self.feature):
            for r in range(len(rounds)):
                out[k] += self.score[k, r][_leaf(bins, self.feature[k, r], self.values[k, r])]
        return out

    def table(self, spark: SparkSession) -> DataFrame:
        """The trees as rows ``class_index, round, feature, values, score``; the cuts of a number are the score of class -1."""
        rows = [
            (k, r, self.feature[k, r].tolist(), self.values[k, r].view(np.int64).tolist(), self.score[k, r].tolist())
            for k in range(len(self.feature)) for r in range(self.feature.shape[1])
        ]
        rows += [(-1, i, [], [], cuts.tolist()) for i, cuts in self.cuts.items()]
        return spark.createDataFrame(rows, "class_index int, round int, feature array<int>, values array<long>, score array<double>")

    @classmethod
    def of_table(cls, table: DataFrame) -> "BoostedTrees":
        found = sorted(table.collect(), key=lambda r: (r["class_index"], r["round"]))
        rows = [r for r in found if r["class_index"] >= 0]
        classes = rows[-1]["class_index"] + 1
        feature, values, score = (np.array([r[c] for r in rows]).reshape(classes, -1, len(rows[0][c])) for c in ("feature", "values", "score"))
        return cls(feature, values.view(np.uint64), score, {r["round"]: np.array(r["score"]) for r in found if r["class_index"] < 0})


def _leaf(bins: np.ndarray, feature: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each row of ``bins`` (features, rows) among the nodes below the given levels of a tree."""
    rows = np.arange(bins.shape[1])
    at, first, cells = np.zeros(len(rows), dtype=np.int64), 0, bins.ravel()
    right = (values[:, None] >> np.arange(BINS, dtype=np.uint64) & np.uint64(1)).astype(np.int64).ravel()
    while first < len(feature):
        node = first + at
        at, first = 2 * at + right[node * BINS + cells[feature[node] * len(rows) + rows]], 2 * first + 1
    return at


def binned_numbers(features: Column, cuts: dict[int, np.ndarray]) -> Column:
    """An array of features as bins: numbers by their ``cuts``, all others as dictionary indexes."""

    @F.pandas_udf("array<int>")
    def place(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=object)
        x = np.stack(rows.to_list())
        bins = np.minimum(x, BINS - 1)
        for i, ends in cuts.items():
            bins[:, i] = np.searchsorted(ends, x[:, i])
        return pd.Series(list(bins.astype(np.int32)))

    return place(features)


def predicted_class(trees: BoostedTrees, bins: Column) -> Column:
    """Index of the class with the largest score, ties to the smaller one; trees of one class tell it (1) from the rest (0)."""

    @F.pandas_udf("double")
    def choose(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=float)
        scores = trees.scores(np.stack(rows.to_list()))
        return pd.Series((scores.argmax(axis=1) if scores.shape[1] > 1 else scores[:, 0] > 0).astype(float))

    return choose(bins)


def _packed(rows: DataFrame) -> DataFrame:
    """Rows ``bins, target`` in blocks: ``n`` rows, their bins feature by feature, and targets, as bytes."""

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bins = np.stack(batch["bins"].to_list()).astype(np.uint8)
                yield pd.DataFrame({"n": [len(batch)], "bins": [bins.T.tobytes()], "target": [batch["target"].to_numpy(np.int32).tobytes()]})

    return rows.select("bins", "target").mapInPandas(pack, "n long, bins binary, target binary")


def _next_level(blocks: RDD, told: Sequence[int], feature: np.ndarray, values: np.ndarray, step: float, ordered: list[int]) -> list:
    """Best split of every class's nodes on the next level: ``class * nodes + node, feature, values, left, right``."""
    nodes = feature.shape[1] + 1

    def sums(part: Iterable[tuple]) -> Iterator[tuple]:
        total = None
        for bins, target, scores in part:
            if total is None:
                total = np.zeros((len(told), 2, len(bins), nodes * BINS))
            for k, label in enumerate(told):
                chance = 1 / (1 + np.exp(-scores[k].astype(float)))
                slope, bend = (target == label) - chance, chance * (1 - chance)
                at = _leaf(bins, feature[k], values[k]) * BINS
                # One feature at a time: its sums are few enough to stay in the processor's cache.
                for f, column in enumerate(bins):
                    cell = at + column
                    total[k, 0, f] += np.bincount(cell, slope, nodes * BINS)
                    total[k, 1, f] += np.bincount(cell, bend, nodes * BINS)
        if total is not None:
            for k in range(len(told)):
                for node in range(nodes):
                    yield k * nodes + node, total[k, :, :, node * BINS : (node + 1) * BINS]

    parts = min(len(told) * nodes, blocks.getNumPartitions())
    added = blocks.mapPartitions(sums).reduceByKey(np.add, parts, int)
    return added.map(lambda cell: (cell[0], *_best_split(*cell[1], step, ordered))).collect()


def _best_split(slope: np.ndarray, bend: np.ndarray, step: float, ordered: Sequence[int] = ()) -> tuple:
    """Feature, values sent to the right, and scores of both sides, from a node's sums (features, bins).

    Ordered by their own best score, the values of the best split lie next to one another.
    The bins of ``ordered`` features keep their order.
    """
    order = np.argsort(slope / (bend + STEADY), axis=1, kind="stable")
    order[list(ordered)] = np.arange(BINS)
    left = [np.cumsum(np.take_along_axis(x, order, axis=1), axis=1) for x in (slope, bend)]
    right = [x[:, -1:] - x for x in left]
    gain = left[0] ** 2 / (left[1] + STEADY) + right[0] ** 2 / (right[1] + STEADY)
    best = np.unravel_index(gain.argmax(), gain.shape)
    whole = slope[0].sum(), bend[0].sum()
    if gain[best] <= whole[0] ** 2 / (whole[1] + STEADY) + 1e-9:
        return 0, 0, step * whole[0] / (whole[1] + STEADY), 0.0
    bits = np.bitwise_or.reduce(np.uint64(1) << order[best[0], best[1] + 1 :].astype(np.uint64), initial=np.uint64(0))
    scores = [step * s[0][best] / (s[1][best] + STEADY) for s in (left, right)]
    return int(best[0]), int(bits.astype(np.int64)), *scores


def boost(
    rows: DataFrame, classes: int | Sequence[int], rounds: int = 100, depth: int = 5, step: float = 0.1, cuts: dict[int, np.ndarray] | None = None
) -> BoostedTrees:
    """Fit the trees of all classes on ``bins`` (see :func:`binned`) and ``target`` (class index).

    ``classes`` is their number, or those that are to be told from all others, with logistic loss.
    Features with ``cuts`` are numbers (see :func:`binned_numbers`). It takes ``depth``
    passes over the data for each round.
    """
    spark, base = rows.sparkSession, fresh_dir(rows.sparkSession, "boosting")
    told = range(classes) if isinstance(classes, int) else classes
    _packed(rows).write.parquet(base)
    stored = spark.read.parquet(base)
    parts = max(spark.sparkContext.defaultParallelism, stored.rdd.getNumPartitions())

    def opened(row) -> tuple:
        bins = np.frombuffer(row.bins, dtype=np.uint8).reshape(-1, row.n)
        return bins, np.frombuffer(row.target, dtype=np.int32), np.zeros((len(told), row.n), dtype=np.float32)

    blocks = stored.repartition(parts).rdd.map(opened).persist(StorageLevel.MEMORY_AND_DISK)
    inner, leaves = 2**depth - 1, 2**depth
    shape = len(told), rounds
    trees = BoostedTrees(np.zeros((*shape, inner), dtype=np.int64), np.zeros((*shape, inner), dtype=np.uint64), np.zeros((*shape, leaves)), cuts or {})
    for r in range(rounds):
        before = None
        if r:
            last = BoostedTrees(trees.feature[:, r - 1 : r], trees.values[:, r - 1 : r], trees.score[:, r - 1 : r])
            # The first pass of the round takes up the last one's trees and keeps the new scores.
            before, blocks = blocks, blocks.map(lambda b, last=last: (b[0], b[1], b[2] + last._scores(b[0]).astype(np.float32))).persist(StorageLevel.MEMORY_AND_DISK)
            if r % REFRESH == 0:
                blocks.checkpoint()
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            for cell, feature, values, left, right in _next_level(blocks, told, trees.feature[:, r, :first], trees.values[:, r, :first], step, list(trees.cuts)):
                k, node = divmod(cell, nodes)
                trees.feature[k, r, first + node], trees.values[k, r, first + node] = feature, np.int64(values).view(np.uint64)
                if level == depth - 1:
                    trees.score[k, r, 2 * node : 2 * node + 2] = left, right
            if before is not None:
                before.unpersist()
                before = None
    blocks.unpersist()
    return trees
