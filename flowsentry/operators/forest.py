"""Decision trees and random forests that try every value of a field as a threshold.

All trees grow together, a level at a time. A pass over the rows counts classes
for each node, field and value, but only for values that occur in the node: the
counts never outgrow the rows, however many values a field has. They are dealt
over the cluster by node, field and slice of the field's range, and the driver
sees only the chosen splits.

A node of many rows is first counted by slice. That tells how many rows of each
class lie before a slice, so slices are searched apart, and how good a threshold
in it can be at best, so slices that can't hold the best one are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.session import fresh_dir

BLOCK_ROWS = 32_768
# Nodes of more rows are searched slice by slice.
WHOLE_ROWS = 500_000
SLICES = 64
PART_CELLS = 2_000_000  # counts that one task searches, about
CHUNK_CELLS = 500_000  # counts that are spread out by class at once
LOW = (1 << 32) - 1


def matrix(rows: pa.Array) -> np.ndarray:
    """A column of equally long arrays of numbers as (rows, features)."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


@dataclass
class Forest:
    """Trees with their nodes numbered level by level; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``feature`` is -1 at a leaf. A number up to ``threshold`` goes left, and so does a
    category whose node (counted over all trees) and value, as one number, are in the
    sorted ``left``. ``counts`` holds the training rows of each class, ``gain`` how much
    impurity a split took away from each row.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    counts: np.ndarray
    left: np.ndarray
    categorical: np.ndarray

    @classmethod
    def empty(cls, trees: int, depth: int, classes: int, categorical: np.ndarray) -> "Forest":
        shape = trees, 2 ** (depth + 1) - 1
        return cls(np.full(shape, -1), np.zeros(shape), np.zeros(shape), np.zeros((*shape, classes)), np.zeros(0, np.int64), categorical)

    def prune(self) -> None:
        """Take back splits into two leaves of the same class, from the bottom up."""
        for node in range(self.feature.shape[1] // 2 - 1, -1, -1):
            sides = self.counts[:, 2 * node + 1 : 2 * node + 3]
            leaves = (self.feature[:, 2 * node + 1 : 2 * node + 3] < 0).all(axis=1)
            same = (self.feature[:, node] >= 0) & leaves & (np.ptp(sides.argmax(axis=2), axis=1) == 0)
            self.feature[same, node], self.gain[same, node] = -1, 0
            sides[same] = 0

    def nodes(self, tree: int, x: np.ndarray) -> np.ndarray:
        """The node of a tree that each row (rows, features) ends in."""
        at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while len(rows := rows[self.feature[tree, at[rows]] >= 0]):
            node = at[rows]
            field = self.feature[tree, node]
            value = x[rows, field]
            right = ~(value <= self.threshold[tree, node])  # NaN is above all numbers
            if len(self.left) and (sets := self.categorical[field]).any():
                keys = (tree * self.feature.shape[1] + node[sets]) << 32 | value[sets].astype(np.int64)
                right[sets] = self.left[np.minimum(np.searchsorted(self.left, keys), len(self.left) - 1)] != keys
            at[rows] = 2 * node + 1 + right
        return at

    def classes(self, x: np.ndarray) -> np.ndarray:
        """Each row's class: the one with the largest share in its leaves, all trees together."""
        share = self.counts / np.maximum(self.counts.sum(axis=2, keepdims=True), 1)
        return sum(share[t][self.nodes(t, x)] for t in range(len(share))).argmax(axis=1)

    def prediction(self, features: Column) -> Column:
        """Class index of a column of feature arrays."""

        @F.arrow_udf("double")
        def choose(rows: pa.Array) -> pa.Array:
            return pa.array(self.classes(matrix(rows)).astype(float) if len(rows) else [], pa.float64())

        return choose(features)

    def predictions_with(self, features: Column, others: Column, changed: list[int]) -> Column:
        """Class indexes as an array: of the row itself, then with each ``changed`` feature alone taken from ``others``."""

        @F.arrow_udf("array<double>")
        def choose(rows: pa.Array, partners: pa.Array) -> pa.Array:
            if not len(rows):
                return pa.array([], pa.list_(pa.float64()))
            own, other = matrix(rows), matrix(partners)
            out = [self.classes(own)]
            for i in changed:
                mixed = own.copy()
                mixed[:, i] = other[:, i]
                out.append(self.classes(mixed))
            return pa.array(list(np.stack(out, axis=1).astype(float)), pa.list_(pa.float64()))

        return choose(features, others)

    def importance(self) -> np.ndarray:
        """Each feature's share of the impurity decrease, every tree that splits counting the same."""
        taken = np.where(self.feature >= 0, self.gain * self.counts.sum(axis=2), 0)
        by_tree = np.stack([np.bincount(np.maximum(f, 0), t, len(self.categorical)) for f, t in zip(self.feature, taken)])
        total = (by_tree / np.maximum(by_tree.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
        return total / max(total.sum(), 1e-300)

    def table(self, spark: SparkSession) -> DataFrame:
        """The nodes as rows, each with the categories that it sends left."""
        rows, size = [], self.feature.shape[1]
        for tree, node in zip(*np.nonzero(self.counts.sum(axis=2))):
            first, last = np.searchsorted(self.left, [(tree * size + node) << 32, (tree * size + node + 1) << 32])
            values = (self.feature, self.threshold, self.gain)
            rows.append((tree, node, *[v[tree, node] for v in values], self.left[first:last] & LOW, self.counts[tree, node]))
        head = [(-1, size, 0, 0.0, 0.0, np.flatnonzero(self.categorical), np.array([float(len(self.categorical))]))]
        kinds = {
            "tree": pa.int32(), "node": pa.int32(), "feature": pa.int32(), "threshold": pa.float64(), "gain": pa.float64(),
            "left": pa.list_(pa.int64()), "counts": pa.list_(pa.float64()),
        }
        return spark.createDataFrame(pa.table([pa.array(c, kind) for c, kind in zip(zip(*head + rows), kinds.values())], list(kinds)))

    @classmethod
    def of_table(cls, table: DataFrame) -> "Forest":
        head, *rows = sorted(table.collect(), key=lambda r: (r.tree, r.node))
        categorical = np.isin(np.arange(int(head.counts[0])), head.left)
        out = cls.empty(rows[-1].tree + 1, (head.node + 1).bit_length() - 2, len(rows[0].counts), categorical)
        for r in rows:
            for values, value in ((out.feature, r.feature), (out.threshold, r.threshold), (out.gain, r.gain), (out.counts, r.counts)):
                values[r.tree, r.node] = value
        out.left = np.array([(r.tree * head.node + r.node) << 32 | v for r in rows for v in r.left], dtype=np.int64)
        return out


@dataclass
class Level:
    """Nodes to split: their trees and numbers, the features each may use, and where slices begin.

    ``before`` has the rows of each class before every slice of a node and feature, ``open``
    tells which slices are searched. Both are by node, feature and slice.
    """

    tree: np.ndarray
    node: np.ndarray
    allowed: np.ndarray
    sliced: np.ndarray
    cuts: list[np.ndarray]
    before: np.ndarray | None = None
    open: np.ndarray | None = None


def _packed(rows: DataFrame) -> DataFrame:
    """Rows ``features, target`` in blocks of bytes, each with a number for its random draws.

    A block has every feature's different values in order, how many those are, and for each
    row which of them it has. Each level counts by these places, so values are sorted once.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_ROWS):
                part, number = batch.slice(begin, BLOCK_ROWS), number + 1
                columns = [np.unique(x, return_inverse=True) for x in matrix(part["features"]).T]
                values, codes = zip(*columns)
                arrays = {
                    "sizes": np.array([len(v) for v in values], np.int32), "vals": np.concatenate(values).astype(float),
                    "codes": np.stack(codes).astype(np.uint16), "y": part["target"].to_numpy(zero_copy_only=False).astype(np.int32),
                }
                yield pa.RecordBatch.from_pydict({"number": [number], **{name: [a.tobytes()] for name, a in arrays.items()}})

    return rows.select("features", "target").mapInArrow(pack, "number long, sizes binary, vals binary, codes binary, y binary")


@dataclass
class Block:
    """Rows of one block: each feature's different ``values``, the place among them by feature and row, and classes."""

    number: int
    values: list[np.ndarray]
    codes: np.ndarray
    y: np.ndarray

    def rows(self) -> np.ndarray:
        """The values of all rows (rows, features)."""
        return np.stack([v[c] for v, c in zip(self.values, self.codes)], axis=1)


def _blocks(tables: Iterable[pd.DataFrame]) -> Iterator[Block]:
    for table in tables:
        for number, sizes, values, codes, y in table.itertuples(index=False):
            ends, y = np.cumsum(np.frombuffer(sizes, np.int32)), np.frombuffer(y, np.int32)
            yield Block(number, np.split(np.frombuffer(values), ends[:-1]), np.frombuffer(codes, np.uint16).reshape(-1, len(y)), y)


def _members(tables: Iterable[pd.DataFrame], forest: Forest, level: Level, seed: int) -> Iterator[tuple]:
    """Every block, then row, node (its place in the level) and weight of all its rows in the nodes."""
    place = np.full(forest.feature.shape, -1)
    place[level.tree, level.node] = np.arange(len(level.tree))
    for block in _blocks(tables):
        x, found = block.rows(), []
        for tree in np.unique(level.tree):
            weight = drawn(len(x), len(forest.feature), seed, block.number, tree)
            at = place[tree, forest.nodes(tree, x)]
            rows = np.flatnonzero((at >= 0) & (weight > 0))
            found.append((rows, at[rows], weight[rows]))
        yield block, *map(np.concatenate, zip(*found))


def drawn(rows: int, trees: int, seed: int, block: int, tree: int) -> np.ndarray:
    """How often a tree of a forest draws each row of a block; a single tree takes every row once."""
    return np.random.default_rng([seed, block, tree]).poisson(1, rows) if trees > 1 else np.ones(rows, dtype=np.int64)


def _counted(keys: np.ndarray, weight: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the weight of each; keys are below ``size``."""
    if size <= 4 * len(keys):
        total = np.bincount(keys, weight, size)
        keys = np.flatnonzero(total)
        return keys, total[keys].astype(np.int64)
    most = int(weight.max(initial=0)) + 1
    both = np.sort(keys * most + weight)  # much faster than sorting the keys and taking the weights along
    keys = both // most
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(both % most, first) if len(first) else weight


def _slice_counts(blocks: DataFrame, forest: Forest, level: Level, seed: int) -> np.ndarray:
    """Rows by node, feature, slice and class, for the nodes of many rows."""
    shape = len(level.tree), len(level.cuts), SLICES, forest.counts.shape[2]

    def count(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, rows, at, weight in _members(tables, forest, level, seed):
            for f, cuts in enumerate(level.cuts):
                use = np.flatnonzero(level.sliced[at] & level.allowed[at, f])
                if len(cuts) and len(use):
                    part = np.searchsorted(cuts, block.values[f])[block.codes[f][rows[use]]]
                    cell = np.ravel_multi_index((at[use], np.full(len(part), f), part, block.y[rows[use]]), shape)
                    cell, n = _counted(cell, weight[use], math.prod(shape))
                    yield pd.DataFrame({"cell": cell, "n": n})

    found = blocks.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(math.prod(shape))
    out[found["cell"]] = found["n"]
    return out.reshape(shape)


def purity(counts: np.ndarray) -> np.ndarray:
    """Sum of squared class counts over the number of rows: the larger over both sides, the better the split (Gini)."""
    return (counts**2).sum(axis=-1) / np.maximum(counts.sum(axis=-1), 1)


def searched_slices(counts: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each class before every slice, and whether the node's best threshold may lie in it.

    ``purity`` of a sum is at most the sum of purities, and that of some rows at most
    the size of their largest class. So no threshold inside a slice beats the purity
    before and after it plus its two largest classes.
    """
    after = np.cumsum(counts, axis=2)
    before, total = after - counts, total[:, None, None, :]
    known = np.where(after.sum(-1) < total.sum(-1), purity(after) + purity(total - after), 0).max(axis=(1, 2), keepdims=True)
    most = purity(before) + purity(total - after) + np.sort(counts, axis=-1)[..., -2:].sum(axis=-1)
    return before, (most >= known * (1 - 1e-9)) & (counts.sum(axis=-1) > 0)


def _splits(blocks: DataFrame, forest: Forest, level: Level, seed: int, parts: int, subsets: int) -> list:
    """The best split of each node that every task found: ``at, feature, threshold, score, below, left``."""
    classes, fields = forest.counts.shape[2], len(level.cuts)
    total = forest.counts[level.tree, level.node]

    def cells(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, rows, at, weight in _members(tables, forest, level, seed):
            out, kind = [], at * classes + block.y[rows]
            for f, cuts in enumerate(level.cuts):
                use = np.flatnonzero(level.allowed[at, f])
                if not len(use):
                    continue
                values = block.values[f]
                key, n = _counted(kind[use] * len(values) + block.codes[f][rows[use]], weight[use], len(total) * classes * len(values))
                node, value = key // (len(values) * classes), values[key % len(values)]
                part = np.where(level.sliced[node], np.searchsorted(cuts, value), 0)
                keep = level.open[node, f, part] if level.open is not None and len(cuts) else np.True_
                keep = keep | ~level.sliced[node]
                group = (node * fields + f) * SLICES + part
                out.append([a[keep] for a in (group, value, (key // len(values) % classes).astype(np.int16), n.astype(np.int32))])
            if out:
                group, value, kind, n = map(np.concatenate, zip(*out))
                to = (group // SLICES + group % SLICES) % (4 * parts)
                order = np.argsort(to, kind="stable")
                edges = np.flatnonzero(np.diff(to[order], prepend=-1))
                chunks = [[a.tobytes() for a in np.split(column[order], edges[1:])] for column in (group, value, kind, n)]
                yield pd.DataFrame(dict(zip(("part", "groups", "vals", "kinds", "n"), (to[order][edges], *chunks))))

    def search(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [[], [], [], []]
        for table in tables:
            for column, name, kind in zip(columns, ("groups", "vals", "kinds", "n"), (np.int64, np.float64, np.int16, np.int32)):
                column.extend(np.frombuffer(b, dtype=kind) for b in table[name])
        if not columns[0]:
            return
        group, value, kind, n = map(np.concatenate, columns)
        # By value, then by group; short numbers for the groups make the second sort a fast one.
        order, (different, short) = np.argsort(value), np.unique(group, return_inverse=True)
        order = order[np.argsort(short.astype(np.uint16 if len(different) < 1 << 16 else np.int64)[order], kind="stable")]
        group, value, kind, n = (a[order] for a in (group, value, kind, n))
        edges, found, begin = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group)), [], 0
        while begin < len(edges) - 1:  # whole groups, about CHUNK_CELLS at once
            end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + CHUNK_CELLS, side="right")) - 1)
            cut = slice(edges[begin], edges[end])
            found += _best_of_groups(group[cut], value[cut], kind[cut], n[cut], total, level, forest.categorical, subsets)
            begin = end
        best: dict = {}
        for split in found:
            if split[0] not in best or (split[3], -split[1]) > (best[split[0]][3], -best[split[0]][1]):
                best[split[0]] = split
        yield pd.DataFrame(list(best.values()), columns=["at", "feature", "threshold", "score", "below", "left"])

    sums = blocks.mapInPandas(cells, "part long, groups binary, vals binary, kinds binary, n binary").repartition(parts, "part")
    found = sums.mapInPandas(search, "at long, feature int, threshold double, score double, below array<double>, left array<long>")
    return list(found.toArrow().to_pandas().itertuples(index=False))


def _best_of_groups(group, value, kind, n, total, level: Level, categorical, subsets: int) -> list[tuple]:
    """Best split of every group (node, feature and slice) of sorted counts."""
    fields = len(level.cuts)
    last = np.flatnonzero((np.diff(group, append=-1) != 0) | (np.diff(value, append=0) != 0) | (np.arange(len(group)) == len(group) - 1))
    spread = np.zeros((len(group), total.shape[1]))
    spread[np.arange(len(group)), kind] = n
    each = np.add.reduceat(spread, np.append(0, last[:-1] + 1), axis=0)  # by value
    group, value, out = group[last], value[last], []
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sums = np.cumsum(each, axis=0)
    size = np.diff(np.append(starts, len(group)))
    below = sums - np.repeat(sums[starts] - each[starts], size, axis=0)
    at, f, part = group // (fields * SLICES), group // SLICES % fields, group % SLICES
    if level.before is not None:
        below += np.where(level.sliced[at][:, None], level.before[at, f, part], 0)
    above = total[at] - below
    score = np.where((above.sum(axis=1) > 0) & ~np.isnan(value), purity(below) + purity(above), -1)
    for start, length in zip(starts, size):
        node, field, here = int(at[start]), int(f[start]), slice(start, start + length)
        if categorical[field]:
            best = _best_set(value[here], each[here], total[node], subsets)
            if best:
                out.append((node, field, 0.0, *best))
            continue
        i = start + int(score[here].argmax())
        if score[i] >= 0:
            out.append((node, field, float(value[i]), float(score[i]), below[i].tolist(), []))
    return out


def _best_set(values: np.ndarray, counts: np.ndarray, total: np.ndarray, subsets: int) -> tuple | None:
    """Score, counts and values of the best set to send left.

    Up to ``subsets`` categories all sets are tried; more are lined up by impurity first.
    """
    if len(values) < 2:
        return None
    if len(values) <= subsets:
        sets = (np.arange(1, 2 ** (len(values) - 1))[:, None] >> np.arange(len(values)) & 1).astype(float)
        below, order = sets @ counts, None
    else:
        order = np.argsort(1 - purity(counts) / counts.sum(axis=1), kind="stable")
        below = np.cumsum(counts[order], axis=0)[:-1]
    score = purity(below) + purity(total - below)
    i = int(score.argmax())
    left = values[sets[i] > 0] if order is None else values[order[: i + 1]]
    return float(score[i]), below[i].tolist(), left.astype(np.int64)


def grow(rows: DataFrame, classes: int, categories: dict[int, int], trees: int = 1, depth: int = 5, seed: int = 0) -> Forest:
    """Fit to ``features`` (array of numbers) and ``target`` (class index).

    ``categories`` has the number of values of each feature that is a category. More
    than one tree make a random forest: each draws its rows with replacement, and each of its
    nodes may use a random choice of features, the square root of their number.
    """
    spark, base = rows.sparkSession, fresh_dir(rows.sparkSession, "forest")
    _packed(rows).write.parquet(base)
    blocks = spark.read.parquet(base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _grown(blocks, rows, classes, categories, trees, depth, seed)
    finally:
        blocks.unpersist()


def _grown(blocks: DataFrame, rows: DataFrame, classes: int, categories: dict[int, int], trees: int, depth: int, seed: int) -> Forest:
    def roots(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(tables):
            n = np.concatenate([np.bincount(block.y, drawn(len(block.y), trees, seed, block.number, t), classes) for t in range(trees)])
            yield pd.DataFrame({"cell": np.arange(len(n)), "n": n, "fields": len(block.values)})

    first = blocks.mapInPandas(roots, "cell int, n double, fields int").groupBy("cell").agg(F.sum("n").alias("n"), F.max("fields").alias("fields")).toPandas()
    if first.empty:
        raise ValueError("no rows to learn from")
    fields = int(first["fields"].iloc[0])
    forest = Forest.empty(trees, depth, classes, np.isin(np.arange(fields), list(categories)))
    forest.counts[first["cell"] // classes, 0, first["cell"] % classes] = first["n"]
    numbers = [i for i in range(fields) if i not in categories]
    cuts = [np.zeros(0)] * fields
    if forest.counts[:, 0].sum(axis=1).max() > WHOLE_ROWS:
        shares = [i / SLICES for i in range(1, SLICES)]
        found = rows.agg(*[F.percentile_approx(F.col("features")[i], shares, 1000) for i in numbers]).first()
        for i, values in zip(numbers, found):
            cuts[i] = np.unique(values)
    # Categories of which all sets can be tried with as many candidates as the largest dictionary has values.
    subsets = int(math.log2(max([32, *categories.values()]) / 2 + 1) + 1)
    chosen = fields if trees == 1 else math.ceil(math.sqrt(fields))
    for below in range(depth):
        span = slice(2**below - 1, 2 ** (below + 1) - 1)
        tree, node = np.nonzero((forest.counts[:, span] > 0).sum(axis=2) > 1)
        if not len(tree):
            break
        node, draw = node + span.start, np.random.default_rng([seed, below])
        allowed = draw.random((len(tree), fields)).argsort(axis=1).argsort(axis=1) < chosen
        total = forest.counts[tree, node]
        level = Level(tree, node, allowed, total.sum(axis=1) > WHOLE_ROWS, cuts)
        if level.sliced.any():
            level.before, level.open = searched_slices(_slice_counts(blocks, forest, level, seed), total)
        parts = max(rows.sparkSession.sparkContext.defaultParallelism, int(total.sum() * chosen / PART_CELLS))
        best: dict = {}
        for s in _splits(blocks, forest, level, seed, parts, subsets):
            if s.at not in best or (s.score, -s.feature) > (best[s.at].score, -best[s.at].feature):
                best[s.at] = s
        left = [forest.left]
        for i, s in best.items():
            t, k = tree[i], node[i]
            gain = (s.score - purity(total[i])) / total[i].sum()
            if gain > 1e-12:
                forest.feature[t, k], forest.threshold[t, k], forest.gain[t, k] = s.feature, s.threshold, gain
                forest.counts[t, 2 * k + 1], forest.counts[t, 2 * k + 2] = s.below, total[i] - s.below
                left.append((t * forest.feature.shape[1] + k) << 32 | np.array(s.left, dtype=np.int64))
        forest.left = np.sort(np.concatenate(left))
    forest.prune()
    _centre(blocks, forest)
    return forest


def _centre(blocks: DataFrame, forest: Forest) -> None:
    """Move each threshold from the last value on its left halfway to the next one of all rows."""
    tree, node = np.nonzero((forest.feature >= 0) & ~forest.categorical[forest.feature])
    field, value = forest.feature[tree, node], forest.threshold[tree, node]

    def following(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(tables):
            after = np.full(len(field), np.inf)
            for f in np.unique(field):
                known = np.append(block.values[f], np.inf)
                after[field == f] = known[np.searchsorted(known, value[field == f], side="right")]
            yield pd.DataFrame({"split": np.arange(len(field)), "after": after})

    found = blocks.mapInPandas(following, "split int, after double").groupBy("split").agg(F.min("after").alias("after")).toPandas()
    after = np.full(len(field), np.inf)
    after[found["split"]] = found["after"]
    middle = (value + after) / 2
    forest.threshold[tree, node] = np.where(middle < after, middle, value)
