"""Trees that try every threshold: against Spark's own learner, in slices, and with fields of very many values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flowsentry.operators import forest


@pytest.fixture(scope="module")
def numbers(spark):
    """Made-up rows of five numbers, two of them with few values, and a noisy class."""
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=(3000, 3)).round(3), rng.integers(0, 6, (3000, 2))])
    y = (x[:, 0] > 0.3) + (x[:, 3] > 2) * (x[:, 1] < 0.5)
    y = np.where(rng.random(3000) < 0.1, rng.integers(0, 3, 3000), y)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, target double")
    return x, y, rows.repartition(3).persist()


def test_a_tree_equals_the_one_that_spark_grows(numbers):
    x, _, rows = numbers
    grown = forest.grow(rows, 3, {}, depth=4)
    learner = DecisionTreeClassifier(labelCol="target", featuresCol="v", maxDepth=4, maxBins=3000, minInfoGain=0.0)
    theirs = learner.fit(rows.withColumn("v", array_to_vector("features")))
    assert np.allclose(grown.importance(), theirs.featureImportances.toArray())
    want = [r.prediction for r in theirs.transform(rows.withColumn("v", array_to_vector("features"))).collect()]
    got = rows.select(grown.prediction(F.col("features")).alias("p")).collect()
    assert [r.p for r in got] == want


def test_slices_lose_no_split(numbers, monkeypatch):
    x, _, rows = numbers
    whole = forest.grow(rows, 3, {}, depth=3)
    monkeypatch.setattr(forest, "WHOLE_ROWS", 200)
    sliced = forest.grow(rows, 3, {}, depth=3)
    assert np.array_equal(whole.feature, sliced.feature) and np.array_equal(whole.counts, sliced.counts)
    assert np.array_equal(whole.classes(x), sliced.classes(x))


def test_blocks_hold_every_value_once(spark):
    """Rows of few different values take two bytes a value, not eight, and come back unchanged."""
    x = np.random.default_rng(5).integers(0, 9, (5000, 20)) / 4
    rows = spark.createDataFrame([(a.tolist(), 1.0) for a in x], "features array<double>, target double").coalesce(1)
    packed = forest._packed(rows).toPandas()
    size = sum(len(value) for row in packed.itertuples(index=False) for value in row if isinstance(value, (bytes, bytearray)))
    assert size < 3 * x.size
    assert np.array_equal(np.concatenate([block.rows() for block in forest._blocks([packed])]), x)


@pytest.mark.parametrize("size", [50, 10**9])
def test_weights_are_added_up_for_each_key(size):
    rng = np.random.default_rng(6)
    keys, weight = rng.integers(0, size, 300).repeat(2), rng.integers(1, 5, 600)
    want = np.unique(keys)
    found, total = forest._counted(keys, weight, size)
    assert np.array_equal(found, want) and total.tolist() == [weight[keys == k].sum() for k in want]


def test_counts_dont_grow_with_the_values_of_a_category(spark):
    """A category of 50 million values, of which few occur, needs no table of all of them."""
    big = 50_000_000
    values = [(i * 9973) % big for i in range(400)]
    rows = [([float(v), float(i % 7)], float(i % 2)) for i, v in enumerate(values) for _ in range(3)]
    table = spark.createDataFrame(rows, "features array<double>, target double")
    grown = forest.grow(table, 2, {0: big, 1: 8}, depth=2)
    assert grown.counts[0, 0].tolist() == [600, 600]
    assert grown.counts[0, 1:3].sum(axis=0).tolist() == [600, 600]


def test_sets_of_categories_and_tables_keep_a_forest(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(0, 9, 2000), rng.integers(0, 300, 2000), rng.normal(size=2000)])
    y = np.isin(x[:, 0], [1, 4, 7]).astype(int) + (x[:, 2] > 0)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, target double")
    grown = forest.grow(rows, 3, {0: 10, 1: 301}, trees=7, depth=4)
    assert (grown.classes(x) == y).mean() > 0.9
    assert np.isclose(grown.importance().sum(), 1) and grown.importance()[1] < 0.2
    again = forest.Forest.of_table(grown.table(spark))
    assert np.array_equal(again.classes(x), grown.classes(x)) and np.array_equal(again.importance(), grown.importance())
