"""Hard negatives against a comparison of all rows, and the intervals that filter them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.llm.hard_negatives import encode, hard_negatives, intervals


@pytest.mark.parametrize("size", [1, 7, 64, 130])
def test_intervals_hold_every_inner_product(size):
    rng = np.random.default_rng(size)
    rows = rng.integers(-300, 300, (400, size))
    rows[0], rows[1] = 0, rows[2]
    anchors = rows[:20] * rng.integers(1, 4, (20, 1))
    least, greatest = intervals(anchors, *encode(rows))
    exact = anchors @ rows.T
    assert (least <= exact).all() and (exact <= greatest).all()
    widest = np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(rows, axis=1) * 2
    assert size < 64 or np.median((greatest - least)[1:, 1:] / widest[1:, 1:]) < 0.75


def all_pairs(rows, step, positives=5, negatives=10):
    found = []
    numbers = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(numbers[a], numbers[b]))
    for anchor, label, _ in rows:
        if anchor % step:
            continue
        ranked = sorted((-score(anchor, i), i, other == label) for i, other, v in rows if i != anchor and len(v) == len(numbers[anchor]))
        for minus, positive, same in [r for r in ranked if r[2]][:positives]:
            fitting = [(i, -s) for s, i, same in ranked if not same and 30 * -minus <= 100 * -s <= 90 * -minus]
            found += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


def test_equals_a_comparison_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr("flowsentry.llm.hard_negatives.LEAST_BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = []
    for i in range(500):
        label = int(rng.integers(0, 4))
        # A label of its own, many ties, short vectors and zeros are among the rows.
        vector = centres[label] * 0.2 + rng.normal(size=8) * 0.2 if i % 5 else np.repeat(float(i % 3) / 4, 8)
        rows.append((i, 9 if i == 100 else label, [float(x) for x in (vector[:3] if i % 11 == 0 else vector)]))
    odd = [(None, 1, [1.0] * 8), (600, None, [1.0] * 8), (700, 1, None), (800, 1, [None] + [1.0] * 7), (900, 1, [math.nan] * 8), (1000, 1, [math.inf] * 8), (1100, 1, [])]
    table = spark.createDataFrame([*rows, *odd, *rows[:40]], "vec_id long, label int, embedding array<double>")
    table = table.withColumn("score", F.lit("clash")).withColumn("block", F.lit("clash"))
    got = sorted(tuple(r) for r in hard_negatives(table, lambda i: i % 10 == 0).collect())
    want = all_pairs(rows, 10)
    assert len(want) > 500 and got == want


def test_an_empty_table_gives_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
