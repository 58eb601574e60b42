"""Benchmark overlaps, compared with a search of every alignment."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from flowsentry.llm import decontaminate


def test_seeds_survive_any_two_substitutions():
    for replaced in combinations(range(13), 2):
        assert any(
            not {start + k for k in places} & set(replaced)
            for places in decontaminate.SEEDS for start in range(13 - places[-1])
        )


def test_finds_passages_with_replaced_words_and_nothing_else(spark):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(500)])
    items = [list(rng.choice(words, n)) for n in (13, 20, 60, 12)]
    rows, expected = [(-1, None, 0), (-2, "", 0)], set()
    for i in range(60):
        text = list(rng.choice(words, int(rng.integers(5, 300))))
        if i % 3 == 0:
            item = i // 3 % 4
            passage = list(items[item])
            for k in rng.choice(np.arange(1, len(passage) - 1), 1 + (len(passage) > 13), replace=False):
                passage[k] = "other"
            at = int(rng.integers(0, len(text) + 1))
            text[at:at] = [w.upper() + "," for w in passage]
            if len(passage) >= 13:
                expected.add((i, item))
        rows.append((i, " ".join(text), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    for block in (10, 1_000_000):
        found = decontaminate.benchmark_overlaps(docs, bench, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in expected}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(empty, bench).count() == 0
