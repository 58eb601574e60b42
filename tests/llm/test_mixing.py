"""Mixing: targets against a step-by-step calculation, blocks against the documents' own words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from flowsentry.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share by weight, stop at the limits, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed, open_ = {}, set(names)
    while open_:
        left = share * sum(sizes.values()) - sum(fixed.values())
        shares = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if shares[s] > most * sizes[s]}
        if not over:
            return fixed | shares
        fixed |= {s: most * sizes[s] for s in over}
        open_ -= over
    return fixed


def test_permutation_hits_every_place_once():
    for size in (1, 2, 3, 100, 4097):
        k = np.arange(size)
        sent = mixing.permuted(k, np.full(size, size), np.full(size, 9, dtype=np.uint64))
        assert sorted(sent) == list(k)


def test_targets(spark):
    for sizes in ({"a": 1000, "b": 10, None: 500, "Z": 70}, {"a": 5}, {"a": 5, "b": 5, "c": 5, "d": 5000}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        expected = plain_targets(sizes)
        assert found.keys() == expected.keys()
        assert all(abs(found[s] - expected[s]) < 1e-6 for s in found)


def test_mix_takes_whole_blocks_in_proportion(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(int(rng.integers(0, 900)))), ["a", "b", None][min(i % 5, 2)], 1) for i in range(150)]
    rows += [(500, None, "a", 1), (501, "\n", "only empty", 1), rows[7], rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words int")
    mix = mixing.mix_sources(docs).collect()
    sizes, taken, used = defaultdict(int), Counter(), Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    texts = {r[0]: re.findall(r"\s*\S+", r[1] or "") for r in rows}
    for r in mix:
        assert r.text == "".join(texts[r.doc_id][r.start : r.start + r.words])
        taken[r.source] += r.words
        used.update((r.doc_id, k) for k in range(r.start, r.start + r.words))
    for source, target in plain_targets(sizes).items():
        assert abs(taken[source] - target) <= 1
    copies = Counter(r[0] for r in rows)
    assert all(n <= 2 * copies[doc] for (doc, _), n in used.items())
    slots = Counter()
    for r in mix:
        slots[r.slot] += r.words
    assert max(slots.values()) == mixing.BLOCK_WORDS
    assert sorted(map(tuple, mix), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(3)).collect()), key=str)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_small_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 16)
    sizes = {"a": 15, "b": 40, "c": 65, "d": 100, "e": 5000, None: 1}
    docs = spark.createDataFrame([(i, " x" * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    taken, of_shard = Counter(), defaultdict(set)
    for r in mix:
        taken[r.source] += r.words
        of_shard[r.shard].add(r.slot)
        assert r.text == " x" * r.words
    assert all(abs(taken[s] - target) <= 1 for s, target in plain_targets(sizes).items())
    assert max(map(len, of_shard.values())) <= 16 and len({slot for slots in of_shard.values() for slot in slots}) == sum(map(len, of_shard.values()))
