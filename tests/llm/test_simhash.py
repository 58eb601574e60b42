"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import numpy as np
import xxhash

from flowsentry.llm import simhash


def plain_fingerprint(text):
    """The fingerprint's definition, bit by bit."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints, max_bits=4):
    """Least id reachable over pairs that differ in few bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if group[j] < group[i] and (a ^ b).bit_count() <= max_bits:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "one two THREE", "É a b c d\te f g h", "a b c d e " * 40, "x\x1cy z w v"]
    assert [simhash.fingerprint_of(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(400)])
    rows = [(0, None, "x"), (1, "", "x"), (2, " ", "x"), (3, "only two", "x")]
    for k in range(25):
        text = rng.choice(words, 600)
        for _ in range(int(rng.integers(1, 7))):
            text = text.copy()
            text[rng.integers(0, 600, 2)] = rng.choice(words, 2)
            rows.append((len(rows) + 100 * (k % 3), " ".join(text), "x"))
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    found = simhash.near_duplicates(docs).collect()
    expected = groups_by_brute_force({i: plain_fingerprint(t) for i, t, _ in rows})
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(expected) - 20
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_dense_and_chained_fingerprints_form_one_group():
    base = np.uint64(0x0123456789ABCDEF)
    chain = np.array([base ^ np.uint64((1 << i) - 1) for i in range(0, 60, 4)], dtype=np.uint64)
    pairs = list(simhash._forest(np.random.default_rng(1).permutation(chain), 4))
    assert len(pairs) == len(chain) - 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
