"""Quality counts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from flowsentry.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    places = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(places) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(places), failed


def test_counts_equal_plain_python(spark):
    random.seed(8)
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "a a a a", "x" * 50_000, "one\x1ctwo three é|# <b>"]
    for _ in range(150):
        texts.append("".join(random.choice(["a", "b", "é.", "cc", "#|"]) + random.choice("  \n\t") for _ in range(random.randint(1, 200))))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text), text
        assert not (r.base_failed and r.kept)


def test_lines_of_prose_stay(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Contact | " * 30
    rows = [(1, prose), (2, f"{menu}\n{prose[:200]}."), (3, f"{prose}\nAccept cookies to go on."), (4, " ".join(f"W{i}!!" for i in range(60)))]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert found[3].clean_text == prose
