"""The corpus pipeline, stage by stage, on a small corpus with one case for each stage."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from flowsentry.llm.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string, component_id long, held_out boolean"
# Made up for the test: insults that aren't words, and a credential that opens nothing.
RUDE = "blarg snorf grumph vexil".split()
SECRET = "password = hunter2hunter2"


@pytest.fixture
def tables(spark, tmp_path):
    rng = np.random.default_rng(9)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(500)]
    write = lambda rows, columns, name: spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")

    def save(texts: dict, toxic: set, passage: str) -> str:
        rows = [(i, t, None, None if i % 3 else "web", len(t or ""), "x", 7, None) for i, t in texts.items()]
        write(rows, DOCS, "documents")
        write([(i, 1, int(i in toxic)) for i in texts if i < 200], "doc_id long, quality int, toxic int", "labels")
        write([(1, passage), (2, None)] if passage else [], "item_id long, text string", "benchmark")
        return str(tmp_path)

    return save, lambda n=60: [str(w) for w in rng.choice(vocabulary, n)]


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_stage_takes_out_its_own_case(spark, tables):
    save, words = tables
    toxic = set(range(1, 200, 2))
    # Insults stand all over a toxic text, so that each of its windows has some.
    rude = lambda: [w for k, word in enumerate(words()) for w in ([word, RUDE[k % 4]] if k % 5 == 0 else [word])]
    texts = {i: " ".join(rude() if i in toxic else words()) for i in range(200)}
    passage = " ".join(words(40))
    texts |= {300: texts[0], 301: " ".join([*words(), passage, *words()]), 302: " ".join([*words(), SECRET]), 303: None, 304: " ".join(RUDE * 12)}
    folder = save(texts, toxic, passage)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, folder), "stage")
        kept.append(docs)
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    clean, single, fresh, safe, mix = kept
    assert 304 not in ids(clean) and len(ids(clean) & toxic) <= 2
    assert len(ids(clean) - toxic) >= 102
    assert ids(clean) - ids(single) == {300}
    assert ids(single) - ids(fresh) == {301}
    assert ids(safe) == ids(fresh)
    hidden = safe.filter("doc_id = 302").first()
    assert "hunter2" not in hidden.text and hidden.n_chars == len(hidden.text)
    assert ids(mix) <= ids(safe) and {r.source for r in mix.select("source").distinct().collect()} == {None, "web"}


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables[0]({}, set(), "")).count() == 0
