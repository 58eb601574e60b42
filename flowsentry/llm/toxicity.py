"""Toxicity of documents: a bidirectional gated recurrent network over overlapping windows.

The network (``gru``) reads words and their character n-grams. It is trained
on a bounded sample of labelled documents and then scores every window of
every document; a logistic unit turns the windows' logits into one score.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import gru
from flowsentry.llm.tables import id_remainder, labelled_sample, read_table
from flowsentry.llm.tokens import Words, split_words, text_chunks

WINDOW, STRIDE = 32, 24


class ToxicityModel(NamedTuple):
    """The window network and the weights of (largest, mean, bias) over a document's windows."""

    net: gru.Params
    pool: np.ndarray


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and number of words of every window; together they cover each text wholly."""
    sizes = np.diff(words.first)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return text, words.first[text] + nth * STRIDE, np.minimum(WINDOW, sizes[text] - nth * STRIDE)


def window_index(ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows: each step's distinct word (steps, windows), and 1 where there is one."""
    step = np.arange(WINDOW)[:, None]
    live = step < size
    return ids[np.where(live, start + step, start)], live.astype(np.float32)


def document_features(net: gru.Params, texts: Sequence[str | None], batch: int = 1024) -> np.ndarray:
    """Largest and mean window logit of each text, and 1; a text without words gets (0, 0, 0)."""
    out = np.zeros((len(texts), 3))
    for part in text_chunks(texts):
        words = split_words(texts[part])
        text, start, size = windows(words)
        if not len(text):
            continue
        ids, *features = gru.word_features(words)
        tables = gru.project(net, gru.embed(net, *features))
        logits = np.concatenate([
            gru.window_logits(net, tables, *window_index(ids, start[i : i + batch], size[i : i + batch]))
            for i in range(0, len(text), batch)
        ]).astype(np.float64)
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        count = np.diff(np.append(begin, len(text)))
        out[part.start + text[begin]] = np.stack(
            [np.maximum.reduceat(logits, begin), np.add.reduceat(logits, begin) / count, np.ones(len(begin))], axis=1
        )
    return out


def document_scores(model: ToxicityModel, texts: Sequence[str | None]) -> np.ndarray:
    """Probability of toxicity of each whole text; 0 for a text without words."""
    features = document_features(model.net, texts)
    return np.where(features[:, 2] > 0, 1 / (1 + np.exp(-np.clip(features @ model.pool, -50, 50))), 0.0)


def fit_model(texts: Sequence[str], labels: Sequence[int], steps: int = 250, batch: int = 128, seed: int = 11) -> ToxicityModel:
    """Train on labelled texts, as many toxic windows as others in each batch.

    The number of steps, not that of texts, sets the time. With only one kind
    of label the model answers with that label.
    """
    labels = np.asarray(labels)
    net = gru.new_network()
    words = split_words(texts)
    text, start, size = windows(words)
    kinds = [np.flatnonzero(labels[text] == k) for k in (0, 1)]
    if not all(len(k) for k in kinds):
        return ToxicityModel(net, np.array([0, 0, 20.0 if len(kinds[1]) else -20.0]))
    ids, rows, grams, begin = gru.word_features(words)
    many = np.diff(np.append(begin, len(grams)))
    rng, state = np.random.default_rng(seed), {}
    for step in range(steps):
        chosen = np.concatenate([rng.choice(k, batch // 2) for k in kinds])
        index, live = window_index(ids, start[chosen], size[chosen])
        used, index = np.unique(index, return_inverse=True)
        count = many[used]
        first = np.cumsum(count) - count
        at = np.arange(count.sum()) - np.repeat(first, count) + np.repeat(begin[used], count)
        index = index.reshape(live.shape)
        _, grads = gru.gradients(net, (rows[used], grams[at], first), index, live, labels[text[chosen]])
        gru.adam(net, grads, state, 0.01 * (1 - step / steps) + 1e-4)
    features = document_features(net, texts)
    return ToxicityModel(net, _fit_pool(features, labels))


def _fit_pool(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 900) -> ToxicityModel:
    """Fit the model on at most ``per_class`` toxic and as many other documents of ``labels``."""
    rows = labelled_sample(docs, labels, "toxic", per_class).toPandas().sort_values(["text", "label"])
    return fit_model(rows["text"].tolist(), rows["label"].tolist())


def toxicity(model: ToxicityModel, text: str | Column) -> Column:
    """Toxicity score (0 to 1) of a text column; null and empty texts score 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(document_scores(model, texts.tolist()))

    return score(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents, fixed by their ids, is held out of training. Repeated
    rows are scored once each; an empty table gives an empty result.
    """
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.filter(id_remainder("doc_id", 5) != 0))
    scored = docs.select("doc_id", toxicity(model, "text").alias("score"))
    return scored.select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents scoring below ``threshold``, with their columns unchanged.

    Texts without words stay, and repeated rows share their fate.
    """
    model = train_toxicity(docs, labels.filter(id_remainder("doc_id", 5) != 0))
    return docs.filter(toxicity(model, "text") < threshold)
