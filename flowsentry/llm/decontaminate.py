"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed looks at fixed positions of a short span of words and ignores the
others, so that two texts still share seeds where a few words were replaced.
Seeds of benchmark items are joined with those at every position of every
document; around each hit the two texts are laid side by side and the longest
overlap that tolerates substitutions is measured.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.tables import read_table
from flowsentry.llm.tokens import SPACES, mix, split_words, text_chunks

# Positions that each seed looks at. Any 13 words with at most two of them
# replaced still hold one of these seeds intact.
SEEDS = ((0, 3, 7, 8, 9, 10), (0, 1, 2, 3, 5, 6))
# Words are compared without case and ASCII punctuation.
BREAKS = SPACES + string.punctuation
_FILTER_BITS = np.uint64(1 << 22)
OVERLAPS = "doc_id {id}, item_id {item}, start long, end long, n_equal long"


class BenchmarkIndex(NamedTuple):
    """Words of a block of benchmark items and their seeds, sorted."""

    items: list
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    at: np.ndarray
    present: np.ndarray


def spaced_seeds(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every seed that lies within one text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for number, places in enumerate(SEEDS):
        count = len(words) - places[-1]
        if count <= 0:
            continue
        h = np.full(count, number + 1, dtype=np.uint64)
        for k in places:
            h = h * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
        inside = np.flatnonzero(text[:count] == text[places[-1] :])
        found.append((mix(h[inside]), inside))
    return tuple(np.concatenate(x) for x in zip(*found))


def build_index(items: list, texts: list[str | None]) -> BenchmarkIndex:
    """Index one block of benchmark items."""
    words = split_words([(t or "").lower() for t in texts], BREAKS)
    seeds, at = spaced_seeds(words.hashes, words.first)
    order = np.argsort(seeds, kind="stable")
    present = np.zeros(int(_FILTER_BITS), dtype=bool)
    present[seeds % _FILTER_BITS] = True
    return BenchmarkIndex(items, words.hashes, words.first, seeds[order], at[order], present)


def longest_overlap(equal: np.ndarray) -> tuple[int, int]:
    """Bounds of the longest stretch in which at least four in five words are equal."""
    total = np.concatenate(([0], np.cumsum(np.where(equal, 1, -4))))
    start = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int((np.arange(len(total)) - start).argmax())
    return int(start[end]), end


def overlaps(index: BenchmarkIndex, texts: list[str | None], least: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, first and last word (exclusive) in the text, and equal words of each verified overlap."""
    words = split_words([(t or "").lower() for t in texts], BREAKS)
    seeds, at = spaced_seeds(words.hashes, words.first)
    maybe = index.present[seeds % _FILTER_BITS]
    seeds, at = seeds[maybe], at[maybe]
    low, high = (np.searchsorted(index.seeds, seeds, side) for side in ("left", "right"))
    count = high - low
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    theirs, ours = index.at[np.repeat(low, count) + nth], np.repeat(at, count)
    item = np.searchsorted(index.first, theirs, "right") - 1
    text = np.searchsorted(words.first, ours, "right") - 1
    # One comparison for each text, item and shift between them.
    lines = np.unique(np.stack([text, item, ours - theirs], axis=1), axis=0) if len(item) else ()
    for i, j, shift in lines:
        begin = max(index.first[j], words.first[i] - shift)
        end = min(index.first[j + 1], words.first[i + 1] - shift)
        equal = index.words[begin:end] == words.hashes[begin + shift : end + shift]
        a, b = longest_overlap(equal)
        if b - a >= least:
            start = begin + shift + a - words.first[i]
            yield int(i), int(j), int(start), int(start + b - a), int(equal[a:b].sum())


def _blocks(benchmark: DataFrame, most_chars: int) -> Iterator[tuple[list, list]]:
    """Benchmark items in blocks of bounded size, one block at a time on the driver."""
    items, texts, held = [], [], 0
    for item, text in benchmark.toLocalIterator():
        items.append(item)
        texts.append(text)
        held += len(text or "")
        if held >= most_chars:
            yield items, texts
            items, texts, held = [], [], 0
    if items:
        yield items, texts


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, least: int = 13, block_chars: int = 4_000_000
) -> DataFrame:
    """Overlaps of documents with benchmark items: ``doc_id, item_id, start, end, n_equal``.

    An overlap is a run of at least ``least`` words, counted from 0 in the
    document, in which four in five words or more equal the item's at the same
    place. Words are runs of characters other than white space and ASCII
    punctuation, in lower case. ``docs`` needs ``doc_id`` and ``text``,
    ``benchmark`` needs ``item_id`` and ``text``; null texts have no words, and
    items shorter than ``least`` words are no evidence. Repeated rows repeat
    their overlaps. Each block of ``block_chars`` benchmark characters costs
    one pass over the documents; an empty benchmark gives no rows.
    """
    rows = docs.select("doc_id", "text")
    kinds = {"id": docs.schema["doc_id"].dataType.simpleString(), "item": benchmark.schema["item_id"].dataType.simpleString()}
    schema = OVERLAPS.format(**kinds)
    result = docs.sparkSession.createDataFrame([], schema)
    for items, texts in _blocks(benchmark.select("item_id", "text"), block_chars):
        shared = docs.sparkSession.sparkContext.broadcast((items, texts))
        result = result.unionByName(rows.mapInPandas(_search(shared, least), schema))
    return result


def _search(shared, least: int):
    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = build_index(*shared.value)
        columns = ["doc_id", "item_id", "start", "end", "n_equal"]
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for part in text_chunks(texts):
                found = overlaps(index, texts[part], least)
                rows = [(ids[part.start + i], index.items[j], *rest) for i, j, *rest in found]
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    return search


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, one row for each item and place."""
    return benchmark_overlaps(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: int = 13) -> DataFrame:
    """Documents without benchmark passages, with their columns unchanged.

    Repeated rows share their fate. Rows without a ``doc_id`` can't be told apart:
    they stay, and their texts are not searched.
    """
    found = benchmark_overlaps(docs.filter("doc_id is not null"), benchmark, least).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
