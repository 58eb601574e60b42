"""Words of many texts at once, as numpy arrays instead of Python strings.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\v\f\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a list of texts, in order.

    ``codes`` holds the characters, ``start`` and ``end`` delimit each word in
    it, ``first[i]:first[i + 1]`` are the words of text i, and ``hashes`` are
    64-bit word identities.
    """

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def split_words(texts: Sequence[str | None], breaks: str = SPACES) -> Words:
    """Split texts at the characters of ``breaks`` (ASCII); null counts as empty."""
    data = [(t or "").encode("utf-32-le", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"\n\0\0\0".join([*data, b""]), dtype=np.uint32)
    gap_of = np.zeros(129, dtype=bool)
    gap_of[[ord(c) for c in {*breaks, "\n"}]] = True
    gap = gap_of[np.minimum(codes, 128)]
    before = np.concatenate(([True], gap[:-1])) if len(gap) else gap
    start, end = np.flatnonzero(before & ~gap), np.flatnonzero(gap & ~before)
    edges = np.cumsum([0, *(len(d) // 4 + 1 for d in data)])
    first = np.searchsorted(start, edges)
    return Words(codes, start, end, first, word_hashes(codes, start, end))


def word_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each non-empty range of ``codes``; ranges may not overlap."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    size = end - start
    powers = np.multiply.accumulate(np.full(int(size.max()), _MULTIPLIER))
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    terms = (codes[at + np.repeat(start, size)].astype(np.uint64) + np.uint64(1)) * powers[at]
    return mix(np.add.reduceat(terms, np.cumsum(size) - size))


def text_chunks(texts: Sequence[str | None], most: int = 250_000) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``most`` characters, so that memory stays bounded."""
    begin = held = 0
    for i, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= most:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
