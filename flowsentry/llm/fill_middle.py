"""Fill-in-the-middle training texts, made by moving blocks within each text.

A text is cut twice into prefix, middle and suffix. Markers are inserted at the
cuts, and two neighbouring segments are exchanged where they stand, so that the
model reads both ends before it writes the middle. The exchange is undone the
same way, which gives back the exact text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# Forms of an output: the text as it is, prefix-suffix-middle, suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"


def exchange(data: bytearray, begin: int, cut: int, end: int) -> None:
    """Swap ``data[begin:cut]`` and ``data[cut:end]`` in place: reverse each, then both together."""
    for a, b in ((begin, cut), (cut, end), (begin, end)):
        data[a:b] = data[a:b][::-1]


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text begin: runs of ASCII letters, and every other character."""
    codes = np.frombuffer(text, dtype=np.uint8)
    letter = ((codes | 32) - np.uint8(97)) < 26
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.flatnonzero(~inside & ((codes & 0xC0) != 0x80))


def _characters(text: bytes | bytearray) -> int:
    return int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))


def mark_and_move(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text`` cut at bytes ``first`` and ``second``, with markers, its segments in the order of ``form``."""
    data = bytearray(text)
    for at, marker in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = marker
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(data, middle if form == PSM else 0, suffix, len(data))
    return bytes(data)


def original(output: bytes, form: str) -> bytes:
    """The text that ``mark_and_move`` was given, from its output and form."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    begin = data.find(SUFFIX) if form == PSM else 0
    cut = data.find(MIDDLE if form == PSM else PREFIX)
    suffix = begin + len(data) - cut
    exchange(data, begin, cut, len(data))
    for at, marker in ((suffix, SUFFIX), (data.find(MIDDLE), MIDDLE), (0, PREFIX)):
        del data[at : at + len(marker)]
    return bytes(data)


def _rearranged(text: bytes, draws: tuple[int, int, int, int], plain: int, suffix_first: int) -> tuple:
    starts = unit_starts(text)
    n = len(starts)
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain:
        return n, PLAIN, None, None, text
    edges = np.append(starts, len(text))
    first, second = sorted(int(edges[draw % (n + 1)]) for draw in draws[:2])
    form = SPM if draws[3] % 100 < suffix_first else PSM
    return n, form, _characters(text[:first]), _characters(text[first:second]), mark_and_move(text, first, second, form)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Every document as a fill-in-the-middle text.

    Columns ``doc_id, n, form, prefix_chars, middle_chars, output``: ``n`` units
    (runs of ASCII letters, or single other characters) make up the text. About
    ``plain`` percent of the documents stay as they are; of the others,
    ``suffix_first`` percent begin with the suffix. ``seed`` and ``doc_id`` alone
    decide the cuts and the form, so reruns agree and equal rows come out
    equal. A null text counts as empty, and a null ``doc_id`` as an empty one.
    Empty texts and those that hold a marker stay plain; plain rows have null
    lengths. Texts are used whole, other columns are ignored, and an empty table
    gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def rearrange(texts: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [_rearranged(bytes(text), draw, plain, suffix_first) for text, *draw in zip(texts, a, b, c, d)]
        made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    text = F.coalesce("text", F.lit("")).cast("binary")
    made = docs.select("doc_id", rearrange(text, *draws).alias("made")).select("doc_id", "made.*")
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The text behind an output of ``fill_in_middle``."""

    @F.pandas_udf("binary")
    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(bytes(o), f) for o, f in zip(outputs, forms)], dtype=object)

    output = F.col(output) if isinstance(output, str) else output
    return restore(output.cast("binary"), form).cast("string")


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
