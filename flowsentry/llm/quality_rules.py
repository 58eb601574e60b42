"""Line-first quality rules for documents, in Spark's own expressions only.

Every line is judged by itself: one that lacks closing punctuation, consists of
links or marks as menus do, shouts, or holds a stock phrase of web pages is removed.
A document is kept if it passes basic counts and loses at most half of its
text that way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
# A line of prose ends in one of these, perhaps inside quotes or brackets.
CLOSING = r"""[.!?:;…。！？؟।]["'”’»)\]\x20\t\r]*$"""
# Phrases of menus, notices and other page furniture, in short lines.
BOILERPLATE = (
    r"(?i)\b(cookies?|privacy policy|terms of (use|service)|all rights reserved|javascript|lorem ipsum"
    r"|subscribe|newsletter|sign (in|up)|log ?in|read more|click here|share this|skip to content)\b"
)
BOILERPLATE_CHARS = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """Words of a text, as an array; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Number of words within 3-word windows that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        twice = lambda s: F.filter(
            s, lambda x, k: ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
        )
        places = F.flatten(F.transform(_let(F.sort_array(at), twice), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.size(F.array_distinct(places))).otherwise(0)

    window = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    )
    return _let(words, lambda w: F.when(F.size(w) > 3, _let(window(w), covered)).otherwise(0)).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line with words is page furniture or noise, not prose."""
    n_words = F.char_length(line) - F.char_length(F.translate(line, " ", "")) + 1
    return (
        ~line.rlike(CLOSING)
        | (5 * _count_of(line, SYMBOLS) > n_words)
        | (5 * F.regexp_count(line, F.lit("!!")) > n_words)
        | ((F.char_length(line) < BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))
    )


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]") & ~line_fails(x)), "\n")


def judge_quality(docs: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Counts, the cleaned text and the verdict for each row of ``docs`` (``doc_id, text``).

    Columns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, clean_text, kept``. A document fails the basic
    counts with fewer than 50 words or if more than half of them repeat in
    3-word windows; it is kept if it doesn't and its clean lines hold at least
    ``least_kept`` of its characters. A null text counts as one without words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select("doc_id", "text", text_words(F.col("text")).alias("_words"), lines.alias("_lines"))
    counted = words.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        clean_lines(F.col("text")).alias("clean_text"),
        F.char_length(F.array_join("_lines", "\n")).alias("_chars"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    enough = F.coalesce(F.char_length("clean_text") >= least_kept * F.col("_chars"), F.lit(False))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough).drop("_chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).drop("clean_text")
