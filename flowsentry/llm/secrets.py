"""Credentials in texts, found through a trigram index.

Each rule is a regular expression. From it follows which three-character
sequences a matching text must hold, as a Boolean query. Texts are indexed by
the trigrams that the queries name; a rule runs only on texts that its query
selects, and a rule whose expression fixes no trigram runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import product
from re import _constants as ops
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.tables import read_table
from flowsentry.llm.tokens import text_chunks


class Rule(NamedTuple):
    """A kind of secret; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = 0


ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
# Between the lines of a key: white space, quotes, or line ends written as escapes.
KEY_GAP = r"""(?:\\+[nrt]|[\s"'>,])"""
# A key runs to its END line, whatever stands between. If another block begins first or the text
# ends, it is the headers and base64 that follow, of which only the first piece must be long.
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_LABEL}(?:"
    rf"(?:[^-]++|-(?!----BEGIN |----END {KEY_LABEL}))*+-----END {KEY_LABEL}"
    rf"|(?:{KEY_GAP}++[A-Za-z][A-Za-z0-9-]*+:\x20[^\n\\]*+)*+{KEY_GAP}++[A-Za-z0-9+/=]{{16,}}+"
    rf"(?:{KEY_GAP}++(?:[A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+|[A-Za-z]{{24,}}+|[A-Za-z]++(?=\s*\Z|\\*[\r\n])))*+"
    r")?"
)
RULES = (
    Rule("assign", ASSIGNMENT, 2, 6, re.IGNORECASE | re.ASCII),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]++:[^\s:/@]++@"),
)
SPANS = "array<struct<kind: string, start: long, end: long>>"

# A query is True, a trigram, or ("and" | "or", frozenset of queries).
Query = object
_MOST_STRINGS, _MOST_CHARACTERS = 64, 4


def _join(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and True in parts:
        return True
    parts = frozenset(p for p in parts if p is not True)
    if not parts:
        return True
    return next(iter(parts)) if len(parts) == 1 else (kind, parts)


def _of_strings(strings: set[str]) -> Query:
    """What a text holding one of ``strings`` must hold."""
    return _join("or", [_join("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in strings])


def _sequence(nodes) -> tuple[set[str] | None, Query]:
    """All strings that the nodes can match, if few, and the query of the nodes."""
    run, whole, parts = {""}, True, []
    for node in nodes:
        strings, query = _node(*node)
        if strings is not None and len(strings) * len(run) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        parts += [_of_strings(run), query]
        run, whole = strings or {""}, False
    parts.append(_of_strings(run))
    return (run if whole else None), _join("and", parts)


def _node(op, value) -> tuple[set[str] | None, Query]:
    """The same for one node of a parsed expression."""
    if op is ops.LITERAL:
        return {chr(value).lower()}, True
    if op is ops.IN and all(o is ops.LITERAL for o, _ in value) and len(value) <= _MOST_CHARACTERS:
        return {chr(v).lower() for _, v in value}, True
    if op is ops.SUBPATTERN:
        return _sequence(value[3])
    if op is ops.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in found):
            strings = set().union(*(s for s, _ in found))
            return strings, _of_strings(strings)
        return None, _join("or", [query for _, query in found])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if strings is not None and most == 1:
            return (strings if least else strings | {""}), (query if least else True)
        return None, (query if least else True)
    return (({""}, True) if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT) else (None, True))


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every text matching ``pattern`` must hold."""
    return _sequence(_parser.parse(pattern))[1]


def _select(query: Query, postings: Callable[[str], np.ndarray]) -> np.ndarray:
    """Texts that a query selects, from the postings of its trigrams."""
    if isinstance(query, str):
        return postings(query)
    kind, parts = query
    return (np.logical_and if kind == "and" else np.logical_or).reduce([_select(p, postings) for p in parts])


def find_secrets(texts: Sequence[str | None], rules: Sequence[Rule] = RULES) -> list[list[tuple[str, int, int]]]:
    """Kind, start and end (code points, end exclusive) of every secret in each text, by start and rule."""
    texts = [t or "" for t in texts]
    lowered, index = [t.lower() for t in texts], {}

    def postings(trigram: str) -> np.ndarray:
        if trigram not in index:
            index[trigram] = np.fromiter((trigram in t for t in lowered), dtype=bool, count=len(lowered))
        return index[trigram]

    found = [[] for _ in texts]
    for order, rule in enumerate(rules):
        query, search = trigram_query(rule.pattern), re.compile(rule.pattern, rule.flags).finditer
        for i in range(len(texts)) if query is True else np.flatnonzero(_select(query, postings)):
            found[i] += [
                (m.start(), order, m.end()) for m in search(texts[i]) if m.end(rule.group) - m.start(rule.group) >= rule.least
            ]
    return [[(rules[k].kind, a, b) for a, k, b in sorted(spans)] for spans in found]


def _each(texts: pd.Series, rules: Sequence[Rule]) -> Iterator[list[tuple[str, int, int]]]:
    values = texts.tolist()
    for part in text_chunks(values):
        yield from find_secrets(values[part], rules)


def secret_spans(text: str | Column, rules: Sequence[Rule] = RULES) -> Column:
    """Secrets of a text column as an array of ``kind, start, end``; empty for null and empty texts."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in _each(texts, rules)], dtype=object)

    return spans(text)


def redacted(text: str | Column, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> Column:
    """A text column with each secret, or run of overlapping ones, replaced by ``mark``; null stays null."""

    def clean(text: str | None, found: list[tuple[str, int, int]]) -> str | None:
        parts, at = [], 0
        for _, start, end in found:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if found else text

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([clean(t, found) for t, found in zip(texts, _each(texts, rules))], dtype=object)

    return redact(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Documents with their secrets replaced, and ``n_chars``, if there is one, counted anew.

    Every row stays, repeated ones too; null texts stay null.
    """
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three general kinds, a digest of those, and all spans."""
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda *kinds: F.filter("found", lambda s: s.kind.isin(*kinds))
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    return found.select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(line(of_kind("assign", "access", "hex")), 256).alias("base_sha256"), line(F.col("found")).alias("spans"),
    )
