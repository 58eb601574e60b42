"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped to one line for each block. Menus, adverts and the like,
named by their elements, count as empty lines, and so does text in links. The
text lengths of neighbouring lines are summed over a sliding window: where the
sum surges from zero the main text begins, and where it dives back to zero the
text ends. Every such stretch with enough text outside links, or with the page's
title, is taken, and all of them within an article element.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.tables import read_table

WINDOW = 5
ENOUGH = 25  # characters outside links that make a stretch part of the main text
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>|<[!?/][^>]*(?:>|$)|<[a-zA-Z][^>]*(?:>|$)""")
# Elements whose content is never text, removed first as it may look like markup. Besides
# these a page's head, whose end need not be marked, holds only empty elements.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|iframe|object|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are page furniture, and the names in class, id or role that say so of others.
FURNITURE = frozenset("nav aside footer form menu dialog button select textarea fieldset".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies disqus footer login menu modal nav navbar navigation newsletter notice notification pager pagination popup promo"
    " recommended related replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# What may stand beside such a word in a longer name: "site-footer" is furniture, "has-sidebar" is not.
PLACES = frozenset(
    "area bar block bottom box button buttons container content form global icons inner item items left link links list main page"
    " panel post posts primary reader right row secondary section site social sticky text top user widget wrap wrapper".split()
)
READERS = frozenset("comment comments disqus replies".split())
MAIN = frozenset(("article", "main"))
HOLDS_TEXT = 200  # characters that, if they are most of a page, are its text whatever their element is called
MOST_NESTED = 20
_LISTS, _TERMS, _CHOICES, _TABLE = ({*names.split()} for names in ("ul ol menu dir", "dl", "select datalist", "table"))
_SECTIONS = {"thead", "tbody", "tfoot"}
# Elements whose end tag may be left out: what holds them, and the tags that end them within it.
OPEN_ENDED = {
    "li": (_LISTS, {"li"}),
    **dict.fromkeys(("dt", "dd"), (_TERMS, {"dt", "dd"})),
    **dict.fromkeys(("option", "optgroup"), (_CHOICES, {"option", "optgroup"})),
    **dict.fromkeys(("td", "th"), (_TABLE, {"td", "th", "tr"} | _SECTIONS)),
    "tr": (_TABLE, {"tr"} | _SECTIONS),
    **dict.fromkeys(_SECTIONS, (_TABLE, _SECTIONS)),
}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_OPEN = re.compile(r"<[a-zA-Z!?/]")
_CUT = "\0"
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def furniture_names(attributes: str) -> set[str]:
    """Furniture words among an element's names, each name taken whole."""
    found: set[str] = set()
    for name in " ".join("".join(n) for n in _NAMES.findall(attributes)).lower().split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        known = words & (FURNITURE_WORDS | {"header"})
        if known and words <= known | PLACES:
            found |= known
    return found


def is_furniture(tag: str, attributes: str, inside_main: bool) -> str:
    """"always" or "unless it holds the text" for an element of page furniture, else empty.

    An article's own header is none. Articles named as comments are furniture.
    """
    names = furniture_names(attributes) if attributes else set()
    if names & READERS:
        return "always"
    if tag in MAIN or tag in ("html", "head", "body"):
        return ""
    if tag in FURNITURE or (tag == "header" and not inside_main):
        return "unless it holds the text" if tag in ("form", "header", "fieldset") else "always"
    if names - {"header"} or ("header" in names and not inside_main):
        return "unless it holds the text"
    return "always" if attributes and _UNSEEN.search(attributes) else ""


def page_lines(html: str) -> tuple[list[str], list[int], list[bool], list[bool]]:
    """Text of every block outside furniture, its characters outside links, and whether it is in an article
    and whether it is a title.

    A piece of furniture leaves one empty line. An element that holds most of the
    page's text, or of its articles', is none, though it is named like one.
    """
    # No tag is complete behind the last ">", so nothing needs to be searched for there.
    end = html.rfind(">") + 1
    seen = HIDDEN.sub(_blanked, html[:end])
    html = seen[:-1] if seen.endswith(_CUT) else seen + _OPEN.split(html[end:], maxsplit=1)[0]
    kept: set[int] = set()
    for turn in range(MOST_NESTED + 1):
        *lines, skipped, text, articles = _lines_without(html, kept, turn == MOST_NESTED)
        wrong = {at for at, n, inside in skipped if 2 * inside > articles or (2 * n > text and n >= HOLDS_TEXT)}
        if not wrong:
            break
        kept |= wrong
    return tuple(lines)


def _blanked(hidden: re.Match) -> str:
    """A space for a hidden element, and a mark where it is never closed and hides all that follows."""
    whole = hidden[0]
    closed = whole.endswith("-->") if hidden[1] is None else re.search(r"</[a-zA-Z]+\s*>\Z", whole[-200:])
    return " " if closed else " " + _CUT


def _lines_without(html: str, kept: set[int], keep_all: bool) -> tuple:
    """The lists of ``page_lines`` with the elements that begin at ``kept`` taken as text.

    Then, for each piece of furniture that may turn out to be text: where it begins, its
    characters, and those in articles; last the same two numbers for the page.
    """
    lines, weights, inside, titles = [], [], [], []
    parts: list[str] = []
    state = {"link": 0, "main": 0, "weight": 0, "title": False}
    skipped, depth = "", 0
    doubtful, loose, text, articles, nested = [], False, 0, 0, 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append(text)
            weights.append(state["weight"])
            inside.append(state["main"] > 0)
            titles.append(state["title"])
        parts.clear()
        state["weight"] = 0

    def add(text: str) -> None:
        parts.append(text)
        if not state["link"]:
            state["weight"] += len(text.strip())

    def take(between: str) -> None:
        """Text between tags: add it, or count it for the furniture that holds it."""
        nonlocal text, articles
        size = len(between.strip())
        of_article = size if state["main"] + nested else 0
        text, articles = text + size, articles + of_article
        if not depth:
            add(between)
        elif loose:
            doubtful[-1][1] += size
            doubtful[-1][2] += of_article

    at = 0
    for m in TAG.finditer(html):
        if m.start() > at:
            take(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        closing, tag = bool(m[1]), m[2].lower()
        if depth:
            if skipped == "p" and tag not in INLINE:  # a paragraph also ends where the next block begins
                depth = 0
            elif skipped in OPEN_ENDED:
                holders, ends = OPEN_ENDED[skipped]
                if tag in holders:
                    depth += -1 if closing else 1
                elif depth == 1 and tag in ends:
                    depth = 0
            elif tag == skipped:
                depth += -1 if closing else 1
            if depth and tag in MAIN:
                nested = max(0, nested + (-1 if closing else 1))
            if depth or (closing and tag == skipped):
                continue
        kind = "" if closing or tag in VOID else is_furniture(tag, m[3], state["main"] > 0)
        loose = kind not in ("", "always")
        if kind and not (loose and (keep_all or m.start() in kept)):
            nested = 0
            if loose:
                doubtful.append([m.start(), 0, 0])
            if tag not in INLINE:
                end_line()
                lines.append("")
                weights.append(0)
                inside.append(state["main"] > 0)
                titles.append(False)
            skipped, depth = tag, 1
        elif tag == "a":
            state["link"] = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            end_line()
            state["link"] = 0
            state["title"] = tag == "h1" and not closing
            if tag in MAIN:
                state["main"] = max(0, state["main"] + (-1 if closing else 1))
    take(html[at:])
    end_line()
    return lines, weights, inside, titles, doubtful, text, articles


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    lines, weights, inside, titles = page_lines(html or "")
    declared = any(inside)
    around = sum(w for w, there in zip(weights, inside) if not there)
    if declared and around >= HOLDS_TEXT and around > sum(w for w, there in zip(weights, inside) if there):
        # The articles are teasers beside the main text.
        lines, weights = (["" if there else t for t, there in zip(lines, inside)], [0 if there else w for w, there in zip(weights, inside)])
        inside, declared = [False] * len(lines), False
    # Where a page says which part is its article, all text there counts and none around it.
    weight = np.array([len(t) * there for t, there in zip(lines, inside)] if declared else weights, dtype=np.int64)
    full = np.flatnonzero(weight)
    if not len(full):
        return ""
    total = np.concatenate(([0], np.cumsum(weight)))
    # A stretch ends at a line with text after which the window holds none.
    after = total[np.minimum(full + 1 + WINDOW, len(weight))] - total[full + 1]
    dives = full[after == 0]
    surges = np.concatenate((full[:1], full[1:][after[:-1] == 0]))
    size = total[dives + 1] - total[surges]
    least = 0 if declared else min(ENOUGH, size.max())
    chosen = [(a, b) for a, b, n in zip(surges, dives, size) if n >= least or any(titles[a : b + 1])]
    return "\n".join(t for a, b in chosen for t, there in zip(lines[a : b + 1], inside[a : b + 1]) if t and there >= declared)


def extracted(html: str | Column) -> Column:
    """Main text of a column of pages; empty for null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
