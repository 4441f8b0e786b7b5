"""Main text of web pages, by how text is distributed over their lines.

Markup is stripped: every block element becomes a line, and menus, adverts,
scripts and other surroundings leave a gap of empty lines.  The lengths of the
lines are summed over a sliding window.  Text surges where the sum rises from
nothing and dives where it falls back; what lies between is kept if enough
text piles up there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluice.llm.text_arrays import text_column

# Lines summed up, and the characters outside links that make such a window main text
# in pages that don't mark their article.
WINDOW, LEAST = 3, 80

UNSEEN = "script|style|template|noscript|iframe|textarea|select|button|svg|title"
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(?P<unseen>{UNSEEN})(?=[\s/>])[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)
    | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<fields>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z) | <[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE)
NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html li main menu nav ol optgroup option p pre search section summary table tbody tfoot thead tr ul".split())
INLINE = frozenset(["a", "span", "td", "th"])
VOID = frozenset(["hr"])
# A new one of these ends an open one right above it.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

SURROUNDINGS = frozenset(["nav", "menu", "header", "footer", "aside", "form", "dialog", "search"])
# Words that, alone or with the place words below, name a part around the article.
PART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar aside menu nav navbar navigation breadcrumb "
    "breadcrumbs pagination pager footer header masthead cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe "
    "subscription signup login search share sharing social related recommended comment comments respond disqus form contentinfo complementary "
    "alert toolbar".split())
PLACE_WORDS = frozenset(
    "site page global top bottom left right main primary secondary box container wrapper wrap inner outer list links bar area section block slot "
    "unit widget item items buttons button reader user body text thread the google".split())


@dataclass(slots=True)
class Element:
    name: str
    outside: bool  # part of the surroundings
    rank: int  # 2 within an article, 1 within the main part, else 0
    link: bool


@lru_cache(4096)
def marks(fields: str) -> tuple[bool, int]:
    """Whether an element's names say that it surrounds the article, and the rank they give it."""
    outside, rank = False, 0
    for kind, *values in NAMES.findall(fields):
        for name in "".join(values).split():
            words = [word.lower() for word in NAME_PARTS.findall(name)]
            outside |= any(word in PART_WORDS for word in words) and all(word in PART_WORDS or word in PLACE_WORDS for word in words)
            rank = max(rank, {"articlebody": 2, "article": 2, "main": 1}.get(name.lower(), 0) if kind.lower() in ("role", "itemprop") else 0)
    return outside, rank


def open_element(name: str, fields: str, parent: Element) -> Element:
    outside, rank = marks(fields) if "=" in fields else (False, 0)
    rank = max(rank, parent.rank, {"article": 2, "main": 1}.get(name, 0))
    # The heading of an article often stands in a header of its own.
    outside |= name in SURROUNDINGS and not (name == "header" and parent.rank)
    if name in ("html", "body", "main"):
        outside = False
    # Some pages put everything into one form.
    within = parent.outside and not (parent.name == "form" and name in ("article", "main"))
    return Element(name, outside or within, rank, parent.link or name == "a")


def text_lines(html: str) -> list[tuple[str, int, int]]:
    """``(text, characters outside links, rank)`` for every line; surroundings leave ``WINDOW`` empty lines."""
    lines, parts, plain = [], [], 0
    stack = [Element("", False, 0, False)]

    def end_line():
        nonlocal plain
        if text := " ".join("".join(parts).split()):
            lines.append((text, plain, stack[-1].rank))
        parts.clear()
        plain = 0

    def close(depth: int):
        if any(element.name in BLOCKS for element in stack[depth:]):
            end_line()
        del stack[depth:]

    def add(text: str):
        nonlocal plain
        if text and not stack[-1].outside:
            text = unescape(text)
            parts.append(text)
            plain += 0 if stack[-1].link else len(text.strip())

    at = 0
    for tag in MARKUP.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br" or name in ("td", "th"):
            parts.append(" ")
        if name not in BLOCKS and name not in INLINE:
            continue
        if tag["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name or (name in INLINE and stack[i].name in BLOCKS)), 0)
            if depth and stack[depth].name == name:
                close(depth)
            continue
        if name in BLOCKS:
            end_line()
            if stack[-1].name == "p":
                stack.pop()
        while stack[-1].name in SIBLINGS.get(name, ()):
            close(len(stack) - 1)
        if name not in VOID:
            element = open_element(name, tag["fields"], stack[-1])
            if element.outside and not stack[-1].outside:
                end_line()
                lines.extend([("", 0, 0)] * WINDOW)
            stack.append(element)
    add(html[at:])
    end_line()
    return lines


def surges(lengths: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches of lines between a surge and a dive whose fullest window holds ``least`` characters.

    If none does, the one with the fullest window is returned.
    """
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))  # sums[i] ends with line i
    filled = np.concatenate([[False], sums > 0, [False]])
    starts, ends = np.flatnonzero(~filled[:-1] & filled[1:]), np.flatnonzero(filled[:-1] & ~filled[1:])
    if not len(starts):
        return []
    peaks = np.maximum.reduceat(sums, starts)
    # The last windows of a stretch only look back at its last line of text.
    return [(start, end - WINDOW + 1) for start, end, peak in zip(starts, ends, peaks) if peak >= min(least, peaks.max())]


def main_text(html: str | None) -> str:
    """The article of a page, one line for every block; empty if the page has no text."""
    lines = text_lines(html) if html else []
    rank = max((rank for text, _, rank in lines if text), default=0)
    # A page that marks its article says where text counts; all of it does there, links too.
    lengths = [(len(text) if rank else plain) if own == rank else 0 for text, plain, own in lines]
    kept = surges(np.array(lengths, np.int64), 1 if rank else LEAST) if lines else []
    return "\n".join(text for start, end in kept for text, _, own in lines[start:end] if text and own == rank)


def extract_text(html: Column) -> Column:
    """The main text of a column of pages.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by line feeds.  Null and empty pages, and pages
    without text, give an empty text.
    """
    return text_column(lambda pages: pa.array([main_text(page) for page in pages.to_pylist()], pa.string()), StringType())(html)


def add_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Append (or replace) column ``into`` with the main text of each page."""
    return pages.withColumn(into, extract_text(F.col(html)))
