"""Secrets in texts: passwords and tokens in assignments, cloud access keys, hex keys, platform tokens.

One pass of an Aho-Corasick automaton finds keywords; a regular expression is
tried only at the place that a hit names.  Platform tokens carry a checksum
and count only if it holds.
"""

from __future__ import annotations

import re
import zlib
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sluice.llm.text_arrays import add_fields, text_column

# In the order in which spans of one start are listed.
KINDS = ["assign", "access", "hex", "platform"]
BASE_KINDS = KINDS[:3]

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "platform": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
RESULT = StructType([StructField("secrets", ArrayType(SPAN)), StructField("redacted", StringType())])

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def keywords() -> dict[str, str]:
    """Each keyword and its kind: words in any mix of cases, and every run of four hex digits."""
    found = {"".join(x): "assign" for word in ("passw", "secret", "token", "apikey", "api_key") for x in product(*({c, c.upper()} for c in word))}
    found |= {"".join(x): "hex" for x in product("0123456789abcdef", repeat=4)}
    return found | {"AKIA": "access"} | {f"{x}_": "platform" for x in ("ghp", "gho", "ghu", "ghs", "ghr", "npm")}


def checksum(body: str) -> str:
    """The six base-62 digits that end a platform token."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return kind == "hex" or checksum(match[1]) == match[2]


class Scanner:
    """Finds secrets; the automaton is built in the task that uses it."""

    def __init__(self, redact: bool):
        self.redact, self.automaton = redact, None

    def _automaton(self):
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for word, kind in keywords().items():
                self.automaton.add_word(word, (kind, len(word) - 1))
            self.automaton.make_automaton()
        return self.automaton

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Leftmost spans that don't overlap others of their kind, by start and kind; ends are exclusive."""
        found, done = [], dict.fromkeys(KINDS, 0)
        for last, (kind, back) in self._automaton().iter(text):
            start = last - back
            if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
                done[kind] = match.end()
                if _valid(kind, match):
                    found.append((kind, start, match.end()))
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))

    def __call__(self, strings: pa.Array) -> pa.Array:
        spans, texts = [], []
        for text in strings.to_pylist():
            found = self.spans(text) if text else []
            spans.append([dict(zip(SPAN.names, x)) for x in found])
            texts.append(redacted(text, found) if self.redact else None)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(spans, kind), pa.array(texts, pa.string())], names=RESULT.names)


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every span, or overlapping spans together, replaced by ``[SECRET]``."""
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(documents: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """Append ``secrets``, an array of (kind, start, end) in code points, and ``redacted``.

    ``redacted`` is the text without its secrets, or null unless asked for.
    Null and empty texts hold none.  Input columns named like the new ones are
    replaced.
    """
    return add_fields(documents, text_column(Scanner(redact), RESULT)(F.col(text)), RESULT)
