"""Secret scanning: keyword automaton, anchored patterns near hits, checksums.

One Aho-Corasick pass over the text finds the keywords that can begin a secret.
An anchored regular expression runs only at those places. Token formats that
carry a checksum are reported only if it is right. Long hexadecimal strings have
no keyword, so their pattern scans the text directly.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPAN_TYPE = pa.list_(pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

#: Digits of base 62 as used in token checksums.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def has_checksum(token: re.Match) -> bool:
    """Whether a token's last six characters are the CRC-32 of the rest, in base 62."""
    body, given = token[1][:-6], token[1][-6:]
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits == given


@dataclass(frozen=True)
class SecretKind:
    """One kind of secret; without keywords, the pattern searches the whole text."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


KINDS = (
    SecretKind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE), lambda m: len(m[2]) >= 8),
    SecretKind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    SecretKind("hex", (), re.compile(r"[0-9a-f]{32,}"), lambda m: True),
    SecretKind("checksummed", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), re.compile(
        r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), has_checksum),
)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for order, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            found.add_word(keyword, (order, len(keyword)))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(
        c.lower() if c.isascii() else c for c in text)


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of every secret, sorted.

    Per kind, matches are leftmost and do not overlap; a match that is then refused
    still uses up its characters.
    """
    spans = []
    free_from = [0] * len(KINDS)
    for last, (order, length) in keywords.iter(_lower(text)):
        start = last + 1 - length
        if start < free_from[order]:
            continue
        match = KINDS[order].pattern.match(text, start)
        if match:
            free_from[order] = match.end()
            if KINDS[order].accept(match):
                spans.append((start, order, match.end()))
    for order, kind in enumerate(KINDS):
        if not kind.keywords:
            spans += [(m.start(), order, m.end()) for m in kind.pattern.finditer(text)
                      if kind.accept(m)]
    return sorted(spans)


def secret_spans(text: Column) -> Column:
    """Array of (``kind``, ``start``, ``end``) for a text column, in code points.

    Ends are exclusive. Spans are sorted by start, then by the order of ``KINDS``.
    Spans of different kinds may overlap. Null and empty texts have no spans.
    """

    @F.arrow_udf(SPAN_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keywords = _automaton()
        for batch in batches:
            yield pa.array([
                [{"kind": KINDS[order].name, "start": start, "end": end}
                 for start, order, end in find_secrets(value.as_py() or "", keywords)]
                for value in batch], ARROW_SPAN_TYPE)

    return spans(text)


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans share one.

    Null texts stay null.
    """
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        added = F.when(span["start"] >= done["at"], F.concat(done["kept"], between, F.lit(mask)))
        return F.struct(F.coalesce(added, done["kept"]).alias("kept"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step,
        lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text)))))
