"""Credentials in texts, by their known forms and by how random they look.

Known forms are assignments to names such as ``token``, cloud access keys and
long hexadecimal strings.  Beyond them, every long unbroken string is read
through a sliding window per character class: the window's Shannon entropy is
kept up to date from its character counts as it moves, and stretches that stay
above the class's threshold are reported, overlapping ones of several classes
as one.  Strings of known harmless forms are left alone.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame

from tidewater.llm.spans import SPANS, Covered, ordered, replaced
from tidewater.llm.texts import free_name, with_text_result

KINDS = ("assign", "access", "hex", "entropy")
BASE_KINDS = KINDS[:3]

#: The names in either case of A-Z only.
_NAMES = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in name)
                  for name in ("password", "passwd", "secret", "token", "api_?key"))
ASSIGN = re.compile(rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character classes, narrowest first, and the bits per character of a window.
#: Those of one letter case with digits lie below 99 of 100 windows of random
#: characters; written language reaches them too, so runs of it are left out
#: by ``WORD``.  Mixed strings have a threshold that language does not reach.
CLASSES = ((re.compile(r"[0-9a-f]{20,}|[0-9A-F]{20,}"), 3.0), (re.compile(r"[0-9a-z]{20,}"), 3.4),
           (re.compile(r"[0-9A-Z]{20,}"), 3.3), (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.8))
ONE_CASE = CLASSES[1:3]
#: Joined words of one letter case, also with a number behind them.
WORD = re.compile(r"(?:[a-z]*|[A-Z]*)[0-9]{0,8}|[0-9]*")
#: Harmless forms: no digit or no letter at all, UUIDs, paths and names made of
#: plain words and short numbers.
ALLOWED = re.compile(
    r"[^0-9]*|[^A-Za-z]*"
    r"|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
    r"|[/_=+-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})(?:[/_=+-]+|$))+")

_COUNT_BITS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(text: str, least_bits: float) -> list[tuple[int, int]]:
    """Merged windows of ``text`` whose entropy reaches ``least_bits``."""
    counts: dict[str, int] = {}
    weighted = 0.0
    found: list[tuple[int, int]] = []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        weighted += _COUNT_BITS[n + 1] - _COUNT_BITS[n]
        counts[char] = n + 1
        if i >= WINDOW - 1:
            if log2(WINDOW) - weighted / WINDOW >= least_bits:
                start = i - WINDOW + 1
                if found and start <= found[-1][1]:
                    found[-1] = found[-1][0], i + 1
                else:
                    found.append((start, i + 1))
            gone = text[i - WINDOW + 1]
            n = counts[gone]
            weighted += _COUNT_BITS[n - 1] - _COUNT_BITS[n]
            counts[gone] = n - 1
    return found


def merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def scan(text: str) -> list[tuple[str, int, int]]:
    """All secret spans of a text, by start and kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = Covered(spans)
    for candidate in CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(candidate[0]):
            continue
        found = []
        for kind in CLASSES:
            members, least_bits = kind
            for run in members.finditer(text, *candidate.span()):
                if kind in ONE_CASE and WORD.fullmatch(run[0]):
                    continue
                found += [(a + run.start(), b + run.start()) for a, b in random_stretches(run[0], least_bits)]
        spans += [("entropy", a, b) for a, b in merged(found) if not known.holds(a, b)]
    return ordered(spans, KINDS)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add ``into``: the secret spans of each whole text, by start.

    A null or empty text has none.  Spans of different kinds may overlap.
    """
    return with_text_result(docs, text, into, f"spans {SPANS}", lambda: lambda t: (scan(t),))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; no row is
    dropped, and texts without secrets (null ones too) stay as they are."""
    columns = docs.columns
    clean = free_name(docs, "clean")
    found = with_text_result(docs, text, clean, "found boolean, text string",
                             lambda: lambda t: (bool(s := scan(t)), replaced(t, s, mark) if s else None))
    return found.selectExpr(*(f"IF(`{clean}`.found, `{clean}`.text, `{c}`) AS `{c}`" if c == text else f"`{c}`" for c in columns))
