"""Spans of a text: ``kind``, ``start`` and ``end`` in code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind string, start long, end long>>"


def ordered(spans: list[tuple[str, int, int]], kinds: Sequence[str]) -> list[tuple[str, int, int]]:
    """By start, then in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


class Covered:
    """What some spans cover, to ask about others without reading all of them."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        stretches = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in stretches]
        self.reach = [0, *accumulate((end for _, end in stretches), max)]  # of the first spans, none at first

    def holds(self, start: int, end: int) -> bool:
        """Whether one span covers this stretch, which isn't empty, whole."""
        return self.reach[bisect_right(self.starts, start)] >= end

    def meets(self, start: int, end: int) -> bool:
        """Whether a span overlaps this stretch."""
        return self.reach[bisect_left(self.starts, end)] > start


def replaced(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with every stretch covered by spans replaced by one ``mark``."""
    out, at, covered = [], 0, -1
    for _, start, end in sorted(spans, key=lambda s: (s[1], s[2])):
        if start > covered:
            out += [text[at:start], mark]
        at = covered = max(at, end)
    return "".join(out) + text[at:]


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of the spans (of some kinds), comma-joined."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
