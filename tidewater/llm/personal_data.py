"""Personal data in texts: exact forms, and likely ones ranked by boosted trees.

High-recall generators propose overlapping spans: anything with an at sign or
its spelled-out forms, and any run of digits with separators.  Those that pass
the strict check of a known form (e-mail, IP address, payment card, phone) are
always reported.  They also teach the trees, which see only the format and the
context of a span, never the check itself: as they stand, and rewritten the way
people disguise them ("ann at mail dot org", a phone number without "+").  A
remaining candidate is reported when its probability reaches a threshold
calibrated on held-out documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from operator import add

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewater.llm.boosting import BINS, BoostedTrees, Examples
from tidewater.llm.spans import SPANS, Covered, ordered, replaced
from tidewater.llm.texts import with_text_result

KINDS = ("email", "ip", "card", "phone", "address", "number")
BASE_KINDS = KINDS[:4]

#: An e-mail address is a run of mailbox characters, "@" and a dotted host.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What the generators propose beside the known forms.
NUMBER = re.compile(r"[+(]?[0-9][0-9\x20().-]{4,30}[0-9]")
AT = re.compile(r"@|\x20?[\[(]at[\])]\x20?|\x20at\x20(?=[A-Za-z0-9-]{1,63}\x20dot\x20)")
NAME = re.compile(r"[A-Za-z0-9._%+-]+$")
SITE = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[A-Za-z0-9-]{1,63}){0,4}")

#: Precision that the threshold must reach on held-out candidates.
PRECISION = 0.95
#: Steps in which the threshold is chosen.
LEVELS = 10_000
#: Feature vectors that are looked at together.
BLOCK = 100_000
#: Characters around a rewritten span that its features may depend on.
CONTEXT = 40
#: How the "@" and the dots of an address are spelled out.
SPELLINGS = ((" at ", " dot "), (" [at] ", "."), ("(at)", "(dot)"), ("[at]", " [dot] "))

#: Phone numbers without a country.
NATIONAL = ("({}) {}-{}", "{}-{}-{}", "0{} {} {}", "{} {} {}", "{}.{}.{}")


def luhn(digits: str) -> bool:
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> list[tuple[str, int, int]]:
    """Leftmost, non-overlapping; read back from each "@", so that a long text
    without spaces is passed over once."""
    found, free = [], 0
    for host in HOST.finditer(text):
        start = host.start()
        while start > free and text[start - 1] in MAILBOX:
            start -= 1
        if start < host.start():
            found.append(("email", start, host.end()))
            free = host.end()
    return found


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that pass the strict check of their form; leftmost first, no retries."""
    spans = emails(text)
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Everything that may be personal data; spans may overlap."""
    found = [("number", *m.span()) for m in NUMBER.finditer(text)]
    for at in AT.finditer(text):
        name = NAME.search(text[max(0, at.start() - 64):at.start()])
        site = SITE.match(text, at.end())
        if name and site:
            found.append(("address", at.start() - len(name[0]), site.end()))
    return found


def features(text: str, span: tuple[str, int, int]) -> list[int]:
    """Format and context of a candidate, as small integers."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - 12):start], text[end:end + 12]
    digits = sum(map(str.isdigit, inside))
    groups = re.findall(r"[0-9]+", inside)
    last, following = before[-1:], after[:1]
    values = [
        kind == "address", digits - 4, len(groups), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        len(inside) - digits, inside.count("."), inside.count("-"), inside.count(" "), inside.count("("), "@" in inside,
        last.isalnum() + 2 * (last in "\"'=:_/#" and last != ""), following.isalnum() + 2 * (following in "\"'_/%#" and following != ""),
        sum(map(str.isdigit, before)), sum(map(str.isdigit, after)), sum(map(str.isupper, before)),
        len(set(inside)), inside.rpartition(".")[2].isalpha(),
    ]
    return [min(max(int(v), 0), BINS - 1) for v in values]


def disguised(candidate: str) -> bool:
    """Whether a candidate has a form that hides what it is: a spelled-out
    address, or digits in groups as of a phone number without "+"."""
    digits = sum(map(str.isdigit, candidate))
    return "@" not in candidate if candidate.strip("0123456789+(). -") else 9 <= digits <= 15 and len(candidate) > digits


def rewritten(kind: str, span: str) -> list[tuple[str, bool]]:
    """Other forms of a known span, and whether they still are personal data.

    Addresses are spelled out, and phone numbers written as within a country;
    their bare digits could be any number.  An IP address without its last part
    reads like a version.
    """
    if kind == "email":
        return [(span.replace("@", at).replace(".", dot), True) for at, dot in SPELLINGS]
    if kind == "phone":
        digits = "".join(filter(str.isdigit, span))[-10:]
        return [(digits, False), *[(form.format(digits[:-7], digits[-7:-4], digits[-4:]), True) for form in NATIONAL]]
    return [(span.rpartition(".")[0], False)] if kind == "ip" else []


def examples(text: str) -> list[tuple[bytes, int, int]]:
    """Features of all candidates, and how many that have them are no personal
    data and how many are.

    Disguised forms are positive where a known span was rewritten into one.
    Those that the text has itself may be either, and teach nothing.
    """
    known = known_spans(text)
    covered, found = Covered(known), []
    for candidate in candidates(text):
        true = covered.meets(*candidate[1:])
        if true or not disguised(text[candidate[1]:candidate[2]]):
            found.append((text, candidate, true))
    for kind, start, end in known:
        before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
        for form, true in rewritten(kind, text[start:end]):
            here = Covered([("", len(before), len(before) + len(form))])
            other = before + form + after
            found += [(other, c, true) for c in candidates(other) if here.meets(*c[1:])]
    counts = Counter((bytes(features(t, c)), true) for t, c, true in found)
    return [(x, 0 if true else n, n if true else 0) for (x, true), n in counts.items()]


def blocks(rows: Iterable[Row]) -> Iterator[Examples]:
    """Rows of ``x, negative, positive`` as arrays."""
    rows = iter(rows)
    while block := list(islice(rows, BLOCK)):
        x, negative, positive = zip(*block)
        yield Examples(np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1), np.array(negative), np.array(positive))


def fit_ranker(docs: DataFrame, key: str = "doc_id", text: str = "text", precision: float = PRECISION) -> tuple[BoostedTrees | None, float]:
    """The trees and their threshold, from the :func:`examples` of all documents.

    Three quarters of the documents teach the trees.  The others set the threshold:
    the lowest score from which on at least ``precision`` of their examples are
    positive.  Without both classes there is no model, and no candidate is added.

    Equal examples are counted together and stay on the executors; each step of a
    tree brings back sums of a fixed size.
    """
    made = with_text_result(docs.select(key, text), text, "_c", "examples array<struct<x binary, negative long, positive long>>", lambda: lambda t: (examples(t),))
    held = F.pmod(F.xxhash64(key), F.lit(4)) == 0
    counts = made.select(held.alias("held"), F.inline("_c.examples")).groupBy("held", "x").agg(
        F.sum("negative").alias("negative"), F.sum("positive").alias("positive")).persist()
    tasks = counts.count() // BLOCK + 1  # each tree takes several passes: no more tasks than there are blocks
    parts = [counts.filter(rows).select("x", "negative", "positive").coalesce(tasks).rdd.mapPartitions(blocks).persist() for rows in ("NOT held", "held")]
    learn, check = (lambda look, part=part: part.map(look).fold(0, add) for part in parts)
    try:
        if not np.all(learn(Examples.counts)) or not np.any(check(Examples.counts)):
            return None, 1.0
        model = BoostedTrees().grow(learn)
        right, number = check(partial(by_score, model))
        return model, calibrated(np.arange(LEVELS + 1) / LEVELS, right, precision, number)
    finally:
        for rows in (counts, *parts):
            rows.unpersist()


def by_score(model: BoostedTrees, examples: Examples) -> np.ndarray:
    """How many examples are positive, and how many there are, at each level of the score."""
    level = (model.predict(examples.x) * LEVELS).astype(np.int64)
    return np.array([np.bincount(level, n, LEVELS + 1) for n in (examples.positive, examples.negative + examples.positive)])


def calibrated(p: np.ndarray, y: np.ndarray, precision: float, number: np.ndarray | None = None) -> float:
    """The lowest score from which on the share of positives reaches ``precision``;
    above 1, which no score reaches, when there is none.

    With ``number``, so many examples have each score, and ``y`` of them are positive.
    """
    number = np.ones(len(p)) if number is None else number
    p, y, number = p[number > 0], y[number > 0], number[number > 0]
    order = np.argsort(-p, kind="stable")
    p, right = p[order], np.cumsum(y[order]) / np.cumsum(number[order])
    ends = np.append(p[1:] != p[:-1], True)  # equal scores stand or fall together
    good = np.flatnonzero(ends & (right >= precision))
    return float(p[good[-1]]) if len(good) else 2.0


def scanner(model: BoostedTrees | None, least: float) -> Callable[[str], list[tuple[str, int, int]]]:
    """The function from a text to its personal-data spans."""

    def scan(t: str) -> list[tuple[str, int, int]]:
        spans = known_spans(t)
        if model:
            known = Covered(spans)
            rest = [c for c in candidates(t) if not known.meets(*c[1:])]
            if rest:
                scores = model.predict(np.array([features(t, c) for c in rest]))
                spans = spans + [c for c, p in zip(rest, scores) if p >= least]
        return ordered(spans, KINDS)

    return scan


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "personal") -> DataFrame:
    """Add ``into``: the personal-data spans of each whole text, by start.

    A null or empty text has none.  Known forms of different kinds may overlap;
    ``address`` and ``number`` spans, which the trees select, overlap no known
    form.
    """
    model, least = fit_ranker(docs, key, text)

    def prepare():
        scan = scanner(model, least)
        return lambda t: (scan(t),)

    return with_text_result(docs, text, into, f"spans {SPANS}", prepare)


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    return replaced(text, spans, "[personal]")
