"""A document classifier that learns from labellers who may be wrong.

Several labellers look at a document and call it bad, good, or abstain: rules of
thumb about symbols, capitals, repetition and separators, and annotations where
there are any.  Expectation-maximisation weighs them: it alternates between the
documents' likely classes (good, junk, toxic) and each labeller's answers given
the class.  The resulting probabilities train a linear scorer over hashed words,
which then judges every document, annotated or not.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import SPACES, with_text_result

BUCKETS = 1 << 20
#: Annotated documents that the model is fitted on at most, a fixed choice by hash.
SAMPLE = 12_000
#: Hashed words that the scorer weighs at most, and how many standard errors
#: their rate in bad documents must lie from that in good ones.
FEATURES = 400
EVIDENCE = 3.5
REJECT = 0.4
BAD, GOOD, ABSTAINS, TOXIC = 0, 1, 2, 3

PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>"
#: Letters of a word's beginning that stand for its stem.
STEM = 5


def shape(text: str) -> tuple[float, ...]:
    """Shares from 0 to 1: symbols, capitals, repeated words, words of punctuation."""
    words = text.encode().split()
    letters = len(text) - sum(map(text.count, SPACES))
    if not words:
        return 0.0, 0.0, 0.0, 0.0
    return (sum(map(text.count, "#*$%&|<>!")) / letters, sum(map(str.isupper, text)) / letters,
            1 - len(set(words)) / len(words), sum(not w.strip(PUNCTUATION.encode()) for w in words) / len(words))


#: For each share: good up to the first value, bad from the second on.
LIMITS = ((0.02, 0.08), (0.15, 0.5), (0.6, 0.85), (0.05, 0.3))


def votes(shares: tuple[float, ...]) -> list[int]:
    return [GOOD if s <= low else BAD if s >= high else ABSTAINS for s, (low, high) in zip(shares, LIMITS)]


def hashed(text: str, shares: tuple[float, ...]) -> np.ndarray:
    """Buckets of the distinct words, lower case without punctuation, of their
    stems, and of the coarse size of each share; in order, each once."""
    words = {w.strip(PUNCTUATION) for w in text.lower().split()}
    marks = {w for w in words if w} | {f"{w[:STEM]}-" for w in words if len(w) > STEM}
    marks |= {f" {i} {min(int(s * 20), 10)}" for i, s in enumerate(shares)}
    return np.unique(np.fromiter((zlib.crc32(m.encode()) % BUCKETS for m in marks), np.int32, len(marks)))


def labeller_posterior(answers: np.ndarray, rounds: int = 50) -> np.ndarray:
    """P(junk or toxic) of each row of ``answers``, whose last column is the
    annotation, the only labeller that tells toxic texts.

    Starts from the annotation, or from the other labellers without one, and
    estimates how often each labeller gives each answer in each class.  For the
    annotation, half of that is the prior belief that it is right: without it,
    a class that no other labeller tells apart would mix with its neighbours.
    """
    kinds, row = np.unique(answers, axis=0, return_inverse=True)
    weight = np.bincount(row.reshape(-1))
    noted, doubted = kinds[:, -1], (kinds[:, :-1] == BAD).any(1)
    first = np.select([noted == GOOD, noted == BAD, noted == TOXIC], [0, 1, 2], doubted.astype(int))
    likely = np.where(first[:, None] == np.arange(3), 0.9, 0.05)
    given = kinds[:, :, None] == np.arange(4)
    for _ in range(rounds):
        log = np.empty_like(likely)
        for k, p in enumerate((likely * weight[:, None]).T):
            rates = (given * p[:, None, None]).sum(0) + 0.1
            rates[-1, (GOOD, BAD, TOXIC)[k]] += p.sum()
            rates /= rates.sum(1, keepdims=True)
            log[:, k] = np.log((given * rates).sum(2)).sum(1) + np.log(p.sum() + 0.1)
        likely = np.exp(log - log.max(1, keepdims=True))
        likely /= likely.sum(1, keepdims=True)
    return 1 - likely[row.reshape(-1), 0]


def fit_scorer(documents: list[np.ndarray], bad: np.ndarray, ridge: float = 0.1) -> tuple[dict[int, float], float]:
    """Weights by bucket and the constant of a logistic regression on soft labels."""
    lengths = np.array([len(d) for d in documents])
    column = np.concatenate(documents)
    rows = np.repeat(np.arange(len(documents), dtype=np.int32), lengths)
    in_bad, in_all = np.bincount(column, bad[rows], BUCKETS), np.bincount(column, minlength=BUCKETS)
    rate = bad.mean()
    error = np.sqrt(in_all * rate * (1 - rate) + 0.5)
    evidence = np.abs(in_bad - in_all * rate) / error
    chosen = np.flatnonzero(evidence >= EVIDENCE)
    chosen = chosen[np.argsort(-evidence[chosen], kind="stable")][:FEATURES]
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(documents), len(chosen) + 1))
    x[:, -1] = 1
    used = place[column] >= 0
    x[rows[used], place[column][used]] = 1
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = p * (1 - p) + 1e-6
        step = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(penalty), x.T @ (bad - p) - penalty * w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return dict(zip(chosen.tolist(), w[:-1].tolist())), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> tuple[dict[int, float], float]:
    """The scorer, from at most ``sample`` documents with a row in ``labels``
    (``doc_id, quality, toxic``); without any, from as many others.

    An annotation calls a document bad when it says low quality or toxic.
    """
    noted = labels.groupBy(F.col("doc_id").alias("_key")).agg(F.min("quality").alias("_quality"), F.max("toxic").alias("_toxic"))
    noted = noted.orderBy(F.xxhash64("_key"), "_key").limit(sample)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(noted), "_key")

    def prepare():
        def look(t: str) -> tuple:
            shares = shape(t)
            return votes(shares), hashed(t, shares).tobytes()

        return look

    def looked(rows: DataFrame) -> list:
        return with_text_result(rows, "text", "_l", "votes array<int>, words binary", prepare).drop("text").collect()

    found = looked(rows)
    if not found:
        rows = docs.orderBy(F.xxhash64(key), key).limit(sample).select(
            F.col(key).alias("_key"), F.col(text).alias("text"), F.lit(None).alias("_quality"), F.lit(None).alias("_toxic"))
        found = looked(rows)
    if not found:
        return {}, -10.0
    found.sort(key=lambda r: (r._key is None, r._key or 0, r._l.words))
    noted_as = [TOXIC if r._toxic == 1 else BAD if r._quality == 0 else GOOD if r._quality == 1 else ABSTAINS for r in found]
    answers = np.array([[*r._l.votes, a] for r, a in zip(found, noted_as)])
    return fit_scorer([np.frombuffer(r._l.words, np.int32) for r in found], labeller_posterior(answers))


def classify_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     into: str = "quality", reject: float = REJECT, sample: int = SAMPLE) -> DataFrame:
    """Add ``into``: ``bad``, the probability that the document is junk or toxic,
    and ``kept``, whether it is below ``reject``.

    Judges whole texts.  A null text counts as empty; repeated rows get equal
    results.  Without documents to learn from, everything is kept.
    """
    weights, constant = fit(docs, labels, key, text, sample)

    def prepare():
        def judge(t: str) -> tuple[float, bool]:
            total = constant + sum(weights.get(b, 0.0) for b in hashed(t, shape(t)).tolist())
            bad = float(1 / (1 + np.exp(-min(max(total, -30.0), 30.0))))
            return bad, bad < reject

        return judge

    return with_text_result(docs, text, into, "bad double, kept boolean", prepare)
