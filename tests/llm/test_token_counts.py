"""Greedy piece counts against a plain longest-match loop."""

import random

from tidewater.llm.token_counts import PieceCounter, count_tokens


def greedy(word: bytes, pieces: set[bytes]) -> int:
    at = n = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        at, n = end, n + 1
    return n


def test_counts_equal_a_longest_match_loop():
    rng = random.Random(5)
    for _ in range(300):
        letters = b"abc"[: rng.randint(1, 3)]
        make = lambda most: bytes(rng.choice(letters) for _ in range(rng.randint(1, most)))
        pieces = {make(5) for _ in range(rng.randint(1, 9))}
        counter = PieceCounter(pieces)
        for _ in range(40):
            word = make(14)
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, None, 9), (2, "", 9), (3, " \t\n", 9), (4, "ab ab\tcab", 9), (4, "ab ab\tcab", 9), (5, "ab " * 200_000, 9)],
        "doc_id long, text string, tokens int")
    pieces = [b" ", b" ab", b"a", b"b", b"c", b"ab"]
    got = sorted((r.doc_id, r.tokens.n_words, r.tokens.n_tokens) for r in count_tokens(docs, pieces).collect())
    assert got == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 3, 5), (4, 3, 5), (5, 200_000, 200_000)]
    assert count_tokens(docs.limit(0), pieces).count() == 0
