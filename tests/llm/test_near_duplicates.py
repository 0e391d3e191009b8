"""Fingerprints and links against brute force."""

import random

import numpy as np
import xxhash

from tidewater.llm import near_duplicates as N
from tidewater.llm.components import connected_components


def groups_of(ids, close):
    """Smallest reachable id of each, by repeated sweeps."""
    root = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in close:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = lower.encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprints_equal_a_plain_reading():
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choice(["A", "b", "É", " ", "\n", "\x1c", "\x85", "  "]) for _ in range(rng.randint(0, 40)))
        assert N.fingerprint(text) == plain_fingerprint(text), repr(text)


def test_all_close_pairs_are_connected(spark):
    rng = random.Random(11)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(700):  # chains around the seeds, some dense and some apart
        p = rng.choice(prints[:8] + prints)
        for _ in range(rng.randint(1, 3)):
            p ^= 1 << rng.randrange(64)
        prints.append(p)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    close = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    want = groups_of(prints, close)
    links = N.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {p: roots.get(p, p) for p in prints} == want and len(set(want.values())) > 5


def test_tree_search_equals_all_pairs():
    rng = np.random.default_rng(1)
    points = (rng.integers(0, 1 << 12, 3000) << 52).astype(np.int64)
    got = {(int(i), int(j)) for a, b in N.near_pairs(points, points[:900], 2) for i, j in zip(a, b)}
    want = np.nonzero(np.bitwise_count((points[:, None] ^ points[:900]).view(np.uint64)) <= 2)
    assert got == set(zip(*map(np.ndarray.tolist, want)))


def test_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 0 for i in range(1, 201)}, 901: 900}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, None, 1), (4, "", 2), (7, "One two three", 3), (7, "One two three", 3), (6, "one two  three", 4),
                                  (None, "alone here now", 5), (None, "alone here now", 5)], "doc_id long, text string, component int")
    got = sorted(((r.doc_id, r.component) for r in N.near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4), (5, 4), (6, 6), (7, 6), (7, 6), (None, None), (None, None)]
    kept = N.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [4, 6, None, None]
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_a_key_stay(spark):
    rows = [(5, "one two three"), (5, "something else entirely"), (1, "one two three"), (None, "one two three")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int")
    kept = N.keep_one_of_each(docs).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[1:], key=str)
