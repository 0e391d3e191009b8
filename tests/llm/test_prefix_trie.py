"""The trie against one built with plain dictionaries.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm import prefix_trie as P

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations):
    """Rows of the trie from ``{conv: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     sum(len(p) == len(path) + 1 for p in below),
                     sum(not any(q[:-1] == p for q in below if q) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=str)


def made_up(n, seed):
    rng = random.Random(seed)
    words = ["hi", "hello there", "", "é", "ok " * 9]
    return {c: [(rng.choice("ua"), rng.choice(words[:2] if d < 2 else words)) for d in range(rng.choice([0, 1, 2, 4, 7]))] for c in range(-3, n)}


def stored_turns(spark, conversations):
    rows = [(c, t, *said, "x") for c, turns in conversations.items() for t, said in enumerate(turns)]
    return (spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digests string"),
            spark.createDataFrame([(c,) for c in [*conversations, *conversations]], "conv_id long"))


@pytest.mark.parametrize("members", [1000, 20, 1])
def test_equals_plain_dictionaries(spark, monkeypatch, members):
    """Whole in one subtree, and split between an upper trie and many subtrees."""
    monkeypatch.setattr(P, "ENTRIES", 40)
    monkeypatch.setattr(P, "IDS", 3)
    conversations = made_up(120, members)
    assert rows_of(P.prefix_trie(*stored_turns(spark, conversations), members=members)) == brute(conversations)


def test_many_copies_and_one_long_conversation(spark):
    conversations = {c: [("u", "same"), ("a", "reply")] for c in range(300)} | {999: [("u", "same")] * 3000}
    got = {(r.conv_id, r.depth): r for r in P.prefix_trie(*stored_turns(spark, conversations), members=50).collect()}
    assert len(got) == 3002
    assert (got[0, 1].n_convs, got[0, 1].n_children, got[0, 1].n_leaves) == (301, 2, 2)
    assert got[0, 2].ends_sha256 == hashlib.sha256(",".join(map(str, range(300))).encode()).hexdigest()
    assert got[0, 0].saved_tokens == 300 * 4 + 299 * 5
    assert got[999, 3000].n_leaves == 1


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a"), (1, 0, "u", "a"), (2, None, "", ""), (None, 0, "u", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert rows_of(P.prefix_trie(turns)) == brute({1: [("", ""), ("u", "a"), ("u", "a")], 2: [("", "")]})
    assert P.prefix_trie(turns.limit(0)).count() == 0


def test_node_table_gives_each_digest_its_own_slot():
    rng = np.random.default_rng(1)
    digests = P.distinct(rng.integers(0, 2**63, (5000, 2)).astype(np.uint64))
    digests[:50, 0] = digests[0, 0]  # half of the digest alone doesn't tell these apart
    table = P.NodeTable(digests)
    assert sorted(table.slots(digests).tolist()) == list(range(5000))
    assert (table.slots(digests + np.uint64(1)) == -1).all()
