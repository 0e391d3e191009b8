"""Alignment against one that compares all pairs of tokens of a text."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import token_alignment as A
from tidewater.llm.jobs import both_tokenizers, byte_level_tokenizer

PARTS = ["a", "The", " the", "don't", "naïve", "12", "3.5", "!?", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "\x1c", "\u3000", "<|endoftext|>", "<s>", "</s>", "<unk>",
    "<0x41>", "中文", "'s", " 's", "\x00", "é", "ﬁ", "…", "▁", " ▁x", "🙂", "\u2028", "internationalisation"]


def spans(sizes):
    at = 0
    for size in sizes:
        yield at, at + size
        at += size


def brute(a, b):
    """Links and groups by comparing every token of ``a`` with every one of ``b``."""
    over_a, over_b = list(spans(a[1])), list(spans(b[1]))
    links = [(x, y) for x, (s, e) in zip(a[0], over_a) for y, (t, f) in zip(b[0], over_b) if s < f and t < e]
    ends = sorted({e for _, e in over_a} & {e for _, e in over_b})
    groups, start = [], 0
    for end in ends:
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, over) if start <= s and e <= end) for ids, over in ((a[0], over_a), (b[0], over_b))))
        start = end
    return links, groups


def expected(texts, a, b):
    """A row per text, from the tokenizers applied to whole texts."""
    found = []
    for text in texts:
        x, y = (a(text), b(text)) if text else (None, None)
        found.append(None if x is None or y is None else (len(x[0]), len(y[0]), *brute(x, y)))
    docs = Counter(pair for f in found if f for pair in set(f[2]))
    most = Counter()
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[3]), len(f[2]), sum(docs[p] == most[p[0]] for p in f[2]), sum(docs[p] for p in f[2]), hashlib.sha256(";".join(f[3]).encode()).hexdigest())
            for f in found]


def aligned(docs, splits):
    return [tuple(r.alignment) for r in A.align_tokenizers(docs, splits).orderBy("doc_id").collect()]


@pytest.mark.parametrize("stride", [1, 3, 256])
def test_ranks(monkeypatch, stride):
    monkeypatch.setattr(A, "STRIDE", stride)
    rng = random.Random(3)
    for _ in range(1500):
        short, long = (sorted({99, *rng.sample(range(60), rng.randint(0, most))}) for most in (rng.choice([3, 40]), 50))
        assert A.ranks(np.array(short), np.array(long)).tolist() == [sum(x < value for x in long) for value in short]


def test_ids_are_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_str(byte_level_tokenizer())
    tokenizer.encode_special_tokens = True
    split, rng = A.byte_level_split(byte_level_tokenizer()), random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14)))
        assert split(text)[0].tolist() == tokenizer.encode(" " + text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("piece", [A.PIECE, 300])
def test_texts_with_every_kind_of_character(spark, monkeypatch, piece):
    """Also when the counts come in pieces."""
    monkeypatch.setattr(A, "PIECE", piece)
    splits = both_tokenizers(spark)
    rng = random.Random(4)
    texts = [None, "", " ", "a", " a", "a ", *("".join(rng.choice(PARTS) for _ in range(rng.randint(1, 14))) for _ in range(700)), "x" * 3000, "the end"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, _part0 string").repartition(3)
    want = expected(texts, *splits())
    assert aligned(docs, splits) == want
    assert sum(w[0] > 0 for w in want) > 400


def test_whole_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").filter("length(text) < 4000")
    splits = both_tokenizers(spark)
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert aligned(docs, splits) == expected(texts, *splits())


def test_odd_rows(spark):
    letters = lambda text: (np.array([1, *map(ord, text)]), np.ones(len(text) + 1, int))
    docs = spark.createDataFrame([(1, "ab", 1), (1, "ab", 1), (2, None, 2), (3, "b", 3)], "doc_id long, text string, alignment int")
    assert aligned(docs, lambda: (letters, letters)) == expected(["ab", "ab", None, "b"], letters, letters)
    assert A.align_tokenizers(docs.limit(0), lambda: (letters, letters)).count() == 0


def test_long_texts(spark):
    """A long word and long white space, of which a tokenizer could tire."""
    a, b = both_tokenizers(spark)()
    for text in ("ab" * 1_000_000, " " * 2_000_000, "-" * 2_000_000):
        x, y = a(text), b(text)
        aligned = A.align(x[1], y[1])
        assert aligned.group_a[-1] == aligned.group_b[-1] and aligned.linked_b[-1] == len(y[0]) - 1
