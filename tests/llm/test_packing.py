"""Sequences read back to their documents, and the tree against plain first fit."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import packing as P


def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_tree_finds_the_first_fit():
    rng = random.Random(2)
    for _ in range(200):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 40))), reverse=True)
        used, want = [], []
        for n in lengths:
            b = next((i for i, u in enumerate(used) if u + n <= 20), len(used))
            used += [0] * (b == len(used))
            want.append((b, used[b]))
            used[b] += n
        assert list(zip(*map(np.ndarray.tolist, P.first_fit_decreasing(np.array(lengths), 20)))) == want


def test_units_give_the_tokenizers_ids():
    tokenizer, tokens = Tokenizer.from_str(definition()), P.byte_level_tokens(definition())
    rng = random.Random(8)
    parts = ["a", "The", "don't", "é", "12", "!?", " ", "  ", "\n", "\t", " \n", "\r\n", "\x85", "\xa0", "\x1c", " ", "<|endoftext|>", "中文", "'s", "\x0b", "…", "—", "_", "²", "e\u0301", "ab1"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(tokens.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_and_padding(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    text = definition()
    rows = P.pack_documents(docs, lambda: P.byte_level_tokens(text)).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, r.ids))
        assert 4 * r.length == len(r.ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert sum(r.length for r in rows) / (1024 * len(sequences)) > 0.98
    tokenizer = Tokenizer.from_str(text)
    for r in docs.select("doc_id", "text").collect():
        ids = b"".join(i for _, i in sorted(documents.pop(r.doc_id)))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
    assert not documents


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, "a b", 3), (2, "", 2)], "doc_id long, text string, start int")
    tokens = lambda: P.Tokens(lambda unit: [len(unit)])
    got = P.pack_documents(docs, tokens).select("doc_id", "start", "length", "doc_tokens", "sequence_id", F.hex("ids")).collect()
    assert sorted(map(str, (r[:4] for r in got))) == ["(1, 0, 1, 1)", "(2, 0, 1, 1)", "(2, 0, 1, 1)", "(None, 0, 3, 3)"]
    assert len({r.sequence_id for r in got}) == 1
    assert P.pack_documents(docs.limit(0), tokens).count() == 0


def test_equal_rows_part(spark):
    docs = spark.range(4000, numPartitions=4).select(F.lit(1).alias("doc_id"), F.lit("a b c d e f g h").alias("text"))
    packed = P.pack_documents(docs, lambda: P.Tokens(lambda unit: [len(unit)]), group_chars=8000)
    rows = [r["count"] for r in packed.groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert len(rows) == 8 and max(rows) < 1000
