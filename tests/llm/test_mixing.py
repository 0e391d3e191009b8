"""Targets against repeated resharing, and how close the mix comes to them."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm import mixing as M


def reshared(sizes):
    """Share by weight, cap, share the excess again, until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, 1.5 * sum(sizes.values()), list(names)
    while free:
        share = left / sum(weight[s] for s in free)
        over = [s for s in free if share * weight[s] > 2 * sizes[s]]
        if not over:
            return target | {s: share * weight[s] for s in free}
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
            free.remove(s)
    return target


def test_targets_equal_repeated_resharing(spark):
    rng = random.Random(9)
    for n in (1, 2, 7, 30):
        sizes = {rng.choice(["a", "B", "é", "z", ""]) + str(i): rng.choice([0, 3, 50, 4000]) for i in range(n)} | {None: 77}
        got = M.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        want = reshared(sizes)
        assert all(abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source]) for r in got) and len(got) == n + 1


def test_sources_come_near_their_targets(spark, large_dir):
    docs = spark.read.parquet(os.path.join(large_dir, "documents.parquet"))
    mix = M.mix_sources(docs)
    near = mix.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.col("taken") - 2 * F.col("size")).alias("over"))
    for r in near.collect():
        assert abs(r.taken - r.target) < 0.005 * r.target + 1 and r.over <= 0, r
    first, again = (Counter(map(tuple, m.collect())) for m in (mix, M.mix_sources(docs)))
    assert first == again and sum(first.values()) == docs.count()


def test_every_document_keeps_its_share(spark):
    docs = spark.createDataFrame([(i, "a" if i % 4 else "b", "w " * (1 + i % 7)) for i in range(280)], "doc_id long, source string, text string")
    seen = Counter()
    for seed in range(12):
        for r in M.mix_sources(docs, seed=seed).collect():
            seen[r.doc_id % 4 > 0, r.size] += r.copies / 12
    for is_a in (True, False):
        rates = [seen[is_a, size] / (30 if is_a else 10) for size in range(1, 8)]
        assert max(rates) - min(rates) < 0.35, rates


def test_small_sources_are_rounded_by_chance(spark):
    docs = spark.createDataFrame([(i, "ab"[i < 10], "w " * (1 + i % 5)) for i in range(50)], "doc_id long, source string, text string")
    copies = Counter()
    for seed in range(12):
        copies.update({r.doc_id: r.copies for r in M.mix_sources(docs, seed=seed).collect() if r.doc_id >= 10})
    assert len(copies) == 40 and len(set(copies.values())) > 3
    rates = [sum(copies[i] for i in range(10, 50) if i % 5 == size) / 96 for size in range(5)]
    assert max(rates) - min(rates) < 0.35, rates


def test_documents_without_a_key_and_repeated_ones_are_mixed_one_by_one(spark):
    rows = [(None, "abc"[i % 3], "w " * (1 + i % 50)) for i in range(1500)] + [(7, "b", "x y z")] * 600
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    targets = {r.source: r.target for r in M.source_targets(docs.select("source", F.regexp_count("text", F.lit(M.WORD)).alias("size"))).collect()}
    mixed = M.mixed_documents(docs).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(M.WORD))).alias("taken")).collect()
    assert len(mixed) == 3 and all(abs(r.taken - targets[r.source]) <= 50 for r in mixed), (mixed, targets)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "s", "", 2), (3, "s", "a b c", 3), (3, "s", "a b c", 3), (None, "t", "d\x0be", 4)],
                                 "doc_id long, source string, text string, size int")
    rows = M.mix_sources(docs).collect()
    assert len(rows) == 5 and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert M.mixed_documents(docs).columns == docs.columns
    assert M.mix_sources(docs.limit(0)).count() == 0
