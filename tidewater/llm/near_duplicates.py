"""Near-duplicate texts by SimHash, linked through vantage-point shards.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles.  Fingerprints within a few bits of each other are linked.

The first levels of the search tree are spread over the cluster.  Each level
measures the Hamming distance to a vantage fingerprint over its own quarter of
the bits and has one branch per distance.  By the triangle inequality, two
fingerprints at most ``radius`` bits apart differ by at most ``radius`` over all
their branch numbers together, so a fingerprint is compared in its own shard
and sent to the few neighbouring shards within that bound; every pair meets in
exactly one shard.  Inside a shard, an ordinary vantage-point tree splits the
fingerprints by median distance and prunes by the same inequality.  Nothing is
approximate: all linked pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.runs import runs
from tidewater.llm.texts import free_name, with_text_result
from tidewater.sources.stored import stored

SHINGLE = 3
RADIUS = 2
SEED = 42

#: Any fixed fingerprint serves as the vantage point of the shards.
VANTAGE = 0x9E3779B97F4A7C15 - (1 << 64)
LEVELS = 4
LEAF = 1 << 18
_CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    A-Z count as lower case.  A text with fewer words than a shingle has one
    shingle of all its words; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()
    shingle = min(shingle, len(words))
    spans = zip(starts, ends[shingle - 1:])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def near_pairs(points: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (point, query) of fingerprints within ``radius`` bits."""
    points, queries = points.view(np.uint64), queries.view(np.uint64)  # bits of signed numbers are counted without the sign
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        p, q = todo.pop()
        if not len(p) or not len(q):
            continue
        if len(p) * len(q) > LEAF:
            from_p = np.bitwise_count(points[p] ^ points[p[0]]).astype(np.int16)
            middle = np.median(from_p)
            near = from_p <= middle
            if not near.all():
                from_q = np.bitwise_count(queries[q] ^ points[p[0]]).astype(np.int16)
                todo.append((p[near], q[from_q <= middle + radius]))
                todo.append((p[~near], q[from_q > middle - radius]))
                continue
        rows = max(1, LEAF // len(q))
        for at in range(0, len(p), rows):
            close = np.bitwise_count(points[p[at:at + rows], None] ^ queries[q]) <= radius
            i, j = np.nonzero(close)
            yield p[at + i], q[j]


def join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``root`` maps each member to the
    smallest of its set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def shard_links(home: np.ndarray, visiting: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect everything within ``radius`` in one shard: fewer than
    there are fingerprints, however many pairs are close."""
    everyone = np.concatenate([home, visiting])
    root = np.arange(len(everyone))
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for i, j in near_pairs(home, everyone, radius):
        differ = root[i] != root[j]
        waiting.append((i[differ], j[differ]))
        held += int(differ.sum())
        if held > 1 << 20:
            join_up(root, *map(np.concatenate, zip(*waiting)))
            waiting, held = [], 0
    if waiting:
        join_up(root, *map(np.concatenate, zip(*waiting)))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return everyone[linked], everyone[root[linked]]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links between distinct fingerprints (column ``print``) that
    connect all those within ``radius`` bits of each other."""
    quarter = 64 // LEVELS
    masks = [((1 << quarter) - 1) << quarter * i for i in range(LEVELS)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    width = 32  # more than the distances and the radius on both sides
    place = [width**i for i in range(LEVELS)]
    shard = sum((F.bit_count(F.col("print").bitwiseXOR(F.lit(VANTAGE)).bitwiseAND(F.lit(m))).cast("int") + radius) * F.lit(p)
                for m, p in zip(masks, place))
    steps = [s for s in product(range(-radius, radius + 1), repeat=LEVELS) if 0 < sum(map(abs, s)) <= radius]
    # One of two opposite steps is enough for each pair to meet once.
    ahead = [sum(x * p for x, p in zip(s, place)) for s in steps if next(x for x in s if x) > 0]
    sent = prints.select("print", shard.alias("own")).select(
        F.explode(F.array(*(F.lit(d) for d in [0, *ahead]))).alias("step"), "own", "print")
    sent = sent.select((F.col("own") + F.col("step")).alias("shard"), (F.col("step") != 0).alias("visiting"), "print")
    dealt = sent.repartition("shard").sortWithinPartitions("shard", "visiting")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            visiting = np.concatenate([p.column(1).to_numpy(zero_copy_only=False) for p in parts])
            found = np.concatenate([p.column(2).to_numpy() for p in parts])
            a, b = shard_links(found[~visiting], found[visiting], radius) if not visiting.all() else (found[:0], found[:0])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        now, parts = None, []
        for key, part in runs(batches):
            if key != now and parts:
                yield links(parts)
                parts = []
            now = key
            parts.append(part)
        if parts:
            yield links(parts)

    return dealt.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``key, fingerprint, component``: one row per row of ``docs``.

    ``component`` is the smallest key among all documents reachable over links,
    the document itself included.  A null text counts as empty; texts without
    words are linked with each other, and repeated rows belong together.  A null
    key never names a component unless all keys in it are null.
    """
    made = with_text_result(docs.select(key, text), text, "_f", "print long", lambda: lambda t: (fingerprint(t, shingle),))
    prints = stored(made.select(F.col(key).alias("id"), "_f.print"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(link_fingerprints(distinct.select("print"), radius))
    placed = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component"))
    named = placed.select("print", "root").join(smallest, "root").select("print", "component")
    return prints.join(named, "print").select(
        F.col("id").alias(key), F.col("print").alias("fingerprint"), "component")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with
    the smallest key.  Rows are told apart by a number that they are stored with,
    so texts that share a key don't go for each other's copies; documents without
    a key are all kept."""
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    identity = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.col(row).alias("row"))
    groups = near_duplicates(numbered.select(identity.alias("id"), F.col(text).alias("text")), "id", "text", shingle, radius)
    kept = groups.filter("id.missing OR id = component").select(F.col("id.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)
