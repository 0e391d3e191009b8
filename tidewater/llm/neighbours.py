"""Nearest vectors by inner product, through an inverted multi-index.

Each vector is cut in two halves, and each half is assigned to the nearest of a
few centroids of its own, so that K centroids per half make K x K cells.  A
query visits cells in the order of the summed distance of its halves to the
cell's two centroids, taken from a heap, until the visited cells hold as many
vectors as a sample shows to be enough; these are then ranked by their exact
inner products.

Cells are dealt into blocks of bounded size, large cells over several of them.
Queries stream past a block, so neither side is ever held whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.runs import runs

NEAREST = 20
CENTROIDS = 32
#: Vectors that the centroids are fitted on at most, a fixed choice by hash.
SAMPLE = 20_000
#: Share of true neighbours to be found.  How many vectors a query has to visit
#: for that is measured on the sample: few where vectors form clusters, over half
#: of them where they don't.
RECALL = 0.94
#: Sampled vectors that serve as queries for this, and the least number to visit.
TRIALS = 256
VISITED_LEAST = 2_000
BLOCK = 16_384


def usable(vector: Column) -> Column:
    """Not null, not zero, and only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(sample: np.ndarray, count: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """K-means centroids; starts from evenly spaced rows, so that reruns agree."""
    found = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].copy()
    for _ in range(rounds):
        member = nearest_centroid(sample, found)
        for k in range(len(found)):
            if (own := member == k).any():
                found[k] = sample[own].mean(0)
    return found


def nearest_centroid(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return (2 * x @ c.T - (c**2).sum(1)).argmax(1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
    """Cells by growing sum of the two distances, until they hold ``enough`` rows.

    ``first`` and ``second`` are a query's distances to the centroids of either
    half.  The heap holds the frontier of the pairs, both in sorted order.
    """
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    da, db = first[a].tolist(), second[b].tolist()
    size, width = sizes.tolist(), len(b)
    heap, cells, held = [(da[0] + db[0], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = a[i] * width + b[j]
        if size[cell]:
            cells.append(cell)
            held += size[cell]
        if j + 1 < width:
            heapq.heappush(heap, (da[i] + db[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (da[i + 1] + db[0], i + 1, 0))
    return cells


def share_for(recall: float, sample: np.ndarray, one: np.ndarray, two: np.ndarray, count: int) -> float:
    """The share of vectors to visit so that ``recall`` of the nearest are among them.

    Neighbours within a sample lie further away than those in the whole table,
    so the share is rather too large than too small.
    """
    half = one.shape[1]
    cell = nearest_centroid(sample[:, :half], one) * len(two) + nearest_centroid(sample[:, half:], two)
    sizes = np.bincount(cell, minlength=len(one) * len(two))
    needed = []
    for i in np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int):
        query = sample[i]
        scores = sample @ query
        scores[i] = -np.inf
        visited = visited_cells(-(one @ query[:half]), -(two @ query[half:]), sizes, np.inf)
        held = np.zeros(len(sizes))
        held[visited] = np.cumsum(sizes[visited])
        needed.append(held[cell[np.argsort(-scores, kind="stable")[:count]]])
    return float(np.quantile(np.concatenate(needed), recall)) / len(sample)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


class Block:
    """The vectors of one block by cell, ready to be ranked against queries."""

    def __init__(self, cells: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int):
        order = np.lexsort((ids, cells))
        cells, ids, vectors = cells[order], ids[order], vectors[order]
        # Of equal vectors, only the smallest ids can be among a query's nearest.
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by = np.lexsort((ids, same := same.reshape(-1)))
        starts = np.flatnonzero(np.append(True, same[by][1:] != same[by][:-1]))
        place = np.arange(len(by)) - np.repeat(starts, np.diff(np.append(starts, len(by))))
        kept = np.sort(by[place <= count])
        self.cells, self.ids, self.vectors, self.count = cells[kept], ids[kept], vectors[kept], count
        self.edges = np.flatnonzero(np.append(True, self.cells[1:] != self.cells[:-1])).tolist() + [len(kept)]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, visits: list[list[int]]) -> Iterator[tuple]:
        """``query_id, vec_id, score`` of each query's best in its visited cells."""
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        asked = [set(v) for v in visits]
        for start, end in zip(self.edges, self.edges[1:]):
            cell = self.cells[start]
            who = [i for i, cells in enumerate(asked) if cell in cells]
            scores[who, start:end] = queries[who] @ self.vectors[start:end].T
        scores[query_ids[:, None] == self.ids] = -np.inf
        for query_id, query, row in zip(query_ids, queries, scores):
            least = -np.inf
            if len(row) > self.count:
                least = np.partition(row, len(row) - self.count)[len(row) - self.count]
                least -= 1e-9 * max(1.0, abs(least)) if np.isfinite(least) else 0.0
            best = np.flatnonzero((row >= least) & (row > -np.inf))
            exact = (self.vectors[best] * query).sum(1)  # the same order of additions for every vector
            for k in np.lexsort((self.ids[best], -exact))[: self.count]:
                yield int(query_id), int(self.ids[best[k]]), float(exact[k])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    count: int = NEAREST, visited_share: float | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest of each query.

    Nearness is the largest inner product in double precision; ties go to the
    smaller key.  A query's own key is no candidate.  Vectors that are null,
    zero, not finite or of another length than most take no part, as queries
    or as candidates.  Repeated rows are separate candidates.  With fewer
    candidates than ``count``, all are returned.  ``visited_share`` is the share
    of all vectors that a query is ranked against; by default it is measured, so
    that about ``RECALL`` of the true neighbours are found.
    """
    spark = vectors.sparkSession
    item = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(usable(F.col("v")))
    asked = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(usable(F.col("v")))
    common = item.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    item, asked = item.filter(F.size("v") == common.n), asked.filter(F.size("v") == common.n)
    half = (common.n + 1) // 2

    sample = np.array([r.v for r in item.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()])
    one, two = centroids(sample[:, :half]), centroids(sample[:, half:])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.empty((0, common.n))
            cell = nearest_centroid(x[:, :half], one) * len(two) + nearest_centroid(x[:, half:], two)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *batch.columns], names=["cell", "id", "v"])

    placed = item.mapInArrow(assign, "cell int, id long, v array<double>")
    sizes = np.zeros(len(one) * len(two), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        sizes[cell] = n
    # Cells fill blocks in turn; a cell larger than a block gets several.
    first_block, parts, block, room = [], [], 0, BLOCK
    for n in sizes.tolist():
        if n > room and room < BLOCK:
            block, room = block + 1, BLOCK
        first_block.append(block)
        parts.append(max(1, -(-n // BLOCK)))
        if parts[-1] > 1:
            block, room = block + parts[-1], BLOCK
        else:
            room -= n
    if visited_share is None:
        visited_share = share_for(RECALL, sample, one, two, count)
    enough = max(visited_share * sizes.sum(), VISITED_LEAST)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            near_one, near_two = -x[:, :half] @ one.T, -x[:, half:] @ two.T
            rows, blocks, cells = [], [], []
            for i in range(len(x)):
                into: dict[int, list[int]] = {}
                for cell in visited_cells(near_one[i], near_two[i], sizes, enough):
                    for b in range(first_block[cell], first_block[cell] + parts[cell]):
                        into.setdefault(b, []).append(cell)
                rows += [i] * len(into)
                blocks += into
                cells += into.values()
            sent = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), *sent.columns, pa.array(cells, pa.list_(pa.int32()))],
                                             names=["block", "id", "v", "cells"])

    spread = F.pmod(F.xxhash64("id"), F.element_at(F.array(*map(F.lit, parts)), F.col("cell") + 1)).cast("int")
    indexed = placed.select((F.element_at(F.array(*map(F.lit, first_block)), F.col("cell") + 1) + spread).alias("block"),
                            "id", "v", F.array("cell").alias("cells"), F.lit(False).alias("asks"))
    visits = asked.mapInArrow(visit, "block int, id long, v array<double>, cells array<int>").withColumn("asks", F.lit(True))
    met = indexed.union(visits).repartition("block").sortWithinPartitions("block", "asks")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, ready = None, [], None
        for key_, part in runs(batches):
            if key_ != now:
                now, waiting, ready = key_, [], None
            asks = part.column(4).to_numpy(zero_copy_only=False)
            if not asks.all():
                waiting.append(part.slice(0, len(asks) - int(asks.sum())))
            if asks.any() and waiting:
                if ready is None:
                    held = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    ready = Block(held.column(3).flatten().to_numpy(), held.column(1).to_numpy(), _matrix(held.column(2)), count)
                questions = part.slice(len(asks) - int(asks.sum()))
                for at in range(0, questions.num_rows, 512):
                    some = questions.slice(at, 512)
                    found = list(ready.nearest(some.column(1).to_numpy(), _matrix(some.column(2)), some.column(3).to_pylist()))
                    values = zip(*found) if found else ([], [], [])
                    yield pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.float64()))],
                                                     names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(rank, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
