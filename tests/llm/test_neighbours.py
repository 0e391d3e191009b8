"""Recall and order of the nearest vectors against brute force."""

import os

import numpy as np
import pytest

from tidewater.llm import neighbours as N


def test_cells_come_by_growing_distance():
    rng = np.random.default_rng(3)
    a, b = rng.random(5), rng.random(4)
    cells = N.visited_cells(a, b, np.ones(20, int), 20)
    sums = (a[:, None] + b).reshape(-1)
    assert cells == np.argsort(sums).tolist()
    assert N.visited_cells(a, b, np.ones(20, int), 3) == cells[:3]


@pytest.mark.parametrize("share, least", [(None, 0.9), (1.0, 1.0)])
def test_recall(spark, large_dir, share, least):
    vectors = spark.read.parquet(os.path.join(large_dir, "embeddings.parquet"))
    rows = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect() if r.embedding is not None}
    ids, x = np.array(list(rows)), np.stack(list(rows.values()))
    got: dict[int, list] = {}
    for r in N.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), visited_share=share).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q, found in got.items():
        scores = x @ rows[q]
        true = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:20]
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21))
        assert all(abs(rows[q] @ rows[v] - s) < 1e-12 for _, v, s in found)
        hits += len({int(ids[k]) for k in true} & {v for _, v, _ in found})
    assert len(got) == (ids % 20 == 0).sum() and hits >= least * 20 * len(got), hits / 20 / len(got)


def test_clustered_vectors_need_few_visits():
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(200, 16))
    sample = middles[rng.integers(0, 200, 8000)] + 0.05 * rng.normal(size=(8000, 16))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    one, two = N.centroids(sample[:, :8]), N.centroids(sample[:, 8:])
    assert N.share_for(N.RECALL, sample, one, two, 20) < 0.05
    loose = rng.normal(size=(4000, 16))
    assert N.share_for(N.RECALL, loose, N.centroids(loose[:, :8]), N.centroids(loose[:, 8:]), 20) > 0.1


def test_ties_and_odd_rows(spark):
    same = [(i, [1.0, 2.0, 0.5]) for i in range(1, 60)]
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 1.0]), (103, [1.0, float("nan"), 1.0]), (104, [1.0, float("inf"), 0.0]), (105, [1.0])]
    vectors = spark.createDataFrame(same + odd + [(0, [3.0, 1.0, 0.0])], "vec_id long, embedding array<float>")
    got = N.nearest_vectors(vectors, vectors.filter("vec_id in (0, 3, 100, 101, 103)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, i) for i in range(1, 21)] + [(3, i) for i in range(1, 22) if i != 3]
    assert N.nearest_vectors(vectors.filter("vec_id >= 100"), vectors).count() == 0
    few = vectors.filter("vec_id < 3")
    assert N.nearest_vectors(few, few).count() == 6
