"""Clusters of whole tables and of small ones, held against whole-number numpy."""

from __future__ import annotations

import hashlib
import math
import os

import pytest

from loomstar.llm import queries
from loomstar.llm.centroids import clusters, whole_vectors


def grouped(vectors: dict[int, list[int]], k: int, rounds: int) -> tuple[dict, list]:
    """Cluster and distance of each vector, and the centroids."""
    start = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centres = [vectors[i] for i in start]
    best = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        members = [[] for _ in centres]
        for v in vectors.values():
            members[best(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return {i: best(v) for i, v in vectors.items()}, centres


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_clusters_of_whole_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    vectors = {}
    for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        v = row.embedding
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v):
            vectors[row.vec_id] = [math.floor(1024 * x) for x in v]
    found, centres = grouped(vectors, 8, 10)
    rows = queries.vector_clusters(spark, folder).collect()
    assert len(rows) == len(vectors)
    total = sum(d for d, _ in found.values())
    for r in rows:
        assert (r.distance, r.cluster) == found[r.vec_id]
        assert r.inertia == total
        assert r.cluster_inertia == sum(d for d, c in found.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [-1.5, 2.0]), (4, [-1.5, 2.1]), (5, None), (6, [1.0]), (7, [1.0, None]),
            (8, [nan, 1.0]), (9, [1.0, -inf]), (10, [1e30, 0.0]), (None, [0.0, 0.0]), (11, []), (12, [-0.25, 7.0])]
    table = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "vec_id long, embedding array<double>, cluster int, distance double")
    vectors = {i: [math.floor(10 * x) for x in v] for i, v in rows if i in (1, 2, 3, 4, 12)}
    for k in (1, 3, 9):
        expected, centres = grouped(vectors, k, 4)
        found = clusters(whole_vectors(table, scale=10, dims=2), k=k, rounds=4).collect()
        assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
        assert all(r.centroid == centres[r.cluster] for r in found)
    twice = clusters(whole_vectors(table.union(table), scale=10, dims=2), k=2, rounds=2)
    assert twice.count() == 2 * len(vectors)
    assert clusters(whole_vectors(table.where("false"))).collect() == []
