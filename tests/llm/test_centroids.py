"""Exact integer k-means against plain Python. All vectors are made up for the tests."""

from __future__ import annotations

import math
from hashlib import sha256

import pytest

from cohortspark.llm.centroids import cluster_vectors
from cohortspark.llm.queries import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows: list[tuple[int, list[float]]], dims: int, clusters: int = 8, rounds: int = 10):
    whole = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    centroids = [v for _, v in sorted(whole, key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [
            [sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)] if k in groups else c
            for k, c in enumerate(centroids)
        ]
    return {i: nearest(v) for i, v in whole}, centroids


def test_clusters_equal_plain_ones_with_odd_vectors(spark):
    rows = [(i, [((i * 37 + d * 11) % 50 - 25) / 7 for d in range(3)]) for i in range(60)]
    rows += [(100 + i, [0.5, -0.25, 0.125]) for i in range(30)]
    rows += [(200, None), (201, []), (202, [1.0, 2.0]), (203, [1.0, None, 2.0]), (204, [1.0, math.nan, 2.0]), (205, [math.inf, 0.0, 1.0])]
    want, centroids = plain_clusters(rows, 3, clusters=4)
    table = spark.createDataFrame([(*r, "c", 1) for r in rows], SCHEMA)
    got = cluster_vectors(table, clusters=4, dims=3).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want
    assert all(list(r.centroid) == centroids[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(d for d, _ in want.values())}


def test_few_vectors_none_and_one_too_large(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), dims=2).count() == 0
    two = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<float>")
    assert sorted(r.distance for r in cluster_vectors(two, dims=2).collect()) == [0, 0]
    large = spark.createDataFrame([(1, [1e9, 1.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="beyond 131072"):
        cluster_vectors(large, dims=2).collect()


def test_job_covers_the_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, centroids = plain_clusters(rows, 64)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = vector_clusters(spark, sf0001).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want
    assert all(r.centroid_sha256 == digests[r.cluster] for r in got)
