"""Clusters of vectors against plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from hangar.llm.clusters import cluster_vectors

VECTORS = "vec_id long, embedding array<float>, cluster string"


def clusters_by_hand(vectors, k, rounds, scale=256):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors]
    first = sorted(whole, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        found = [min((apart(v, c), j) for j, c in enumerate(centroids)) for _, v in whole]
        if turn == rounds:
            break
        for j in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(whole, found, strict=True) if c == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for d, _ in found)
    inertia = [sum(d for d, c in found if c == j) for j in range(len(centroids))]
    return sorted((i, c, d, inertia[c], total, digests[c]) for (i, _), (d, c) in zip(whole, found, strict=True))


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters(spark, clusters):
    pick = random.Random(3)
    # Few distinct values, so that many distances tie; some vectors repeat.
    good = [(k, [pick.choice([-0.5, -0.001, 0.25, 1.5]) for _ in range(4)]) for k in range(300)]
    good += good[:5]
    odd = [(901, None), (902, []), (903, [1.0] * 3), (904, [1.0, None, 1.0, 1.0]), (905, [math.nan] + [0.0] * 3), (906, [math.inf] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in good + odd], VECTORS).repartition(5)
    found = cluster_vectors(table, clusters=clusters, rounds=3, pivots=3, size=4)
    assert sorted(map(tuple, found.collect())) == clusters_by_hand(good, clusters, 3)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_vectors_too_large_for_exact_distances(spark):
    table = spark.createDataFrame([(1, [1e9] * 4, "x")], VECTORS)
    with pytest.raises(Exception, match="component is too large"):
        cluster_vectors(table, size=4).collect()
