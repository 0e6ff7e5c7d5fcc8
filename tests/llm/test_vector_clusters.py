"""Centroid clustering against plain whole-number loops; all vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from orderlens.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, whole string"


def vectors(size, count):
    draw = random.Random(size)
    near = [[draw.gauss(0, 0.1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + draw.choice([0, 0, 0.02]) for x in draw.choice(near)]) for i in range(count)]
    same = [0.5] * size
    odd = [(900, None), (901, [0.1] * (size - 1)), (902, [None] + [0.1] * (size - 1)), (903, [math.nan] * size), (904, [math.inf] * size), (905, [0.0] * size)]
    return rows + [(906, same), (906, same), (907, same), (None, same), (908, [3e38, *same[1:]])] + odd


def frame(spark, rows):
    """Extra columns have names that the operator uses itself."""
    return spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows], SCHEMA)


def plain_clusters(spark, rows, clusters, rounds, size):
    kept = []
    for i, v, *_ in frame(spark, rows).collect():  # as single-precision numbers
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v):
            kept.append((i, [math.floor(min(x * 64, vector_clusters.LARGEST)) for x in v]))
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in first[:clusters]]

    def assign():
        found = []
        for i, v in kept:
            distances = [sum((x - y) ** 2 for x, y in zip(v, c)) for c in centroids]
            found.append((i, distances.index(min(distances)), min(distances), v))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for _, cluster, _, v in found if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    inertia = [sum(d for _, cluster, d, _ in found if cluster == c) for c in range(len(centroids))]
    return [(i, cluster, d, inertia[cluster], sum(inertia), centroids[cluster]) for i, cluster, d, _ in found]


@pytest.mark.parametrize("size,count,clusters,rounds", [(64, 150, 16, 3), (5, 300, 4, 6), (5, 0, 40, 2)])
def test_clusters_equal_plain_loops(spark, size, count, clusters, rounds):
    rows = vectors(size, count)
    found = vector_clusters.cluster_vectors(frame(spark, rows).repartition(3), clusters, rounds, dimensions=size).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_clusters(spark, rows, clusters, rounds, size)))


def test_no_usable_vectors(spark):
    assert vector_clusters.cluster_vectors(frame(spark, [(1, None)])).collect() == []
