"""Integer k-means against plain Python on vectors that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from keelson.llm.centroids import cluster_vectors

WIDTH = 64
SCHEMA = "vec_id long, embedding array<float>, cluster string, key int"


def plain_clusters(rows, clusters=16, rounds=3):
    """All distances, no bounds."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), centroids


def made_up(seed, n, spread):
    rng = random.Random(seed)
    middles = [[rng.uniform(-1, 1) for _ in range(WIDTH)] for _ in range(5)]
    # Quarters are exact in 32 bits and give many equal distances.
    return [(i, [round(4 * (m + rng.gauss(0, spread))) / 4 for m in rng.choice(middles)]) for i in range(n)]


@pytest.mark.parametrize("seed, n, spread", [(1, 300, 0.3), (2, 200, 0.0), (3, 9, 0.5)])
def test_equals_all_distances(spark, seed, n, spread):
    rows = made_up(seed, n, spread)
    rows += rows[: n // 4]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    found, centroids = cluster_vectors(table)
    expected, plain = plain_clusters(rows)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == plain


def test_unusable_vectors_are_left_out(spark):
    good = made_up(4, 3, 0.1)
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [float("nan")] * WIDTH, [float("-inf")] + [0.0] * 63]
    rows = [*good, *[(100 + i, v) for i, v in enumerate(odd)], (None, [0.25] * WIDTH)]
    found, _ = cluster_vectors(spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA))
    assert sorted((r["vec_id"] for r in found.collect()), key=str) == [0, 1, 2, None]
    none, centroids = cluster_vectors(spark.createDataFrame([(1, None, None, None)], SCHEMA))
    assert none.count() == 0 and len(centroids) == 0
