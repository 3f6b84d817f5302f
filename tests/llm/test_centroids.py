"""Centroid clustering against a plain version with Python integers. The vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from careflow.llm.centroids import SIZE, Search, cluster_report, transform


def expected(rows, k=40):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]
    center = [v for _, v in start]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v: min((far(v, c), j) for j, c in enumerate(center))
    for _ in range(5):
        own = [near(v)[1] for _, v in kept]
        for j in set(own):
            mine = [v for (_, v), o in zip(kept, own) if o == j]
            center[j] = [sum(x) // len(mine) for x in zip(*mine)]
    last = [(i, *near(v)) for i, v in kept]
    inertia = Counter()
    for _, d, j in last:
        inertia[j] += d
    return Counter((i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, center[j])).encode()).hexdigest()) for i, d, j in last)


def vectors(large):
    rng = random.Random(4)
    rows = [(i, [rng.choice((-1.0, 0.0, 0.25, 0.5)) if i % 3 else rng.gauss(i % 7, 1) for _ in range(64)]) for i in range(300)]
    rows += rows[5:9] + [(7, rows[50][1]), (None, rows[3][1])]
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 65), (904, [1.0] * 63 + [None]),
             (905, [math.nan] + [0.0] * 63), (906, [math.inf] + [0.0] * 63)]
    return rows + ([(950, [2e5] * 64), (951, [-3e5] * 64)] if large else [])


@pytest.mark.parametrize("large", [False, True])
def test_clusters_match_plain_version(spark, large):
    rows = vectors(large)
    df = spark.createDataFrame([(v, i, 1) for i, v in rows], "embedding array<double>, vec_id long, distance int").repartition(3)
    assert Counter(map(tuple, cluster_report(df).collect())) == expected(rows)


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = [(i, [float(i)] * 64) for i in range(3)]
    schema = "vec_id long, embedding array<float>"
    assert Counter(map(tuple, cluster_report(spark.createDataFrame(rows, schema)).collect())) == expected(rows)
    none = cluster_report(spark.createDataFrame([], schema))
    assert none.count() == 0 and len(none.columns) == 6


def test_huge_components_do_not_fail(spark):
    rows = [(i, [10.0 ** (i * 30)] * 64) for i in range(5)]
    assert cluster_report(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 5


def test_transform_keeps_distances_and_search_keeps_ties():
    rng = np.random.default_rng(6)
    a, b = rng.integers(-9, 9, (2, 50, SIZE))
    assert (((transform(a) - transform(b)) ** 2).sum(1) == SIZE * ((a - b) ** 2).sum(1)).all()
    center = np.repeat(rng.integers(-1, 2, (6, SIZE)), 2, axis=0).astype(object)
    best, _ = Search(center).nearest(rng.integers(-1, 2, (500, SIZE)))
    assert set(best % 2) == {0}
