"""Connected components against union-find, on chains, stars, repeated edges and nulls."""

from __future__ import annotations

import random

from careflow.operators.components import connected_components


def expected(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            lo, hi = sorted((find(a), find(b)))
            parent[hi] = lo
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 1100)]  # one chain of a thousand links
    edges += [(2000, 2000 + i) for i in range(1, 300)] + [(5, 5), (None, 7), (2000, 2001)]
    edges += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)]
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == expected(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
