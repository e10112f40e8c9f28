"""Connected components against a plain search."""

from __future__ import annotations

import random

from relgraph.operators.components import connected_components


def plain(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


def test_components_equal_a_plain_search(spark):
    random.seed(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000, i) for i in range(5001, 5200)]
    sparse = [(random.randint(0, 400), random.randint(0, 400)) for _ in range(180)]
    edges = chain + star + sparse + [(7, 7), (None, 3), (9, None), chain[0], chain[0][::-1]]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.vertex: r.component for r in found} == plain(edges) and len(found) == len(plain(edges))


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
