import random

from mercato.llm.components import connected_components


def brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def test_equals_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1070)]
    edges += [(5, 5), (None, 3), (7, None), edges[0], edges[0][::-1]] + [(2000, i) for i in range(2001, 2200)]
    frame = spark.createDataFrame(edges, "a bigint, b bigint")
    assert {r["node"]: r["component"] for r in connected_components(frame).collect()} == brute_force(edges)
    assert connected_components(frame.limit(0)).collect() == []
