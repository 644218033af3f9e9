import random

from placeworks.operators.graph import connected_components


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def _got(spark, edges, schema):
    return {r.node: r.root for r in connected_components(spark.createDataFrame(edges, schema)).collect()}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(3)
    edges = [(f"p{rng.randint(0, 90):03d}", f"p{rng.randint(0, 90):03d}") for _ in range(70)]
    edges += edges[:5] + [("p001", "p001"), (None, "p002"), ("p003", None)]
    assert _got(spark, edges, "a string, b string") == _components(edges)


def test_long_chain_in_random_order_is_one_component(spark):
    ids = list(range(5000))
    random.Random(4).shuffle(ids)
    assert set(_got(spark, list(zip(ids, ids[1:])), "a long, b long").values()) == {0}


def test_no_edges(spark):
    assert _got(spark, [], "a long, b long") == {}
