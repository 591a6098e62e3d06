"""Graph algorithms against plain-Python references on small generated graphs."""

from __future__ import annotations

import random

import numpy as np

from contrail.operators.graph import connected_components, pagerank


def _edges(seed, n_nodes=30, n_edges=45):
    rnd = random.Random(seed)
    nodes = [f"N{i:02d}" for i in range(n_nodes)]
    return [(rnd.choice(nodes), rnd.choice(nodes), rnd.randint(1, 5)) for _ in range(n_edges)]


def test_components_match_union_find(spark):
    edges = _edges(3)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in {x for e in edges for x in e[:2]}:
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src string, dst string, weight int")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(df).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    edges = _edges(5) + [("N00", "N00", 2)]
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                contrib += r[u] * w[u] / out[u]
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    df = spark.createDataFrame(edges, "src string, dst string, weight int")
    got = {row["node"]: row["rank_score"] for row in pagerank(df).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in idx.items():
        assert abs(got[node] - r[i]) < 1e-9
