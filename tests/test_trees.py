"""Cluster hierarchies, rooted trees and their paths, compared with plain versions on random graphs."""

import random
from collections import defaultdict

import pytest

from spanwood.operators import linkage
from spanwood.operators.edges import forest_edges
from spanwood.operators.forest import minimum_spanning_forest
from spanwood.operators.linkage import single_linkage
from spanwood.session import stage


def random_graphs():
    """Small graphs with equal weights, loops and repeated edges, a long chain, a star and one without a cycle."""
    pick, rows = random.Random(5), []
    for g in range(12):
        n = pick.randint(2, 14)
        for _ in range(pick.randint(1, 3 * n)):
            rows.append((f"g{g}", pick.randint(1, n) * 7, pick.randint(1, n) * 7, float(pick.randint(-2, 4))))
    rows += [("chain", i, i + 1, float(i % 5)) for i in range(40)] + [("chain", 0, 40, 9.0), ("chain", 10, 20, 2.0)]
    rows += [("star", 1, i, 1.0) for i in range(2, 40)] + [("star", i, i + 1, 1.0) for i in range(5, 12)]
    rows += [("loops", 3, 3, 1.0), ("tree", 1, 2, 1.0), ("tree", 2, 3, 0.0)]
    return rows


def kruskal(pairs, skip=None):
    root, picked = {}, []

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for w, a, b in sorted((w, a, b) for (a, b), w in pairs.items() if (a, b) != skip):
        x, y = find(a), find(b)
        if x != y:
            picked.append((w, a, b))
            root[x] = y
    return picked


@pytest.fixture(scope="module")
def graphs(spark):
    rows = random_graphs()
    edges = stage(forest_edges(spark.createDataFrame(rows, "graph string, src long, dst long, weight double")), "edges")
    forest = stage(minimum_spanning_forest(edges), "forest")
    pairs = defaultdict(dict)
    for row in edges.collect():
        pairs[row["graph"]][row["src"], row["dst"]] = row["weight"]
    return edges, forest, pairs


@pytest.mark.parametrize("task_edges", [1 << 18, 3])
def test_linkage_matches_union_find(graphs, task_edges):
    _, forest, pairs = graphs
    want = []
    for graph, edges in pairs.items():
        cluster = {v: {v} for pair in edges for v in pair}
        for step, (w, a, b) in enumerate(kruskal(edges), 1):
            low, high = sorted((cluster[a], cluster[b]), key=min)
            want.append((graph, step, w, min(low), min(high), len(low), len(high)))
            for v in low | high:
                cluster[v] = low | high
    assert sorted(tuple(row) for row in single_linkage(forest, task_edges=task_edges).collect()) == sorted(want)


def test_hierarchy_of_a_long_path_is_built_in_one_piece(spark, monkeypatch):
    monkeypatch.setattr(linkage, "connected_components", None)
    path = spark.range(300_000).selectExpr("'g' AS graph", "id AS src", "id + 1 AS dst", "1.0D AS weight")
    last = single_linkage(path).where("step = 300000").first()
    assert (last["low"], last["high"], last["low_size"], last["high_size"]) == (0, 300_000, 300_000, 1)
