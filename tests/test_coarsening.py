"""Coarse graphs against a plain contraction of small random graphs with equal weights."""

import random

from spanwood.operators.coarsening import coarsen
from tests.brute import boruvka


def plain_levels(pairs):
    """(level, low, high, links, src, dst, weight) rows and {(level, vertex): next} from the rounds of a plain forest."""
    forest, rows, maps = boruvka(pairs), [], {}
    name = {v: v for pair in pairs for v in pair}
    for level in range(1, max(r for *_, r in forest) + 1):
        before = dict(name)
        for a, b, _, r in forest:
            if r == level:
                low, high = sorted((name[a], name[b]))
                name = {v: low if n == high else n for v, n in name.items()}
        maps |= {(level - 1, before[v]): name[v] for v in name}
        links = {}
        for (a, b), w in pairs.items():
            if name[a] != name[b]:
                links.setdefault(tuple(sorted((name[a], name[b]))), []).append((w, a, b))
        rows += [(level, *pair, len(found), *min(found)[1:], min(found)[0]) for pair, found in links.items()]
    return rows, maps


def test_levels_match_plain_contraction(spark):
    pick, graphs = random.Random(3), {"pair": {(1, 2): 5.0}, "chain": {(i, i + 1): float(i % 3) for i in range(30)}}
    for g in range(6):
        pairs = {tuple(sorted(pick.sample(range(1, 40), 2))): float(pick.randint(0, 5)) for _ in range(pick.randint(5, 60))}
        graphs[f"g{g}"] = pairs
    rows = [(g, a, b, w) for g, pairs in graphs.items() for (a, b), w in pairs.items()]
    links, maps = coarsen(spark.createDataFrame(rows, "graph string, src long, dst long, weight double"))
    want = {g: plain_levels(pairs) for g, pairs in graphs.items()}
    assert sorted(map(tuple, links.collect())) == sorted((g, *row) for g, (found, _) in want.items() for row in found)
    assert {(r.graph, r.level, r.vertex): r.becomes for r in maps.collect()} == {
        (g, *key): after for g, (_, found) in want.items() for key, after in found.items()}


def test_no_edges_give_no_levels(spark):
    links, maps = coarsen(spark.createDataFrame([], "graph string, src long, dst long, weight double"))
    assert links.count() == maps.count() == 0
