"""Plain-Python reference implementations used only by the tests."""

from collections import defaultdict


def forest_input(rows):
    """rows: (graph, src, dst, weight or None) -> {graph: {(a, b): w}} loop-free, min weight."""
    out = defaultdict(dict)
    for g, s, d, w in rows:
        if s == d:
            continue
        w = 1.0 if w is None else float(w)
        key = (min(s, d), max(s, d))
        out[g][key] = min(w, out[g].get(key, w))
    return out


def boruvka(pairs):
    """{(a, b): w} -> [(a, b, w, round)] picking each component's least edge per round."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = sorted((w, a, b) for (a, b), w in pairs.items())
    result, r = [], 0
    while True:
        best = {}
        for w, a, b in edges:
            ca, cb = find(a), find(b)
            if ca == cb:
                continue
            for c in (ca, cb):
                if c not in best or (w, a, b) < best[c]:
                    best[c] = (w, a, b)
        if not best:
            return result
        r += 1
        for w, a, b in set(best.values()):
            result.append((a, b, w, r))
            parent[find(a)] = find(b)


def kruskal_weight(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    total, count = 0.0, 0
    for w, a, b in sorted((w, a, b) for (a, b), w in pairs.items()):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            total += w
            count += 1
    return total, count


def components(vertices, edges):
    """Smallest-id label of every vertex; loops connect nothing."""
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        if s != d:
            ra, rb = find(s), find(d)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}
