import datetime as dt
import functools
import math
import random
import statistics

from pyspark.sql import functions as F

from spanwood.functions.stats import t_quantile
from spanwood.operators import graph as G
from spanwood.operators.forest import connected_components, minimum_spanning_forest
from spanwood.operators.runs import regression_alerts
from tests.brute import components


def test_size_bucket_at_powers_of_two(spark):
    sizes = [1, 2, 3, 4, 7, 8, 9, 1023, 1024, 1025, (1 << 29) - 1, 1 << 29, (1 << 40) + 5]
    df = spark.createDataFrame([(s,) for s in sizes], "size bigint")
    got = {r.size: r.b for r in df.select("size", G.size_bucket("size").alias("b")).collect()}
    assert got == {s: s.bit_length() - 1 for s in sizes}


def test_component_size_histogram_matches_union_find(spark):
    rng = random.Random(11)
    rows, vertices = [], {}
    for g in range(4):
        n = rng.randint(1, 60)
        vs = set()
        for _ in range(rng.randint(0, n)):
            s, d = rng.randint(1, n), rng.randint(1, n)
            rows.append((f"g{g}", s, d))
            vs |= {s, d}
        vertices[f"g{g}"] = vs
    # a repeated edge and a loop-only vertex
    rows += [("g0", 500, 501), ("g0", 500, 501), ("g0", 900, 900)]
    vertices["g0"] |= {500, 501, 900}
    df = spark.createDataFrame(rows, "graph string, src bigint, dst bigint")
    got = {(r.graph, r.size_from): (r.size_to, r.components, r.vertices, r.largest)
           for r in G.component_size_histogram(connected_components(df)).collect()}
    want = {}
    for g, vs in vertices.items():
        if not vs:
            continue
        labels = components(vs, [(s, d) for gg, s, d in rows if gg == g])
        sizes = {}
        for c in labels.values():
            sizes[c] = sizes.get(c, 0) + 1
        for size in sizes.values():
            lo = 1 << (size.bit_length() - 1)
            hi, n, v, big = want.get((g, lo), (2 * lo - 1, 0, 0, 0))
            want[(g, lo)] = (hi, n + 1, v + size, max(big, size))
    assert got == want


def test_round_shrink_profile_counts(spark):
    # path 1-2-3-4 plus a separate edge 10-11 and a triangle 20-21-22
    edges = [(1, 2, 1.0), (2, 3, 2.0), (3, 4, 3.0), (10, 11, 5.0),
             (20, 21, 1.0), (21, 22, 1.0), (20, 22, 1.0)]
    df = spark.createDataFrame([("g", s, d, w) for s, d, w in edges],
                               "graph string, src bigint, dst bigint, weight double")
    forest = minimum_spanning_forest(df, ["graph"])
    verts = spark.createDataFrame([("g", 9)], "graph string, vertices long")
    rows = sorted(G.round_shrink_profile(forest, verts).collect(), key=lambda r: r["round"])
    assert rows[0].components_before == 9
    assert rows[-1].components_after == 3
    assert sum(r.merges for r in rows) == 6
    for a, b in zip(rows, rows[1:]):
        assert b.components_before == a.components_after
    for r in rows:
        assert r.components_after == r.components_before - r.merges
        assert r.components_after <= r.components_before / 2 + 3


@functools.lru_cache(maxsize=None)
def _t975(dof):
    return float(t_quantile(0.975, dof))


def _brute_alerts(runs, window, widths):
    groups = {}
    for r in runs:
        groups.setdefault((r[1], r[2], r[3]), []).append(r)
    out = set()
    for rs in groups.values():
        rs.sort(key=lambda r: (r[4], r[0]))
        for i, r in enumerate(rs):
            prev = [p[5] for p in rs[max(0, i - window):i]]
            if len(prev) < 2:
                continue
            mean = statistics.fmean(prev)
            half = _t975(len(prev) - 1) * statistics.stdev(prev) / math.sqrt(len(prev))
            if r[5] > mean + widths * half:
                out.add(r[0])
    return out


def test_regression_alerts_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    runs, rid = [], 0
    # a hot group holding most rows, a null backend group and small groups
    for lib, backend, graph, n in [("spla", "cpu", "hot", 400), ("spark", None, "a", 40),
                                   ("spla", "pocl", "b", 3), ("spla", "intel", "c", 1)]:
        for i in range(n):
            rid += 1
            t = rng.gauss(100, 5)
            if rng.random() < 0.05:
                t *= 10  # a rare slow outlier
            # equal start times in pairs, so run_id breaks ties
            runs.append((rid, lib, backend, graph, base + dt.timedelta(minutes=i // 2), t))
    df = spark.createDataFrame(runs, "run_id long, library string, backend string, graph string, "
                                     "started_at timestamp, time_ms double")
    got = regression_alerts(df, ["library", "backend", "graph"], ["started_at", "run_id"], 15, 3.0)
    ids = {r.run_id for r in got.select("run_id").collect()}
    assert ids == _brute_alerts(runs, 15, 3.0)
    assert ids
    one = got.where(F.col("graph") == "hot").orderBy("run_id").first()
    assert one.prev_runs <= 15 and one.excess_ms > 0
