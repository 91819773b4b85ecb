import random
from pathlib import Path

import pytest

from spanwood.operators.forest import RoundLimitExceeded, connected_components
from tests.brute import components


@pytest.mark.parametrize("task_edges", [0, 100, 10_000])
def test_components_match_union_find(spark, task_edges):
    rng = random.Random(3)
    rows, vertices = [], {}
    for g in range(5):
        n = rng.randint(1, 80)
        vs = set()
        for _ in range(rng.randint(0, 2 * n)):
            s, d = rng.randint(1, n), rng.randint(1, n)
            rows.append((f"g{g}", s, d))
            vs |= {s, d}
        vertices[f"g{g}"] = vs
    rows += [("chain", i + 1, i, ) for i in range(500)]
    vertices["chain"] = set(range(501))
    df = spark.createDataFrame(rows, "graph string, src bigint, dst bigint")
    got = {(r.graph, r.vertex): r.component for r in connected_components(df, task_edges=task_edges).collect()}
    want = {}
    for g, vs in vertices.items():
        labels = components(vs, [(s, d) for gg, s, d in rows if gg == g])
        want.update({(g, v): c for v, c in labels.items()})
    assert got == want


def test_isolated_vertices_and_loops(spark):
    edges = spark.createDataFrame([("g", 5, 5), ("g", 2, 3)], "graph string, src bigint, dst bigint")
    verts = spark.createDataFrame([("g", v) for v in range(1, 7)], "graph string, vertex bigint")
    got = {r.vertex: r.component for r in connected_components(edges, verts).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6}


def test_stopped_run_resumes_and_other_edges_start_anew(spark, scratch):
    def labels(pairs, **options):
        edges = spark.createDataFrame([("g", a, b) for a, b in pairs], "graph string, src bigint, dst bigint")
        return {r.vertex: r.component for r in connected_components(edges, state_dir=scratch, **options).collect()}

    # Each of two pairs picks its own edge first; the edge between them needs a second round.
    pairs = [(1, 5), (2, 3), (3, 5), (7, 8)]
    with pytest.raises(RoundLimitExceeded):
        labels(pairs, max_rounds=1, task_edges=0)
    assert labels(pairs, task_edges=0) == {1: 1, 2: 1, 3: 1, 5: 1, 7: 7, 8: 7}
    assert len(list(Path(scratch).glob("*/cc-roots-1-1/*/_SUCCESS"))) == 1
    assert labels([*pairs, (5, 7)]) == dict.fromkeys([1, 2, 3, 5, 7, 8], 1)


def test_graphs_that_fit_into_a_task_need_no_rounds(spark):
    rows = [(f"g{g}", i, i + 1) for g in range(6) for i in range(20)]
    edges = spark.createDataFrame(rows, "graph string, src bigint, dst bigint")
    found = connected_components(edges, max_rounds=0, task_edges=10).collect()
    assert sorted(map(tuple, found)) == [(f"g{g}", v, 0) for g in range(6) for v in range(21)]


def test_missing_end_is_a_vertex_of_its_own(spark):
    edges = spark.createDataFrame([("g", 4, None), ("g", 2, 3), ("g", None, 3)], "graph string, src bigint, dst bigint")
    found = {(r.vertex, r.component) for r in connected_components(edges).collect()}
    assert found == {(None, None), (2, 2), (3, 2), (4, 4)}
