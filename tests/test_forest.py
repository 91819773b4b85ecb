import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spanwood.operators.edges import forest_edges
from spanwood.operators.forest import RoundLimitExceeded, minimum_spanning_forest
from tests.brute import boruvka, forest_input, kruskal_weight

SCHEMA = "graph string, src bigint, dst bigint, weight double"


def forest_rows(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    out = minimum_spanning_forest(forest_edges(df), **kw)
    return sorted((r.graph, r.src, r.dst, r.weight, r.round) for r in out.collect())


def expected(rows):
    out = []
    for g, pairs in forest_input(rows).items():
        out += [(g, a, b, w, r) for a, b, w, r in boruvka(pairs)]
    return sorted(out)


def both_ways(edges):
    return [(s, d, w) for s, d, w in edges] + [(d, s, w) for s, d, w in edges]


# Reference cases: (edges, forest weight, forest edges); each edge is fed in both directions.
CASES = {
    "single": ([(1, 2, 7)], 7, 1),
    "triangle": ([(1, 2, 1), (1, 3, 3), (2, 3, 2)], 3, 2),
    "path": ([(1, 2, 5), (2, 3, 3), (3, 4, 7)], 15, 3),
    "five": ([(1, 2, 1), (1, 3, 3), (2, 3, 2), (3, 4, 5), (3, 5, 6), (4, 5, 4)], 12, 4),
    "k4": ([(1, 2, 1), (1, 3, 3), (1, 4, 5), (2, 3, 2), (2, 4, 4), (3, 4, 6)], 7, 3),
    "v_minus_one": ([(1, 2, 3), (1, 3, 1), (2, 3, 2), (2, 4, 5), (3, 4, 4), (4, 5, 6), (3, 5, 7),
                     (1, 5, 8)], 13, 4),
    "cycle": ([(1, 2, 1), (2, 3, 2), (1, 3, 10)], 3, 2),
    "coverage": ([(10, 20, 1), (20, 30, 2), (30, 40, 3), (10, 40, 4), (10, 30, 5), (20, 40, 6)], 6, 3),
    "equal": ([(1, 2, 1), (2, 3, 1), (3, 4, 1), (1, 3, 1), (2, 4, 1)], 3, 3),
    "tree": ([(1, 2, 5), (2, 3, 10), (3, 4, 15)], 30, 3),
    "sparse_ids": ([(100, 200, 1), (200, 300, 2), (100, 300, 5)], 3, 2),
}


# Rounds over distributed tables only, a few of them, and none.
@pytest.mark.parametrize("task_edges", [0, 15, 1000])
def test_reference_cases_in_one_job(spark, task_edges):
    rows = [(name, s, d, float(w)) for name, (edges, _, _) in CASES.items()
            for s, d, w in both_ways(edges)]
    got = forest_rows(spark, rows, task_edges=task_edges)
    for name, (_, weight, count) in CASES.items():
        mine = [r for r in got if r[0] == name]
        assert len(mine) == count, name
        assert sum(r[3] for r in mine) == weight, name
    assert [(r[1], r[2]) for r in got if r[0] == "equal"] == [(1, 2), (1, 3), (2, 4)]
    assert [(r[1], r[2]) for r in got if r[0] == "cycle"] == [(1, 2), (2, 3)]
    assert {r[1] for r in got if r[0] == "sparse_ids"} | {r[2] for r in got if r[0] == "sparse_ids"} \
        == {100, 200, 300}
    assert got == expected(rows)


def test_repeat_runs_agree(spark):
    rows = [("five", s, d, float(w)) for s, d, w in both_ways(CASES["five"][0])]
    assert forest_rows(spark, rows) == forest_rows(spark, rows)


def random_graphs(seed, graphs=6, max_vertices=60):
    rng = random.Random(seed)
    rows = []
    for g in range(graphs):
        n = rng.randint(1, max_vertices)
        base = rng.choice([0, 1, 2**33])
        for _ in range(rng.randint(0, 3 * n)):
            s, d = base + rng.randint(0, n), base + rng.randint(0, n)
            w = rng.choice([None, float(rng.randint(-3, 6)), rng.random()])
            rows.append((f"g{g}", s, d, w))
    # A long path whose picks form deep chains.
    rows += [("path", i, i + 1, float(1000 - i)) for i in range(300)]
    return rows


@pytest.mark.parametrize("seed, task_edges", [(1, 0), (2, 0), (3, 0), (1, 100), (2, 100), (3, 10_000)])
def test_random_graphs_match_brute_force(spark, seed, task_edges):
    rows = random_graphs(seed)
    got = forest_rows(spark, rows, task_edges=task_edges)
    assert got == expected(rows)
    for g, pairs in forest_input(rows).items():
        total, count = kruskal_weight(pairs)
        mine = [r for r in got if r[0] == g]
        assert len(mine) == count
        assert sum(r[3] for r in mine) == pytest.approx(total)


def test_tiny_broadcast_limit_uses_shuffle_joins(spark):
    rows = random_graphs(7, graphs=3)
    df = spark.createDataFrame(rows, SCHEMA)
    out = minimum_spanning_forest(forest_edges(df), broadcast_rows=0, task_edges=0)
    assert sorted((r.graph, r.src, r.dst, r.weight, r.round) for r in out.collect()) == expected(rows)


def test_empty_and_loop_only_graphs(spark):
    rows = [("loops", 1, 1, 2.0), ("loops", 2, 2, None)]
    assert forest_rows(spark, rows) == []


def copies_written(folder, table):
    """How often runs that share the state folder wrote a table."""
    return len(list(Path(folder).glob(f"*/{table}/*/_SUCCESS")))


def test_stopped_forest_resumes_after_its_last_round(spark, scratch):
    rows = random_graphs(11, graphs=3)
    with pytest.raises(RoundLimitExceeded):
        forest_rows(spark, rows, state_dir=scratch, max_rounds=1, task_edges=0)
    assert copies_written(scratch, "live-1") == 1 and copies_written(scratch, "live-2") == 0
    assert forest_rows(spark, rows[::-1], state_dir=scratch, task_edges=0) == expected(rows)
    assert copies_written(scratch, "live-1") == copies_written(scratch, "roots-1-1") == 1


def test_saved_state_is_not_used_for_other_edges(spark, scratch):
    rows = [("g", 1, 2, 1.0), ("g", 2, 3, 2.0), ("g", 1, 3, 3.0)]
    changed = [*rows[:2], ("g", 1, 3, 0.5)]
    assert forest_rows(spark, rows, state_dir=scratch) == expected(rows)
    assert forest_rows(spark, changed, state_dir=scratch) == expected(changed) != expected(rows)


def test_round_limit_fails_instead_of_partial_forest(spark):
    # Two pairs joined by a heavy edge need a second round.
    rows = [("g", 1, 2, 1.0), ("g", 3, 4, 1.0), ("g", 2, 3, 5.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(RoundLimitExceeded):
        minimum_spanning_forest(forest_edges(df), max_rounds=1, task_edges=0).collect()


def test_plan_has_no_python_evaluation(spark):
    rows = random_graphs(5, graphs=2)
    df = spark.createDataFrame(rows, SCHEMA)
    plan = minimum_spanning_forest(forest_edges(df))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_graph_of_a_million_edges_needs_no_rounds(spark):
    path = spark.range(1_100_000).selectExpr("'g' AS graph", "id AS src", "id + 1 AS dst", "double(id % 7) AS weight")
    assert minimum_spanning_forest(path, max_rounds=0).count() == 1_100_000
