"""Vector search on random vectors, compared with a full scan."""

import numpy as np

from spanwood.llm.vector_search import nearest


def test_finds_most_of_the_true_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 16)).round(2)
    vectors[100:400] = vectors[100]  # a vector with many copies
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0"), partition_rows=300).toPandas()
    assert set(found["query_id"]) == set(range(0, 3000, 20)) and (found.groupby("query_id").size() == 20).all()
    hits = 0
    for query, group in found.groupby("query_id"):
        score = (vectors * vectors[query]).sum(1)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20]) & set(group["vec_id"]))
        assert np.allclose(score[group["vec_id"]], group["score"]) and list(group["rank"]) == list(range(1, 21))
    assert hits >= 0.9 * len(found)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<double>")
    assert [(r["query_id"], r["vec_id"]) for r in nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1), (0, 2)]
    assert nearest(table.limit(0), table).count() == 0


def test_repeated_rows_take_no_place_of_other_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(100, 8)).round(2)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] * 10, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id = 0")).toPandas().sort_values("rank")
    score = (vectors * vectors[0]).sum(1)
    assert list(found["vec_id"]) == list(np.argsort(-score[1:], kind="stable")[:20] + 1)
