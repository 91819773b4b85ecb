"""Nearest neighbours by inner product over learned partitions.

A bounded sample gives a neighbour graph, which is cut into partitions of
equal size with few cut edges. A small softmax classifier learns which
partitions hold a vector's neighbours. It assigns every vector to one
partition and routes each query to its most probable ones, as many as the
sample shows are needed for ``recall``; all vectors there are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.llm.samples import first_by_hash
from spanwood.session import stage

BLOCK_ROWS, QUERY_ROWS = 4096, 1024
SLACK = 1e-9  # matrix products may differ from the final scores in the last digits


class Router(NamedTuple):
    """Weights (dimensions + 1, partitions) of the classifier, and how many partitions a query visits."""

    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` other rows with the largest inner products, for each row."""
    found = []
    for low in range(0, len(vectors), 128):  # the driver holds few rows of the product at once
        near = vectors[low:low + 128] @ vectors.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())  # a view would hold the whole product
    return np.concatenate(found)


def cut_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Balanced partition of the graph: halves along the widest direction, then moves that cut fewer edges."""
    label = np.zeros(len(vectors), np.int64)
    groups = [(np.arange(len(vectors)), 0, parts)]
    while groups:
        rows, first, many = groups.pop()
        if many == 1:
            label[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        rows, half = rows[np.argsort(centred @ axis, kind="stable")], many // 2
        at = len(rows) * half // many
        groups += [(rows[:at], first, half), (rows[at:], first + half, many - half)]
    most = int(1.05 * len(vectors) / parts) + 1
    rows = np.arange(len(vectors))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(rows, graph.shape[1]), label[graph].ravel()), 1)
        best = votes.argmax(1)
        gain = votes[rows, best] - votes[rows, label]
        room = most - np.bincount(label, minlength=parts)
        movers = np.flatnonzero(gain > 0)
        movers = movers[np.argsort(-gain[movers], kind="stable")][::2]  # half at a time, so neighbours do not swap
        place = pd.Series(best[movers]).groupby(best[movers]).cumcount().to_numpy()
        movers = movers[place < room[best[movers]]]
        if not len(movers):
            break
        label[movers] = best[movers]
    return label


def fit_router(vectors: np.ndarray, parts: int, k: int, recall: float, steps: int = 150) -> Router:
    """Partition a sample and train the classifier on where each row's neighbours are."""
    k = min(k, len(vectors) - 1)
    if parts < 2 or k < 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(vectors, k)
    label = cut_graph(vectors, graph, parts)
    wanted = np.zeros((len(vectors), parts))
    rows = np.arange(len(vectors))
    np.add.at(wanted, (np.repeat(rows, k), label[graph].ravel()), 0.5 / k)
    wanted[rows, label] += 0.5
    inputs = np.column_stack([vectors, np.ones(len(vectors))])
    weights, speed, scale = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):
        guess = np.exp(inputs @ weights - (inputs @ weights).max(1, keepdims=True))
        slope = inputs.T @ (guess / guess.sum(1, keepdims=True) - wanted) / len(vectors)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.3 * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    ranked = Router(weights, 1).ranked(vectors)
    place = np.argsort(ranked, axis=1)  # of each partition, in each row's order of visits
    visit = place[np.repeat(rows, k), ranked[:, 0][graph].ravel()]
    visits = int(np.searchsorted(np.cumsum(np.bincount(visit, minlength=parts)) / len(visit), recall)) + 1
    return Router(weights, min(visits, parts))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One vector for each id, with finite values, not all zero, and of the usual length."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & fine & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (usual["n"] if usual else 0))
    if rows.groupBy("id").count().where("count > 1").isEmpty():
        return rows
    return stage(rows.groupBy("id").agg(F.min("vector").alias("vector")), "distinct-vectors")


def _matrix(items: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and bounds of a list of structs."""
    ids, flat = items.field("id").to_numpy(), items.field("vector").flatten().to_numpy()
    return ids, flat.reshape(len(ids), -1), items.field("bound").to_numpy()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = 0.96, partition_rows: int = 2048, sample_rows: int = 8192) -> DataFrame:
    """Each query's ``k`` nearest vectors found: query_id, rank from 1, vec_id and score.

    ``queries`` has the columns of ``vectors``; a vector with the query's own
    id is no candidate. Scores are inner products in double precision, ties go
    to the smaller id. Null and zero vectors, vectors with null or non-finite
    values or of an unusual length take no part. Rows repeated with one id
    count once, with the least of their vectors. The router is fitted on the ``sample_rows`` vectors with the
    smallest hash of the id; every vector is indexed.
    """
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    count = rows.count()
    sample = first_by_hash(rows, count, sample_rows).toPandas()
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = np.stack(sample["vector"])
    parts = max(1, min(-(-count // partition_rows), len(sample) // 128))
    router, known_ids = fit_router(known, parts, k, recall), sample["id"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((router, known, known_ids, router.ranked(known)[:, 0]))

    def route(visits: int):
        def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            router, known, known_ids, known_part = shared.value
            for frame in frames:
                if len(frame):
                    matrix = np.stack(frame["vector"])
                    bound, parts = np.full(len(frame), -np.inf), router.ranked(matrix)[:, :visits or 1]
                    if visits and len(known) > k:  # k vectors on the way score this much, so nothing below is wanted
                        near = matrix @ known.T
                        passed = np.zeros((len(frame), router.weights.shape[1]), bool)
                        np.put_along_axis(passed, parts, True, 1)
                        near[(frame["id"].to_numpy()[:, None] == known_ids) | ~passed[:, known_part]] = -np.inf
                        bound = np.partition(near, -k, axis=1)[:, -k] - SLACK
                    yield frame.assign(bound=bound, part=list(parts))
        return assign

    kind = "id long, vector array<double>, bound double, part array<long>"
    item = F.struct("id", "vector", "bound")

    def packed(frame: DataFrame, rows_each: int, name: str) -> DataFrame:
        frame = stage(frame.withColumn("part", F.explode("part")), f"routed-{name}")
        sizes = frame.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / rows_each).alias("blocks"))
        frame = frame.join(F.broadcast(sizes), "part")  # one row per partition
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
        return frame.groupBy("part", block).agg(F.collect_list(item).alias(name)).drop("block")

    blocks = packed(rows.mapInPandas(route(0), kind), BLOCK_ROWS, "items")
    asks = packed(asked.mapInPandas(route(router.visits), kind), QUERY_ROWS, "asks")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, asks in zip(batch["items"], batch["asks"]):
                ids, matrix, _ = _matrix(items.values)
                asked_ids, wanted, bounds = _matrix(asks.values)
                near = wanted @ matrix.T
                near[asked_ids[:, None] == ids] = -np.inf
                if len(ids) > k:
                    bounds = np.maximum(bounds, np.partition(near, -k, axis=1)[:, -k] - SLACK)
                q, i = np.nonzero((near >= bounds[:, None]) & (near > -np.inf))
                exact = (wanted[q] * matrix[i]).sum(1)
                order = np.lexsort((ids[i], -exact, q))
                q, i, exact = q[order], i[order], exact[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                yield pa.RecordBatch.from_arrays([pa.array(asked_ids[q[best]]), pa.array(ids[i[best]]), pa.array(exact[best])],
                                                 names=["query_id", "vec_id", "score"])

    found = asks.join(blocks, "part").select("items", "asks").mapInArrow(score, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
