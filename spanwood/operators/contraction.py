"""Contraction of a bounded number of edges inside tasks.

Before the first round each task reduces the edges that it reads, a chunk at a
time, as a combiner does before a shuffle. An edge that comes last on a cycle
within a chunk comes last on a cycle of the whole graph and is in no forest.

The last rounds of a contraction have few edges left but would each cost
several jobs. They are finished in one job, whose tasks hold whole graphs; the
caller checks how many edges are left first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def contract(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Round in which each edge is picked (0: never), and the least vertex connected with each vertex.

    Edges join vertices 0 to n - 1 and come in the order of preference. In
    every round each component picks its first edge to another component.
    """
    rounds, root, r = np.zeros(len(a), np.int32), np.arange(n), 0
    alive = np.flatnonzero(a != b)
    while len(alive):
        r += 1
        first = np.full(n, len(a))
        for side in (a, b):
            np.minimum.at(first, root[side[alive]], alive)
        own = np.flatnonzero(first < len(a))
        pick = first[own]
        rounds[pick] = r
        up = np.arange(n)
        up[own] = root[a[pick]] + root[b[pick]] - own
        top = own[(up[up[own]] == own) & (own < up[own])]  # of two that picked each other
        up[top] = top
        while (up[up] != up).any():
            up = up[up]
        root = up[root]
        alive = alive[root[a[alive]] != root[b[alive]]]
    least = np.full(n, n)
    np.minimum.at(least, root, np.arange(n))
    return rounds, least[root]


def _vertices(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Graph and id of each vertex in order, and the edges' ends as places in that list."""
    graph, a, b = (edges[name].to_numpy() for name in edges.column_names[:3])
    known = np.unique(graph[np.r_[True, graph[1:] != graph[:-1]]])
    ids = np.r_[a, b]
    low = int(ids.min())
    span = int(ids.max()) - low + 1
    if len(known) * span < 1 << 63:  # graph and id as one number, which sorts faster
        number = ids - low
        if len(known) > 1:
            number += np.tile(np.searchsorted(known, graph) * span, 2)
        order = np.argsort(number)
        number = number[order]
        new = np.r_[True, number[1:] != number[:-1]]
    else:
        graphs = np.r_[graph, graph]
        order = np.lexsort((ids, graphs))
        new = np.r_[True, (np.diff(graphs[order]) != 0) | (ids[order[1:]] != ids[order[:-1]])]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    first = order[new]
    return graph[first % len(graph)], ids[first], place[:len(a)], place[len(a):]


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined to tables of about ``rows`` rows."""
    held, n = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            n += len(batch)
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def whole_forest(edges: pa.Table) -> pa.Table:
    """The minimum spanning forest of edges (graph, src, dst, weight), with the round of each edge."""
    edges = edges.sort_by([(name, "ascending") for name in ("weight", "src", "dst")])
    graphs, _, a, b = _vertices(edges)
    rounds, _ = contract(a, b, len(graphs))
    picked = np.flatnonzero(rounds)
    return edges.take(picked).append_column("round", pa.array(rounds[picked]))


def drop_cycles(rows: int):
    """Of the edges (graph, src, dst, weight) of each chunk, those in the chunk's own minimum spanning forest."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _chunks(batches, rows):
            yield from whole_forest(edges).drop_columns("round").to_batches()
    return reduce


def chunk_roots(rows: int):
    """Every vertex of a chunk of edges (graph, a, b) with the least vertex connected with it in the chunk."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _chunks(batches, rows):
            yield from last_roots(iter(edges.to_batches()))
    return reduce


def first_per_vertex(rows: int):
    """For each vertex of a chunk of edges (keys, src, dst, weight), its first edge in the chunk by (weight, src, dst)."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _chunks(batches, rows):
            edges = edges.sort_by([(name, "ascending") for name in ("weight", "src", "dst")])
            graph = np.zeros(len(edges), np.int64)
            for key in edges.column_names[:-3]:
                coded = edges[key].combine_chunks().dictionary_encode(null_encoding="encode")
                graph = graph * len(coded.dictionary) + coded.indices.to_numpy()
            _, ids, a, b = _vertices(pa.table({"graph": graph, "src": edges["src"], "dst": edges["dst"]}))
            first = np.full(len(ids), len(edges))
            for side in (a, b):
                np.minimum.at(first, side, np.arange(len(edges)))
            yield from edges.take(first).append_column("vertex", pa.array(ids)).to_batches()
    return reduce


def last_picks(after_round: int):
    """Picked edges (graph, k, round) of all edges (graph, a, b, k) of a task; ``k`` is their order."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if len(batch)]
        if found:
            edges = pa.Table.from_batches(found).sort_by("k")
            graphs, _, a, b = _vertices(edges)
            rounds, _ = contract(a, b, len(graphs))
            picked = np.flatnonzero(rounds)
            yield pa.RecordBatch.from_arrays(
                [edges[name].to_numpy()[picked] for name in (edges.column_names[0], "k")]
                + [rounds[picked] + np.int32(after_round)], names=[edges.column_names[0], "k", "round"])
    return pick


def last_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least connected vertex (graph, c, p) of every vertex on the edges (graph, a, b) of a task."""
    found = [batch for batch in batches if len(batch)]
    if found:
        edges = pa.Table.from_batches(found)
        graphs, ids, a, b = _vertices(edges)
        _, root = contract(a, b, len(ids))
        yield pa.RecordBatch.from_arrays([graphs, ids, ids[root]], names=[edges.column_names[0], "c", "p"])


def whole_roots(edges: pa.Table) -> pa.Table:
    """As ``last_roots``, for all edges of a graph."""
    return pa.Table.from_batches(last_roots(iter(edges.to_batches())))
