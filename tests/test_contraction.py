"""Tasks reduce the edges that they read before any of them is shuffled."""

import pyarrow as pa

from spanwood.operators.contraction import chunk_roots, drop_cycles, first_per_vertex


def test_edges_that_close_a_cycle_stay_behind():
    rows = [(0, 1, 2, 1.0), (0, 2, 3, 2.0), (0, 1, 3, 3.0), (0, 1, 2, 5.0), (7, 1, 3, 9.0), (0, 3, 4, 9.0)]
    edges = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["_gid", "src", "dst", "weight"])

    def kept(rows):
        return sorted(tuple(row.values()) for batch in drop_cycles(rows)(iter([edges.slice(0, 3), edges.slice(3)])) for row in batch.to_pylist())

    assert kept(100) == [(0, 1, 2, 1.0), (0, 2, 3, 2.0), (0, 3, 4, 9.0), (7, 1, 3, 9.0)]
    assert kept(3) == [(0, 1, 2, 1.0), (0, 1, 2, 5.0), (0, 2, 3, 2.0), (0, 3, 4, 9.0), (7, 1, 3, 9.0)]


def test_vertices_of_a_chunk_know_their_least_neighbour():
    edges = pa.RecordBatch.from_arrays([pa.array([0, 0, 0, 1]), pa.array([5, 4, 8, 5]), pa.array([4, 3, 8, 6])], names=["_gid", "src", "dst"])
    found = {tuple(row.values()) for batch in chunk_roots(10)(iter([edges])) for row in batch.to_pylist()}
    assert found == {(0, 3, 3), (0, 4, 3), (0, 5, 3), (0, 8, 8), (1, 5, 5), (1, 6, 5)}


def test_each_vertex_keeps_its_first_edge_of_a_chunk():
    rows = [("g", 1, 2, 3.0), ("g", 1, 2, 1.0), ("g", 2, 3, 1.0), (None, 2, 3, 9.0), ("g", 1, 3, 7.0)]
    edges = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["graph", "src", "dst", "weight"])
    found = {tuple(row.values()) for batch in first_per_vertex(10)(iter([edges])) for row in batch.to_pylist()}
    assert found == {("g", 1, 2, 1.0, 1), ("g", 1, 2, 1.0, 2), ("g", 2, 3, 1.0, 3), (None, 2, 3, 9.0, 2), (None, 2, 3, 9.0, 3)}
