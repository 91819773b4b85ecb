"""Expected rows written by hand for file conversions, edge packing and speedup reports."""

import pytest

from spanwood.operators.runs import correlations, speedup_ranges
from spanwood.plans.file_jobs import dimacs_patterns, packed_fit, prepared_lines


def lines(spark, files):
    rows = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, text string")


def test_dimacs_patterns_keep_loops_and_arc_order(spark):
    got = dimacs_patterns(lines(spark, {
        "a.gr": ["c roads", "p sp 5 4", "a 3 1 7", "a 1 3 2", "a 2 2 1", "a 3 1 7"],
        "empty.gr": ["c nothing here"],
        "bad.gr": ["p sp 2 1", "a 1 x 3"],
    }))
    texts = {}
    for row in got.orderBy("file_name", "line_no").collect():
        texts.setdefault(row.file_name, []).append(row.text)
    banner = "%%MatrixMarket matrix coordinate pattern "
    assert texts == {
        "a.mtx": [banner + "symmetric", "5 5 2", "3 1", "2 2"],
        "a.directed.mtx": [banner + "general", "5 5 4", "3 1", "1 3", "2 2", "3 1"],
        "empty.mtx": [banner + "symmetric", "0 0 0"],
        "empty.directed.mtx": [banner + "general", "0 0 0"],
    }


def test_packed_fit_counts_heavy_and_reserved_edges(spark):
    top = (2**32 - 1) >> 2
    banner = "%%MatrixMarket matrix coordinate integer symmetric"
    got = packed_fit(lines(spark, {
        "fits.mtx": [banner, "4 4 3", f"2 1 {top}", "4 1 5", "3 3 99999999999999999999"],
        "heavy.mtx": [banner, "4 4 4", f"2 1 {top + 1}", "3 1 99999999999999999999", f"4 1 {top}", "2 1 x",
                      "3 1 99999999999"],
        "one.mtx": [banner, "1 1 0"],
        "wide.mtx": [banner, f"{2**31 + 1} 5 1", "2 1 3"],
        "none.mtx": [banner, "0 0 0"],
        "text.mtx": [banner],
    }))
    assert {row[0]: tuple(row)[1:] for row in got.collect()} == {
        "fits.mtx": (2, top, 0, 0, True),
        "heavy.mtx": (2, top, 2, 1, False),
        "one.mtx": (0, 2**32 - 1, 0, 0, True),
        "wide.mtx": (32, None, None, None, False),
    }


def test_speedup_ranges_name_the_first_graph_of_equal_ends(spark):
    times = spark.createDataFrame(
        [("g1", "a", 10.0), ("g1", "b", 5.0), ("g2", "a", 4.0), ("g2", "b", 8.0), ("g0", "a", 2.0), ("g0", "b", 1.0),
         ("g3", "a", 0.0), ("g3", "b", 1.0), ("g4", "a", None), ("g5", "c", 3.0)],
        "graph string, library string, time_mean_ms double")
    assert {tuple(row) for row in speedup_ranges(times).collect()} == {
        ("a", "b", 3, 0.5, "g2", 2.0, "g0"), ("b", "a", 3, 0.5, "g0", 2.0, "g2")}


def test_correlations_are_null_where_nothing_varies(spark):
    schema = "speedup double, size bigint, rounds int"
    rows = spark.createDataFrame([(1.0, 10, 3), (2.0, 20, 3), (4.0, 40, 3)], schema)
    got = {row.measure: (row.graphs, row.correlation) for row in correlations(rows, "speedup", ["size", "rounds"]).collect()}
    assert got == {"size": (3, pytest.approx(1.0)), "rounds": (3, None)}
    for few in (rows.limit(1), rows.limit(0)):
        assert [row.correlation for row in correlations(few, "speedup", ["size", "rounds"]).collect()] == [None, None]


def test_prepared_files_shift_ids_and_keep_weights(spark):
    meta = spark.createDataFrame(
        [("zero", "real", "symmetric", 2, 2), ("bare", "real", "general", 4, 3), ("minus", "real", "general", 2, 2)],
        "graph string, field string, symmetry string, n_rows bigint, n_cols bigint")
    entries = spark.createDataFrame(
        [("zero", 0, 2, 1e40), ("zero", 1, 0, 1e-7), ("bare", 1, 1, 5.0), ("minus", 1, 2, -1.0)],
        "graph string, src bigint, dst bigint, weight double")
    banner = "%%MatrixMarket matrix coordinate real symmetric"
    assert {tuple(row) for row in prepared_lines(entries, meta).collect()} == {
        ("zero.mtx", 1, banner), ("zero.mtx", 2, "3 3 2"), ("zero.mtx", 3, "2 1 1e-07"),
        ("zero.mtx", 4, f"3 1 {int(1e40)}"), ("bare.mtx", 1, banner), ("bare.mtx", 2, "4 4 0")}
