"""Text files that several tasks write together, and table differences by digest."""

import os
from collections import Counter

import pytest

from spanwood.operators.checks import compare_edge_sets
from spanwood.sources.plain_files import read_files, write_plain_files

LINES = "file_name string, line_no long, text string"


def test_each_file_is_one_ordinary_file(spark, scratch):
    rows = [("a/long.txt", i, f"line {i} é" * (i % 4)) for i in range(1, 500)]
    rows += [("b +%20.csv", 1, "one\r"), ("b +%20.csv", 2, "")]
    lines = spark.createDataFrame(rows, LINES).repartition(5)
    for _ in range(2):  # the second time replaces the files
        sizes = {row["file_name"]: row["bytes"] for row in write_plain_files(lines, scratch, chunk_lines=7).collect()}
    for name in ("a/long.txt", "b +%20.csv"):
        want = "".join(text + "\n" for file, _, text in rows if file == name).encode()
        with open(os.path.join(scratch, name), "rb") as file:
            assert file.read() == want
        assert sizes[name] == len(want)
    assert sorted(name for _, _, names in os.walk(scratch) for name in names) == ["b +%20.csv", "long.txt"]
    assert sorted(map(tuple, read_files(spark, scratch).collect())) == sorted(rows)


def test_names_cannot_leave_the_folder(spark, scratch):
    with pytest.raises(Exception, match="lies outside the folder"):
        write_plain_files(spark.createDataFrame([("../up.txt", 1, "x")], LINES), os.path.join(scratch, "inner"))


@pytest.mark.parametrize("buckets", [1, 8, 1 << 14])
def test_differences_by_digest(spark, buckets):
    left = [("g", i, None if i % 7 == 0 else float(i)) for i in range(60)] + [("g", 3, 3.0), (None, 1, 0.0)]
    right = [("g", i, None if i % 7 == 0 else float(i)) for i in range(5, 60)] + [("g", 7, None), (None, 1, 0.0), ("h", 1, 2.0)]
    frames = [spark.createDataFrame(rows, "graph string, src long, weight double") for rows in (left, right)]
    found = {tuple(row[:3]): (row["side"], row["copies"]) for row in compare_edge_sets(*frames, ["graph", "src", "weight"], buckets).collect()}
    a, b = Counter(left), Counter(right)
    assert found == {row: ("left_only", n) for row, n in (a - b).items()} | {row: ("right_only", n) for row, n in (b - a).items()}
