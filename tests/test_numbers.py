"""Weights keep all their digits on the way into text and through sums."""

from spanwood.functions.numbers import shortest_decimal
from spanwood.operators.checks import forest_summary


def test_large_integral_weights_are_written_as_integers(spark):
    values = [1e40, 9.5e18, -3.0, 2.5, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").orderBy("i")
    written = [row["t"] for row in rows.select(shortest_decimal("v").alias("t")).collect()]
    assert written == [str(int(1e40)), "9500000000000000000", "-3", "2.5", None]


def test_whole_number_sums_are_not_narrowed(spark):
    forest = spark.createDataFrame([("g", 1, 2, 2**60, 1), ("g", 2, 3, 1, 1)], "graph string, src long, dst long, weight long, round int")
    assert forest_summary(forest, forest.select("graph").distinct()).first()["mst_weight"] == 2**60 + 1
