"""Positions across sorted partitions equal those of a plain sort."""

from pyspark.sql import functions as F

from spanwood.functions import numbering
from spanwood.functions.numbering import number_rows
from spanwood.session import stage


def test_positions_follow_the_order_within_each_group(spark):
    rows = [("hot" if i % 3 else None, i % 2, (i * 37) % 200) for i in range(200)] + [("alone", 0, 5)]
    df = spark.createDataFrame(rows, "g string, a long, b long").repartition(7)
    found = number_rows(df, ["g"], ["a", F.desc("b")], "n").collect()
    assert len(found) == len(rows)
    for group in ("hot", None, "alone"):
        mine = sorted((r for r in found if r["g"] == group), key=lambda r: (r["a"], -r["b"]))
        assert [r["n"] for r in mine] == list(range(1, len(mine) + 1))


def test_equal_leading_values_spread_over_tasks(spark, monkeypatch):
    written = []
    monkeypatch.setattr(numbering, "stage", lambda df, name: written.append(stage(df, name)) or written[0])
    star = spark.range(20_000, numPartitions=4).select(F.lit("star").alias("g"), F.lit(1).alias("src"), F.col("id").alias("dst"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # rows as few as these would share a task
    try:
        found = number_rows(star, ["g"], ["src", "dst"], "n", start=0)
        assert found.where("n != dst").count() == 0
    finally:
        spark.conf.set(setting, before)
    sizes = [r["count"] for r in written[0].groupBy(F.shiftright("_at", 33)).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 15_000


def test_no_group_and_no_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x long")
    assert sorted((r["x"], r["n"]) for r in number_rows(df, [], ["x"], "n").collect()) == [(1, 1), (2, 2), (3, 3)]
    assert number_rows(df.limit(0), [], ["x"], "n").count() == 0
