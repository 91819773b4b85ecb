"""Positions of rows in an order, counted across sorted partitions, and quantiles from them.

A window over a group sorts the whole group in one task. Here all rows are
range-partitioned by group and order together, so a group of any size spreads
over as many tasks as its rows need, equal leading values included. Each row
knows its place within its partition; the row counts of a group's earlier
partitions are added from a small table with one row per group and partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanwood.functions.scan import join_on
from spanwood.session import stage


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], out: str = "position",
                start: int = 1) -> DataFrame:
    """Adds ``out``: each row's position within its group by ``order``, from ``start``.

    Rows that are equal in every order column get consecutive positions in
    any order. A null group key is a group of its own. The sorted rows are
    written once, so that positions stay the same however often they are read.
    """
    group = list(group)
    placed = stage(df.orderBy(*group, *order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy(*group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    found = join_on(placed, runs, [*group, "_part"])
    position = F.col("_at") - F.col("_first") + F.col("_before") + start
    return found.withColumn(out, position).drop("_at", "_part", "_first", "_before")


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order
    statistics at position p(n - 1), as NumPy and pandas compute them.

    Returns (group, n, one column per entry of ``probs``). Only the two order
    statistics around each position are selected, by a join on rank.
    """
    group = list(group)
    vals = df.select(*group, F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    ranked = number_rows(vals, group, ["_x"], "_r", start=0)
    counts = vals.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    targets = counts.select(*group, "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), (F.lit(p) * (F.col("n") - 1)).alias("pos"))
        for name, p in probs.items()])).alias("t")).select(*group, "n", "t.q", "t.pos")
    targets = targets.withColumns({"_lo": F.floor("pos").cast("bigint"),
                                   "_hi": F.least(F.ceil("pos"), F.col("n") - 1).cast("bigint")})
    wanted = targets.select(*group, "q", "pos", F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    picked = join_on(ranked, wanted, [*group, "_r"], "inner")
    lohi = picked.groupBy(*group, "q", "pos").agg(
        F.min_by("_x", "_r").alias("lo_v"), F.max_by("_x", "_r").alias("hi_v"),
        F.min("_r").alias("lo_r"))
    value_at = F.col("lo_v") + (F.col("pos") - F.col("lo_r")) * (F.col("hi_v") - F.col("lo_v"))
    wide = lohi.groupBy(*group).pivot("q", list(probs)).agg(F.first(value_at))
    return join_on(counts, wide, group, "left")
