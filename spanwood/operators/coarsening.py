"""Ever coarser versions of graphs, for analysis at several levels of detail.

At each level every vertex joins the neighbour at the end of its lightest edge,
as in a round of a spanning forest. What has joined is one vertex of the next
level, and of all edges between two such vertices the lightest stands for them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.operators.forest import MAX_ROUNDS, connected_components
from spanwood.session import stage


def _all_rows(frames: list[DataFrame]) -> DataFrame:
    found = frames[0]
    for frame in frames[1:]:
        found = found.unionByName(frame)
    return found


def coarsen(edges: DataFrame, keys: Sequence[str] = ("graph",)) -> tuple[DataFrame, DataFrame]:
    """The links of every level from 1 on, and the vertices of every level with what they become in the next.

    ``edges`` holds one row per vertex pair: keys, src < dst and a weight that
    is not null. Links are (keys, level, low, high, links, src, dst, weight):
    low and high are named by the smallest vertex id within them, links counts
    the edges between them, and src, dst and weight are the first of these by
    (weight, src, dst). The second table is (keys, level, vertex, becomes),
    from level 0 on; a vertex without links stays as it is. A graph ends with
    the level that has no links.
    """
    keys = list(keys)
    live = stage(edges.select(*keys, F.col("src").alias("low"), F.col("dst").alias("high"),
                              F.lit(1).cast("long").alias("links"), "src", "dst", "weight"), "coarse-links")
    sides = F.array(F.struct(F.col("low").alias("vertex"), F.col("high").alias("other")),
                    F.struct(F.col("high").alias("vertex"), F.col("low").alias("other")))
    vertices = live.select(*keys, F.inline(sides)).select(*keys, "vertex").distinct()
    levels = [live.withColumn("level", F.lit(0)).where(F.lit(False))]
    maps = [vertices.select(*keys, F.lit(0).alias("level"), "vertex", F.col("vertex").alias("becomes")).where(F.lit(False))]
    for level in range(1, MAX_ROUNDS + 1):
        if live.isEmpty():
            break
        first = (live.select(*keys, F.inline(sides), "weight", "src", "dst").groupBy(*keys, "vertex")
                 .agg(F.min(F.struct("weight", "src", "dst", "other")).alias("edge")))
        joined = connected_components(first.select(*keys, F.col("vertex").alias("src"), F.col("edge.other").alias("dst")), keys=keys)
        joined = vertices.join(live.select(*keys).distinct(), keys, "left_semi").join(joined, [*keys, "vertex"], "left")
        joined = stage(joined.select(*keys, F.lit(level - 1).alias("level"), "vertex",
                                     F.coalesce("component", "vertex").alias("becomes")), "coarse-vertices")
        maps.append(joined)
        for end in ("low", "high"):
            name = joined.select(*keys, F.col("vertex").alias(end), F.col("becomes").alias(f"{end}_now"))
            live = live.join(name, [*keys, end])
        live = (live.where("low_now != high_now")
                .groupBy(*keys, F.least("low_now", "high_now").alias("low"), F.greatest("low_now", "high_now").alias("high"))
                .agg(F.sum("links").alias("links"), F.min(F.struct("weight", "src", "dst")).alias("edge")))
        live = stage(live.select(*keys, "low", "high", "links", "edge.src", "edge.dst", "edge.weight"), "coarse-links")
        levels.append(live.withColumn("level", F.lit(level)))
        vertices = joined.select(*keys, F.col("becomes").alias("vertex")).distinct()
    return _all_rows(levels).select(*keys, "level", "low", "high", "links", "src", "dst", "weight"), _all_rows(maps)
