"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.session import stage


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node that are larger (or smaller) than it on its least neighbour."""
    if larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    hung = links.where("b > a") if larger else links
    moved = hung.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved if larger else moved.union(least.select("a", F.col("root").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for each id that has a link.

    ``links`` has the columns ``a`` and ``b``; order, repeats and self-links do
    not matter. Every round pulls each node towards the least id near it; the
    number of rounds grows with the logarithm of the longest chain. A node
    with very many links costs one partial row per task when its least
    neighbour is sought.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stage(links, "links"), None
    while True:
        size, total = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, total) == before or not size:
            roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        before = (size, total)
        pulled = _hang(links, larger=True).where("a > b").distinct()
        links = stage(_hang(pulled, larger=False).where("a > b").distinct(), "links")
