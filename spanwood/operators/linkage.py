"""Single-linkage cluster hierarchies from spanning forests.

Joining the edges of a forest in order of weight gives the whole hierarchy. The
order makes this a chain of dependent steps, so a large forest is halved: the
lighter half is a problem of its own, and what it has joined by its end is one
vertex for the heavier half. Connected components give that state without
taking the steps one by one. Halving goes on until every problem fits into a
task, and all problems are then solved side by side.
"""

from __future__ import annotations

from typing import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.numbering import number_rows
from spanwood.operators.forest import connected_components
from spanwood.session import stage

TASK_EDGES = 1 << 20


def _join_in_order(frame: pd.DataFrame) -> pd.DataFrame:
    """Take the edges one by one and note the two clusters that each of them joins."""
    frame = frame.sort_values("step", ignore_index=True)
    codes, labels = pd.factorize(pd.concat([frame["a"], frame["b"]]))
    sizes = pd.concat([frame["size_a"], frame["size_b"]]).groupby(codes).first().tolist()
    labels, root = labels.tolist(), list(range(len(labels)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    lows, highs, low_sizes, high_sizes = found = [], [], [], []
    for x, y in zip(codes[:len(frame)].tolist(), codes[len(frame):].tolist()):
        x, y = find(x), find(y)
        if labels[x] > labels[y]:
            x, y = y, x
        lows.append(labels[x])
        highs.append(labels[y])
        low_sizes.append(sizes[x])
        high_sizes.append(sizes[y])
        # The larger cluster stays the root, so that chains stay short; the smaller label goes with it.
        low, total = labels[x], sizes[x] + sizes[y]
        if sizes[x] < sizes[y]:
            x, y = y, x
        root[y], labels[x], sizes[x] = x, low, total
    return frame.assign(**dict(zip(("low", "high", "low_size", "high_size"), found)))


def single_linkage(forest: DataFrame, keys: Sequence[str] = ("graph",), task_edges: int = TASK_EDGES) -> DataFrame:
    """One row per forest edge, in the order (weight, src, dst) in which the edges join clusters.

    Returns the keys, step (from 1 in each graph), weight, low and high (the
    smallest vertex ids of the joined clusters), low_size and high_size. The
    joined cluster goes on under low. ``forest`` holds (keys, src, dst,
    weight) without cycles; a graph without edges has no row.
    """
    keys = list(keys)
    group, columns = [*keys, "problem"], [*keys, "problem", "step", "weight", "a", "b", "size_a", "size_b"]
    one = F.lit(1).cast("long")
    rows = number_rows(forest, keys, ["weight", "src", "dst"], "step").withColumns(
        {"problem": F.lit(""), "a": F.col("src"), "b": F.col("dst"), "size_a": one, "size_b": one}).select(columns)
    ready, rows = [], stage(rows, "linkage-edges")
    while True:
        cuts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("step", 0.5).alias("middle"))
        cuts = stage(cuts, "linkage-problems")
        ready.append(rows.join(cuts.where(F.col("n") <= task_edges).select(group), group, "left_semi"))
        if cuts.where(F.col("n") > task_edges).isEmpty():
            break
        halves = stage(rows.join(cuts.where(F.col("n") > task_edges).drop("n"), group), "linkage-halves")
        light, heavy = halves.where("step <= middle"), halves.where("step > middle")
        labels = connected_components(light.select(*group, F.col("a").alias("src"), F.col("b").alias("dst")), keys=group)
        ends = F.array(F.struct(F.col("a").alias("vertex"), F.col("size_a").alias("size")),
                       F.struct(F.col("b").alias("vertex"), F.col("size_b").alias("size")))
        members = light.select(*group, F.inline(ends)).distinct().join(labels, [*group, "vertex"])
        totals = members.groupBy(*group, "component").agg(F.sum("size").alias("total"))
        merged = stage(members.join(totals, [*group, "component"]).select(*group, "vertex", "component", "total"), "linkage-clusters")
        for end in ("a", "b"):
            now = merged.select(*group, F.col("vertex").alias(end), "component", "total")
            heavy = heavy.join(now, [*group, end], "left").withColumns({
                end: F.coalesce("component", end), f"size_{end}": F.coalesce("total", f"size_{end}")}).drop("component", "total")
        rows = stage(light.withColumn("problem", F.concat("problem", F.lit("0"))).select(columns).unionByName(
            heavy.withColumn("problem", F.concat("problem", F.lit("1"))).select(columns)), "linkage-edges")
    problems = ready[0]
    for more in ready[1:]:
        problems = problems.unionByName(more)
    kinds = dict(problems.dtypes)
    schema = ", ".join(f"`{name}` {kinds[name]}" for name in columns)
    solved = problems.groupBy(*group).applyInPandas(
        _join_in_order, f"{schema}, low long, high long, low_size long, high_size long")
    return solved.select(*keys, "step", "weight", "low", "high", "low_size", "high_size")
