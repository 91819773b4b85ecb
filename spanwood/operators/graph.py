"""Single steps of a forest round, usable on their own with any labelling.

"Lightest" always means first by (weight, src, dst) with src < dst. The
arg-min is a ``min(struct)`` aggregate, which Spark combines map-side before
the shuffle, so a hub vertex or a giant block costs one partial row per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spanwood.operators.contraction import first_per_vertex
from spanwood.operators.edges import block_of

CHUNK_EDGES = 1 << 19  # edges of which a task keeps the lightest per vertex at a time


def lightest_edge_per_vertex(edges: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Each vertex's least incident edge; ``edges`` has src < dst, and of several rows for a pair the lightest counts.

    Tasks first keep one edge per vertex of each chunk that they read, so
    neither the sort nor the shuffle of the aggregate sees all edges twice.
    """
    keys = list(keys)
    edges = edges.select(*keys, "src", "dst", "weight")
    schema = StructType([*edges.schema, StructField("vertex", LongType())])
    return (edges.mapInArrow(first_per_vertex(CHUNK_EDGES), schema)
            .groupBy(*keys, "vertex")
            .agg(F.min(F.struct("weight", "src", "dst")).alias("m"))
            .select(*keys, "vertex", "m.src", "m.dst", "m.weight"))


def crossing_edges(edges: DataFrame, labels_src, labels_dst) -> DataFrame:
    """Rows whose endpoints carry different labels (two columns or expressions)."""
    return edges.withColumns({"src_label": labels_src, "dst_label": labels_dst}) \
        .where(F.col("src_label") != F.col("dst_label"))


def lightest_edge_per_component(edges: DataFrame, comp_src, comp_dst,
                                keys: Sequence[str] = ("graph",),
                                name: str = "component", other: str = "other") -> DataFrame:
    """The least edge leaving each component, and the component it reaches.

    ``comp_src`` / ``comp_dst`` label the endpoints (columns or expressions).
    """
    keys = list(keys)
    labelled = crossing_edges(edges, comp_src, comp_dst)
    sides = F.array(
        F.struct(F.col("src_label").alias(name), F.col("dst_label").alias(other)),
        F.struct(F.col("dst_label").alias(name), F.col("src_label").alias(other)))
    return (labelled.select(*keys, F.inline(sides), "src", "dst", "weight")
            .groupBy(*keys, name)
            .agg(F.min(F.struct("weight", "src", "dst", other)).alias("m"))
            .select(*keys, name, "m.src", "m.dst", "m.weight", F.col(f"m.{other}").alias(other)))


def select_merge_edges(candidates: DataFrame, keys: Sequence[str] = ("graph",),
                       name: str = "component", other: str = "other",
                       low: str = "low", high: str = "high") -> DataFrame:
    """One chosen edge per unordered pair of components."""
    keys = list(keys)
    return (candidates
            .withColumns({low: F.least(name, other), high: F.greatest(name, other)})
            .groupBy(*keys, low, high)
            .agg(F.min(F.struct("weight", "src", "dst")).alias("m"))
            .select(*keys, low, high, "m.src", "m.dst", "m.weight"))


def block_edges(edges: DataFrame) -> DataFrame:
    """Adds the id blocks floor(id / 1024) of both endpoints."""
    return edges.withColumns({"src_block": block_of("src"), "dst_block": block_of("dst")})


def forest_rounds(forest: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Edges added per round and the running total.

    The window runs over the per-round counts (a handful of rows per
    graph), never over forest edges.
    """
    keys = list(keys)
    per_round = forest.groupBy(*keys, "round").agg(F.count(F.lit(1)).alias("edges_added"))
    w = Window.partitionBy(*keys).orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return per_round.withColumn("edges_total", F.sum("edges_added").over(w))


def size_bucket(size: str = "size"):
    """Power-of-two bucket k of a positive count: 2^k <= size < 2^(k+1).

    ``log2`` is a float, so the exponent is corrected by one step where
    rounding lands it next to an exact power of two.
    """
    k0 = F.floor(F.log2(F.col(size))).cast("int")
    return (F.when(power_of_two(k0 + 1) <= F.col(size), k0 + 1)
            .when(power_of_two(k0) > F.col(size), k0 - 1)
            .otherwise(k0))


def power_of_two(k):
    """2^k as a long (exact: a double holds every power of two)."""
    return F.pow(F.lit(2.0), k).cast("long")


def component_size_histogram(labels: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Components per power-of-two size bucket, per graph.

    ``labels`` is one row per (vertex, component). Sizes are a grouped
    count (map-side combined, so a giant component is one partial row per
    task) and buckets a second small aggregate over the sizes.
    """
    keys = list(keys)
    sizes = labels.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("size"))
    bucketed = sizes.withColumn("bucket", size_bucket("size"))
    return (bucketed.groupBy(*keys, "bucket")
            .agg(F.count(F.lit(1)).alias("components"), F.sum("size").alias("vertices"),
                 F.max("size").alias("largest"))
            .select(*keys, power_of_two(F.col("bucket")).alias("size_from"),
                    (power_of_two(F.col("bucket") + 1) - 1).alias("size_to"),
                    F.col("components").cast("bigint"), F.col("vertices").cast("bigint"),
                    F.col("largest").cast("bigint")))


def round_shrink_profile(forest: DataFrame, vertices: DataFrame,
                         keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Components before and after each forest round, per graph.

    Every forest edge joins two components, so after a round the graph has
    ``vertices - edges so far`` components. ``vertices`` holds one row per
    graph with its vertex count (the endpoints the forest ran on).
    """
    keys = list(keys)
    rounds = forest_rounds(forest, keys)
    out = rounds.join(vertices, keys, "inner")
    before = F.col("vertices") - F.col("edges_total") + F.col("edges_added")
    after = F.col("vertices") - F.col("edges_total")
    return out.select(*keys, F.col("round").cast("int"), before.cast("bigint").alias("components_before"),
                      F.col("edges_added").cast("bigint").alias("merges"),
                      after.cast("bigint").alias("components_after"),
                      (after / before).alias("shrink"))
