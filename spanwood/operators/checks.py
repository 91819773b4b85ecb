"""Graph aggregations, forest checks and profiles."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.operators.forest import connected_components
from spanwood.session import stage


def _graphs(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.select(*keys).distinct()


def forest_summary(forest: DataFrame, graphs: DataFrame,
                   keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Total weight in the sum's own type (0 if empty), edge count and rounds (at least 1) per graph."""
    keys = list(keys)
    agg = forest.groupBy(*keys).agg(F.sum("weight").alias("mst_weight"),
                                    F.count(F.lit(1)).alias("mst_edges"),
                                    F.max("round").alias("iterations"))
    return graphs.join(agg, keys, "left").select(
        *keys,
        F.coalesce("mst_weight", F.lit(0)).alias("mst_weight"),
        F.coalesce("mst_edges", F.lit(0)).cast("bigint").alias("mst_edges"),
        F.greatest(F.coalesce("iterations", F.lit(1)), F.lit(1)).cast("int").alias("iterations"))


def covered_vertices(forest: DataFrame, graphs: DataFrame,
                     keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Distinct forest endpoints per graph, 0 when the forest is empty."""
    keys = list(keys)
    ends = forest.select(*keys, F.explode(F.array("src", "dst")).alias("v")).distinct()
    agg = ends.groupBy(*keys).agg(F.count(F.lit(1)).alias("covered"))
    return graphs.join(agg, keys, "left").select(
        *keys, F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"))


def approx_vertices(entries: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Distinct endpoints per graph within about 1%, exact up to 1000.

    The sketch keeps the largest rank seen in each register, so the estimate
    depends on the set of ids only, not on order, repeats or partitioning.
    Graphs whose estimate may stand for 1000 ids or fewer are counted.
    """
    keys = list(keys)
    ids = entries.select(*keys, F.explode(F.array("src", "dst")).alias("v"))
    rough = ids.groupBy(*keys).agg(F.approx_count_distinct("v", 0.01).alias("estimate"))
    small = rough.where(F.col("estimate") <= 1200).select(*keys)
    exact = (ids.join(small, keys, "left_semi").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("exact")))
    return rough.join(exact, keys, "left").select(
        *keys, F.coalesce("exact", "estimate").cast("double").alias("approx_vertices"))


def graph_dimensions(entries: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Smallest and largest id, entries, undirected pairs, loop vertices and
    stored directed entries (both directions, a loop once)."""
    keys = list(keys)
    base = entries.groupBy(*keys).agg(
        F.min(F.least("src", "dst")).alias("min_id"),
        F.max(F.greatest("src", "dst")).alias("max_id"),
        F.count(F.lit(1)).alias("entries"))
    pairs = (entries.where(F.col("src") != F.col("dst"))
             .select(*keys, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("undirected_edges")))
    loops = (entries.where(F.col("src") == F.col("dst")).select(*keys, "src").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("loops")))
    out = base.join(pairs, keys, "left").join(loops, keys, "left")
    u = F.coalesce("undirected_edges", F.lit(0))
    lp = F.coalesce("loops", F.lit(0))
    return out.select(*keys, "min_id", "max_id", "entries",
                      u.cast("bigint").alias("undirected_edges"),
                      lp.cast("bigint").alias("loops"),
                      (2 * u + lp).cast("bigint").alias("directed_entries"))


def verify_forest(entries: DataFrame, forest: DataFrame,
                  keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Spanning checks of a forest against its graph (not minimality).

    Input and forest components are labelled in one contraction run, keyed
    by an extra ``side`` column, over the same vertex set.
    """
    keys = list(keys)
    forest = stage(forest, "checked-forest")
    vertices = stage(entries.select(*keys, F.explode(F.array("src", "dst")).alias("vertex")).distinct(), "vertices")
    sides = (entries.select(*keys, "src", "dst").withColumn("side", F.lit("input"))
             .unionByName(forest.select(*keys, "src", "dst").withColumn("side", F.lit("forest"))))
    both_vertices = vertices.withColumn("side", F.explode(F.array(F.lit("input"), F.lit("forest"))))
    labels = connected_components(sides, both_vertices, keys=[*keys, "side"])
    comps = (labels.groupBy(*keys, "side").agg(F.count_if(F.col("vertex") == F.col("component")).alias("n"))
             .groupBy(*keys).pivot("side", ["input", "forest"]).agg(F.first("n")))
    counts = vertices.groupBy(*keys).agg(F.count(F.lit(1)).alias("input_vertices"))
    linked = (entries.where(F.col("src") != F.col("dst"))
              .select(*keys, F.explode(F.array("src", "dst")).alias("v")).distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("linked_vertices")))
    graphs = _graphs(entries, keys)
    covered = covered_vertices(forest, graphs, keys)
    actual = forest.groupBy(*keys).agg(F.count(F.lit(1)).alias("actual_edges"))
    out = (counts.join(linked, keys, "left").join(covered, keys, "left")
           .join(comps, keys, "left").join(actual, keys, "left"))
    iv = F.col("input_vertices")
    ic = F.col("input").cast("bigint")
    return out.select(
        *keys, iv.alias("input_vertices"),
        F.coalesce("linked_vertices", F.lit(0)).cast("bigint").alias("linked_vertices"),
        F.col("covered").alias("covered_vertices"),
        ic.alias("input_components"),
        F.col("forest").cast("bigint").alias("forest_components"),
        (iv - ic).alias("expected_edges"),
        F.coalesce("actual_edges", F.lit(0)).cast("bigint").alias("actual_edges"),
    ).withColumns({
        "edges_ok": F.col("expected_edges") == F.col("actual_edges"),
        "components_ok": F.col("input_components") == F.col("forest_components"),
        "covers_ok": F.col("covered_vertices") == F.col("linked_vertices"),
    })


DIGEST_BUCKETS = 1 << 14


def compare_edge_sets(left: DataFrame, right: DataFrame, cols: Sequence[str], buckets: int = DIGEST_BUCKETS) -> DataFrame:
    """Multiset difference both ways: (cols, side, copies) for each tuple whose
    multiplicity differs; NULLs compare equal.

    Rows fall into buckets by their hash. Each side's hashes are summed per
    bucket first, so only rows of buckets whose sums differ are shuffled: two
    tables that differ in a few rows exchange little more than those. Both
    inputs are read twice; write them first if they are costly to compute.
    """
    cols = list(cols)
    tagged = (left.select(*cols, F.lit(1).alias("_d"))
              .unionByName(right.select(*cols, F.lit(-1).alias("_d"))))
    # Two hashes of 64 bits, each added up in halves, which cannot overflow.
    digest = {f"_h{i}": F.xxhash64(*extra, *cols) for i, extra in enumerate(([], [F.lit(1)]))}
    tagged = tagged.withColumns(digest).withColumn("_bucket", F.pmod("_h0", F.lit(buckets)))
    halves = [half for h in digest for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = tagged.groupBy("_bucket").agg(F.sum("_d").alias("_n"), *[F.sum(F.col("_d") * half).alias(f"_s{i}") for i, half in enumerate(halves)])
    changed = sums.where(" or ".join(f"{c} != 0" for c in sums.columns[1:])).select("_bucket")
    rows = tagged.join(F.broadcast(changed), "_bucket", "left_semi")  # at most one row per bucket
    diff = rows.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return diff.select(*cols,
                       F.when(F.col("_net") > 0, "left_only").otherwise("right_only").alias("side"),
                       F.abs("_net").cast("bigint").alias("copies"))


UNDIRECTED_SYMMETRIES = ("symmetric", "hermitian")


def profile_rows(rows: DataFrame, meta: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Entries as a sparse matrix loader would see them.

    ``rows`` has (keys, src, dst, weight) and ``meta`` (keys, field,
    symmetry). Pattern entries weigh 1, other entries without a weight are
    ignored, and skew-symmetric files gain each loop-free entry's mirror
    with the negated weight.
    """
    keys = list(keys)
    joined = rows.join(meta.select(*keys, "field", "symmetry"), keys, "inner")
    pattern = F.col("field") == "pattern"
    weighted = (joined.withColumn("weight", F.when(pattern, F.lit(1.0)).otherwise(F.col("weight")))
                .where(F.col("weight").isNotNull()))
    mirrors = (weighted.where((F.col("symmetry") == "skew-symmetric") & (F.col("src") != F.col("dst")))
               .withColumns({"src": F.col("dst"), "dst": F.col("src"), "weight": -F.col("weight")}))
    return weighted.unionByName(mirrors)


def graph_profile(rows: DataFrame, meta: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Kind, vertices, non-zero edges, weak components and weight sign per graph.

    ``rows`` (keys, src, dst, weight) and ``meta`` (keys, field, symmetry,
    n_rows); one output row per row of ``meta``. Repeated coordinates are
    summed and zero sums dropped, as a sparse matrix build does.
    """
    keys = list(keys)
    seen = profile_rows(rows, meta, keys)
    summed = stage(seen.groupBy(*keys, "src", "dst").agg(F.sum("weight").alias("weight"))
                   .where(F.col("weight") != 0), "summed-entries")
    m = meta.select(*keys, "field", "symmetry", "n_rows")
    undirected = F.col("symmetry").isin(*UNDIRECTED_SYMMETRIES)
    ends = seen.select(*keys, F.explode(F.array("src", "dst")).alias("v")).distinct() \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("endpoints"))
    coords = summed.groupBy(*keys).agg(F.count(F.lit(1)).alias("coords"),
                                       F.bool_and(F.col("weight") >= 0).alias("nonneg"))
    pairs = (summed.select(*keys, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("pairs")))
    labels = connected_components(summed.select(*keys, "src", "dst"), keys=keys)
    comps = labels.groupBy(*keys).agg(F.count(F.lit(1)).alias("covered"),
                                      F.count_if(F.col("vertex") == F.col("component")).alias("touched_components"))
    out = (m.join(ends, keys, "left").join(coords, keys, "left")
           .join(pairs, keys, "left").join(comps, keys, "left"))
    vertices = F.coalesce(F.col("n_rows"), F.col("endpoints"), F.lit(0))
    edges = F.when(undirected, F.col("pairs")).otherwise(F.col("coords"))
    untouched = F.greatest(vertices - F.coalesce("covered", F.lit(0)), F.lit(0))
    return out.select(
        *keys,
        F.when(undirected, "undirected").otherwise("directed").alias("kind"),
        vertices.cast("bigint").alias("vertices"),
        F.coalesce(edges, F.lit(0)).cast("bigint").alias("edges"),
        (F.coalesce("touched_components", F.lit(0)) + untouched).cast("bigint").alias("components"),
        F.when(F.col("field") == "pattern", "pattern")
        .when(F.coalesce("nonneg", F.lit(True)), "yes").otherwise("no").alias("nonneg_weights"))


def prepare_graphs(rows: DataFrame, meta: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Benchmark-ready undirected weighted edges of many graphs.

    Graphs with a negative weight (weighted files only) are excluded.
    Weighted symmetric graphs pass through as stored. Others: coordinates
    summed, zero sums dropped; directed graphs then lose loops and keep each
    unordered pair at its least summed weight.
    """
    keys = list(keys)
    seen = profile_rows(rows, meta, keys)
    negative = (seen.where((F.col("field") != "pattern") & (F.col("weight") < 0))
                .select(*keys).distinct())
    kept = seen.join(negative, keys, "left_anti")
    passthrough = (kept.where((F.col("field") != "pattern") & (F.col("symmetry") == "symmetric"))
                   .select(*keys, "src", "dst", "weight"))
    rest = kept.where((F.col("field") == "pattern") | (F.col("symmetry") != "symmetric"))
    summed = (rest.groupBy(*keys, "src", "dst")
              .agg(F.sum("weight").alias("weight"), F.first("symmetry").alias("symmetry"))
              .where(F.col("weight") != 0))
    directed = ~F.col("symmetry").isin(*UNDIRECTED_SYMMETRIES)
    as_directed = (summed.where(directed & (F.col("src") != F.col("dst")))
                   .groupBy(*keys, F.least("src", "dst").alias("src"),
                            F.greatest("src", "dst").alias("dst"))
                   .agg(F.min("weight").alias("weight")))
    as_undirected = summed.where(~directed).select(*keys, "src", "dst", "weight")
    return passthrough.unionByName(as_directed).unionByName(as_undirected)


def excluded_graphs(rows: DataFrame, meta: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Graphs that preparation drops for a negative weight."""
    keys = list(keys)
    seen = profile_rows(rows, meta, keys)
    return (seen.where((F.col("field") != "pattern") & (F.col("weight") < 0))
            .select(*keys).distinct())
