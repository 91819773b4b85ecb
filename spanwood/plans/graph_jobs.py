"""Jobs over the graph entry table: cleaning views, forests, components,
per-round steps, checks and profiles.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the parquet
tables ``graph_entries`` and ``graph_meta``, and returns a DataFrame. Graphs
are processed together, keyed by ``graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.operators import checks, edges as E, graph as G
from spanwood.operators.coarsening import coarsen
from spanwood.operators.cut_points import cut_vertices as find_cut_vertices
from spanwood.operators.runs import tag_family
from spanwood.operators.forest import (
    component_sizes,
    connected_components,
    minimum_spanning_forest,
    msf_of_entries,
)
from spanwood.operators.linkage import single_linkage
from spanwood.operators.rooted import last_on_path, replacements, root_forest
from spanwood.session import stage
from spanwood.sources.tables import graph_entries, graph_families, graph_meta, normalized_runs

K = ["graph"]


# ---------------------------------------------------------------- edge views

def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries without self-loops; repeated and reversed rows stay."""
    return E.drop_self_loops(graph_entries(spark, data_dir)).select(
        "graph", "ord", "src", "dst", "weight")


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry with its smaller endpoint first."""
    return E.canonicalize(graph_entries(spark, data_dir)).select(
        "graph", "ord", "src", "dst", "weight")


def mirrored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directions of every entry, a loop once."""
    return E.mirror(graph_entries(spark, data_dir).select("graph", "ord", "src", "dst", "weight"))


def rebased_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based graphs shifted to one-based ids."""
    return E.rebase_ids(graph_entries(spark, data_dir).select("graph", "ord", "src", "dst"))


def default_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weights filled under the unit and smaller-endpoint policies."""
    return E.default_weights(graph_entries(spark, data_dir)).select(
        "graph", "ord", "weight_unit", "weight_min_endpoint")


def repaired_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights repaired into integers of at most 1023."""
    return E.repair_weights(graph_entries(spark, data_dir), 1023).select("graph", "ord", "weight")


def nonzero_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose weight is not an explicit zero."""
    return E.drop_zero_weights(graph_entries(spark, data_dir)).select(
        "graph", "ord", "src", "dst", "weight")


def distinct_edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical (graph, src, dst, weight) rows removed."""
    return E.distinct_edges(graph_entries(spark, data_dir))


def symmetrized_min_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple undirected graphs: one row per pair at its least weight."""
    return E.symmetrize_min(graph_entries(spark, data_dir)).select("graph", "src", "dst", "weight")


def first_pair_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """First entry of each unordered pair by file position."""
    rows = graph_entries(spark, data_dir).select("graph", "ord", "src", "dst", "weight_raw", "weight")
    return E.dedup_first(rows).select("graph", "src", "dst", "ord", "weight_raw", "weight")


def summed_duplicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of repeated directed coordinates added up."""
    return E.sum_duplicates(graph_entries(spark, data_dir)).select(
        "graph", "src", "dst", "weight", "entries")


def vertex_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared 1..n_rows plus outside endpoints, else the endpoints."""
    return E.vertex_set(graph_entries(spark, data_dir), graph_meta(spark, data_dir)).select(
        "graph", "vertex")


def compact_graph_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry with its graph's vertices renumbered from 1 without gaps."""
    entries = graph_entries(spark, data_dir).select("graph", "ord", "src", "dst", "weight")
    numbers = stage(E.vertex_numbers(entries), "vertex-numbers")
    return E.renumber(entries, numbers).select("graph", "ord", "src", "dst", "weight")


def write_vertex_numbers(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the table that leads from new numbers back to the original ids."""
    E.vertex_numbers(graph_entries(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def edge_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where first-seen weights and lightest weights of a pair disagree."""
    entries = graph_entries(spark, data_dir)
    left = E.dedup_first(entries.select("graph", "ord", "src", "dst", "weight"))
    right = E.symmetrize_min(entries)
    left, right = stage(left, "first-weights"), stage(right, "least-weights")
    diff = checks.compare_edge_sets(left, right, ["graph", "src", "dst", "weight"])
    return diff.select("graph", "side", "src", "dst", "weight", "copies")


def graph_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id range, entries, undirected pairs, loop vertices, directed entries."""
    return checks.graph_dimensions(graph_entries(spark, data_dir))


# ------------------------------------------------------------------- forests

def forest_of(entries: DataFrame, state_dir: str | None = None) -> DataFrame:
    return msf_of_entries(entries, K, state_dir)


def msf_per_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum spanning forest of every graph with the round of each edge."""
    return forest_of(graph_entries(spark, data_dir)).select("graph", "src", "dst", "weight", "round")


def write_forest_table(spark: SparkSession, data_dir: str, out_path: str,
                       state_dir: str | None = None) -> DataFrame:
    """Compute every graph's forest and write it partitioned by graph.

    With ``state_dir`` a stopped run resumes from its last completed round.
    The table is written only after all rounds finished, so a failure never
    leaves a partial forest behind.
    """
    forest = forest_of(graph_entries(spark, data_dir), state_dir)
    forest.write.mode("overwrite").partitionBy("graph").parquet(out_path)
    return spark.read.parquet(out_path)


def forest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest weight, edge count and rounds per graph."""
    entries = graph_entries(spark, data_dir)
    return checks.forest_summary(forest_of(entries), entries.select("graph").distinct())


def forest_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges added per contraction round and the running total."""
    return G.forest_rounds(forest_of(graph_entries(spark, data_dir))).select(
        "graph", "round", "edges_added", "edges_total")


def forest_weight_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest weight, edges and mean rounds summed over each graph family.

    Graphs outside the family catalogue form the ``Unknown`` family; the
    per-graph summary is one row per graph, so the family roll-up is small.
    """
    entries = graph_entries(spark, data_dir)
    summary = checks.forest_summary(forest_of(entries), entries.select("graph").distinct())
    tagged = tag_family(summary, graph_families(spark, data_dir))
    return tagged.groupBy("family").agg(
        F.count(F.lit(1)).alias("graphs"), F.sum("mst_weight").alias("forest_weight"),
        F.sum("mst_edges").cast("bigint").alias("forest_edges"),
        F.avg("iterations").alias("mean_rounds"))


def round_shrink_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph and forest round: components before, merges, components after.

    Vertices are the endpoints of the simple graph the forest runs on, so
    the last round ends at the graph's number of trees.
    """
    forest = stage(forest_of(graph_entries(spark, data_dir)), "forest")
    vertices = E.endpoints(forest).groupBy("graph").agg(F.count(F.lit(1)).alias("vertices"))
    return G.round_shrink_profile(forest, vertices)


def covered_vertex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vertices touched by each graph's forest."""
    entries = graph_entries(spark, data_dir)
    return checks.covered_vertices(forest_of(entries), entries.select("graph").distinct())


def forest_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanning checks of each graph's forest."""
    entries = graph_entries(spark, data_dir)
    return checks.verify_forest(entries, forest_of(entries))


# ------------------------------------------------------- trees and their paths

def _edges_and_forest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    edges = stage(E.forest_edges(graph_entries(spark, data_dir)).select("graph", "src", "dst", "weight"), "simple-edges")
    return edges, stage(minimum_spanning_forest(edges, K), "forest")


def forest_replacement_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every forest edge, the lightest edge that reconnects its tree if it fails; bridges have none."""
    found = replacements(*_edges_and_forest(spark, data_dir))
    return found.select("graph", "src", "dst", "weight", F.col("new").isNull().alias("bridge"), F.col("new.src").alias("new_src"),
                        F.col("new.dst").alias("new_dst"), F.col("new.weight").alias("new_weight"))


def unused_edge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every edge outside the forest, the forest edge that it rivals and how much too heavy it is."""
    edge, rival = F.col("edge"), F.col("rival")
    return last_on_path(*_edges_and_forest(spark, data_dir)).select(
        "graph", edge["src"].alias("src"), edge["dst"].alias("dst"), edge["weight"].alias("weight"), rival["src"].alias("rival_src"),
        rival["dst"].alias("rival_dst"), rival["weight"].alias("rival_weight"), (edge["weight"] - rival["weight"]).alias("gap"))


def single_linkage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster hierarchy of every graph: which two clusters each forest edge joins, lightest edge first."""
    return single_linkage(forest_of(graph_entries(spark, data_dir)))


def rooted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its parent, depth and distance in a tree hung from the smallest id, and what lies behind it."""
    entries = graph_entries(spark, data_dir)
    hung = root_forest(stage(forest_of(entries), "forest"))
    found = E.endpoints(entries).join(hung, ["graph", "vertex"], "left")
    return found.select("graph", "vertex", F.coalesce("root", "vertex").alias("root"), "parent", "weight",
                        F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth"), F.coalesce("distance", F.lit(0.0)).alias("distance"),
                        F.coalesce("behind", F.lit(1)).cast("bigint").alias("behind"))


# ---------------------------------------------------------------- components

def components_per_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label (smallest id) of every vertex of every graph."""
    entries = graph_entries(spark, data_dir).select("graph", "src", "dst")
    return connected_components(entries).select("graph", "vertex", "component")


def write_components_table(spark: SparkSession, data_dir: str, out_path: str,
                           state_dir: str | None = None) -> DataFrame:
    """Write the component labels partitioned by graph."""
    entries = graph_entries(spark, data_dir).select("graph", "src", "dst")
    labels = connected_components(entries, state_dir=state_dir)
    labels.write.mode("overwrite").partitionBy("graph").parquet(out_path)
    return spark.read.parquet(out_path)


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph, components and vertices in each power-of-two size bucket."""
    entries = graph_entries(spark, data_dir).select("graph", "src", "dst")
    return G.component_size_histogram(connected_components(entries))


def component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and weak components per graph, isolated declared ids included.

    Declared ranges are never expanded: vertices = n_rows plus outside
    endpoints, and every vertex without a loop-free edge is one component.
    """
    entries = graph_entries(spark, data_dir)
    meta = graph_meta(spark, data_dir).select("graph", "n_rows")
    linked = E.drop_self_loops(entries).select("graph", "src", "dst")
    labels = connected_components(linked)
    linked_stats = labels.groupBy("graph").agg(
        F.count(F.lit(1)).alias("linked"), F.count_distinct("component").alias("linked_components"))
    ends = E.endpoints(entries).join(meta, "graph", "left")
    outside = F.col("n_rows").isNull() | (F.col("vertex") < 1) | (F.col("vertex") > F.col("n_rows"))
    vcount = ends.groupBy("graph").agg(
        F.sum(outside.cast("long")).alias("outside"), F.first("n_rows").alias("n_rows"))
    vertices = F.coalesce(F.col("n_rows"), F.lit(0)) + F.col("outside")
    out = vcount.join(linked_stats, "graph", "left")
    lk = F.coalesce("linked", F.lit(0))
    return out.select("graph", vertices.cast("bigint").alias("vertices"),
                      (F.coalesce("linked_components", F.lit(0)) + vertices - lk)
                      .cast("bigint").alias("components"))


CUTS = (10, 100, 1000)


def threshold_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-linkage clusters at weight cuts 10, 100 and 1000.

    All cuts run in one contraction, keyed by (graph, cut); each loop-free
    row is replicated to the cuts it passes.
    """
    entries = graph_entries(spark, data_dir)
    w = F.coalesce(F.col("weight"), F.lit(1.0))
    cuts = F.array(*[F.lit(c) for c in CUTS])
    kept = (E.drop_self_loops(entries)
            .select("graph", "src", "dst", F.explode(F.filter(cuts, lambda c: w <= c)).alias("cut")))
    labels = connected_components(kept, keys=["graph", "cut"])
    sizes = component_sizes(labels, ["graph", "cut"])
    nverts = E.endpoints(entries).groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    grid = nverts.withColumn("cut", F.explode(cuts))
    out = grid.join(sizes, ["graph", "cut"], "left")
    alone = F.col("n") - F.coalesce("linked", F.lit(0))
    largest = F.greatest(F.coalesce("largest", F.lit(0)), F.when(alone > 0, 1).otherwise(0))
    return out.select("graph", F.col("cut").cast("int").alias("cut"),
                      (F.coalesce("components", F.lit(0)) + alone).cast("bigint").alias("clusters"),
                      largest.cast("bigint").alias("largest"))


# ------------------------------------------------------- single round steps

def lightest_edge_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's least incident edge."""
    pairs = E.canonicalize(E.drop_self_loops(E.unit_or_weight(graph_entries(spark, data_dir))))
    return G.lightest_edge_per_vertex(pairs).select(
        "graph", "vertex", "src", "dst", "weight")


def cheapest_link_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least edge leaving each id block (floor(id / 1024))."""
    pairs = E.forest_edges(graph_entries(spark, data_dir))
    out = G.lightest_edge_per_component(pairs, E.block_of("src"), E.block_of("dst"),
                                        name="block", other="other_block")
    return out.select("graph", "block", "src", "dst", "weight", "other_block")


def merge_edge_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen edge per pair of linked blocks."""
    cand = cheapest_link_per_block(spark, data_dir)
    return G.select_merge_edges(cand, name="block", other="other_block",
                                low="block_low", high="block_high").select(
        "graph", "block_low", "block_high", "src", "dst", "weight")


def merged_block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks merged transitively over the chosen links, smallest label."""
    entries = graph_entries(spark, data_dir)
    blocks = (entries.select("graph", F.explode(F.array(E.block_of("src"), E.block_of("dst")))
                             .alias("vertex")).distinct())
    links = merge_edge_choices(spark, data_dir).select(
        "graph", F.col("block_low").alias("src"), F.col("block_high").alias("dst"))
    labels = connected_components(links, blocks)
    return labels.select("graph", F.col("vertex").alias("block"), F.col("component").alias("merged"))


def crossing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose endpoints lie in different id blocks."""
    rows = G.block_edges(graph_entries(spark, data_dir))
    return rows.where(F.col("src_block") != F.col("dst_block")).select(
        "graph", "ord", "src", "dst", "weight", "src_block", "dst_block")


def coarse_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of ever coarser versions of every graph, one level per contraction round."""
    return coarsen(E.forest_edges(graph_entries(spark, data_dir)))[0]


def cut_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose loss splits their network, and how much each loss cuts off."""
    return find_cut_vertices(graph_entries(spark, data_dir))


# ------------------------------------------------------- profiles, prepare

def graph_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, vertices, non-zero edges, components and weight sign per graph."""
    rows = graph_entries(spark, data_dir).select("graph", "src", "dst", "weight")
    return checks.graph_profile(rows, graph_meta(spark, data_dir))


def prepare_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graphs turned into undirected weighted edges for benchmarking."""
    rows = graph_entries(spark, data_dir).select("graph", "src", "dst", "weight")
    return checks.prepare_graphs(rows, graph_meta(spark, data_dir)).select(
        "graph", "src", "dst", "weight")


def prepared_forest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest totals of every prepared graph."""
    rows = graph_entries(spark, data_dir).select("graph", "src", "dst", "weight")
    meta = graph_meta(spark, data_dir)
    prepared = checks.prepare_graphs(rows, meta)
    graphs = meta.select("graph").join(checks.excluded_graphs(rows, meta), "graph", "left_anti")
    forest = minimum_spanning_forest(E.symmetrize_min(prepared), K)
    sums = checks.forest_summary(forest, graphs)
    verts = E.endpoints(prepared).groupBy("graph").agg(F.count(F.lit(1)).alias("vertices"))
    return sums.join(verts, "graph", "left").select(
        "graph", F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        "mst_weight", "mst_edges")


def approx_distinct_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vertex count of every graph, exact for small ones."""
    return checks.approx_vertices(graph_entries(spark, data_dir))


# ------------------------------------------------------------------- audits

def run_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported forest totals of benchmark runs against recomputed ones."""
    entries = graph_entries(spark, data_dir)
    graphs = entries.select("graph").distinct()
    computed = checks.forest_summary(forest_of(entries), graphs)
    runs = normalized_runs(spark, data_dir).join(graphs, "graph", "left_semi")
    grouped = runs.groupBy("graph", "library", F.col("mst_weight").alias("reported_mst_weight"),
                           F.col("mst_edges").alias("reported_mst_edges")) \
        .agg(F.count(F.lit(1)).alias("runs"))
    out = grouped.join(computed, "graph", "inner")
    return out.select(
        "graph", "library", "reported_mst_weight", "reported_mst_edges", "runs",
        F.col("mst_weight").alias("computed_mst_weight"),
        F.col("mst_edges").alias("computed_mst_edges"),
        (F.col("reported_mst_edges") == F.col("mst_edges")).alias("edges_match"),
        (F.col("reported_mst_weight") == F.col("mst_weight")).alias("weight_match"),
        (F.col("reported_mst_weight") < 0).alias("negative_report"))


# ------------------------------------------------------------- benchmarks

def forest_timing_benchmark(spark: SparkSession, data_dir: str, warmups: int = 1,
                            repeats: int = 2) -> DataFrame:
    """Timed forest runs with warm-ups, logged like a benchmark result file.

    Every run computes the forests of all graphs in one job; each graph's
    row carries that run's elapsed time, its size and its forest totals.
    Warm-up runs are logged with ``warmup`` true.
    """
    import time

    entries = graph_entries(spark, data_dir)
    graphs = entries.select("graph").distinct()
    timings = []
    summary = None
    for seq in range(1, warmups + repeats + 1):
        started = time.perf_counter()
        current = checks.forest_summary(forest_of(entries), graphs).persist()
        current.count()
        timings.append((seq, (time.perf_counter() - started) * 1000.0))
        if summary is not None:
            summary.unpersist()
        summary = current
    dims = checks.graph_dimensions(entries).select(
        "graph", "undirected_edges",
        F.col("max_id").alias("_max"))
    verts = E.endpoints(entries).groupBy("graph").agg(F.count(F.lit(1)).alias("vertices"))
    runs = F.array(*[F.struct(F.lit(s).alias("seq"), F.lit(t).alias("time_ms")) for s, t in timings])
    out = summary.join(dims, "graph").join(verts, "graph").select(
        F.lit("spanwood").alias("library"), F.lit(None).cast("string").alias("backend"),
        "graph", "vertices", F.col("undirected_edges").alias("edges"),
        F.lit(spark.sparkContext.defaultParallelism).alias("cores"),
        "mst_weight", "mst_edges", F.inline(runs))
    return out.withColumn("warmup", F.col("seq") <= warmups)
