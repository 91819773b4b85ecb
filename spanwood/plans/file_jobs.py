"""Jobs over raw graph files and result logs held as line tables.

``graph_file_lines`` and ``run_log_lines`` hold one row per text line
(file_name, line_no, text). These jobs read, validate, convert, clean and
write such files, and run forests on them end to end. Each job takes
``(spark, data_dir)``; companion functions with an output path perform the
writes.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.functions.numbers import fixed_decimals, shortest_decimal
from spanwood.functions.text import base_name, to_finite_double, to_int64
from spanwood.operators import checks, edges as E
from spanwood.operators import runs as R
from spanwood.operators.forest import connected_components, minimum_spanning_forest
from spanwood.session import delete_at_exit, scratch_dir, stage
from spanwood.sources.plain_files import read_files, write_files
from spanwood.sources import graph_files as gf
from spanwood.sources import run_logs as rl
from spanwood.sources import writers as W
from spanwood.sources.ledger import BatchLedger
from spanwood.sources.run_store import RunLogStore
from spanwood.sources.tables import graph_entries, graph_families, graph_file_lines, graph_meta, run_log_lines
from spanwood.sources.tables import normalized_runs

FK = ["file_name"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_file_lines(spark, data_dir)


# ------------------------------------------------------------------ readers

def mtx_header_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banner and size line of every Matrix Market file."""
    return gf.mtx_header_meta(_lines(spark, data_dir))


def mtx_header_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix Market files without a size line."""
    return gf.header_errors(gf.mtx_header_meta(_lines(spark, data_dir)))


def mtx_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate entries of every Matrix Market file."""
    return gf.mtx_entries(_lines(spark, data_dir))


def edge_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer pairs of every edge-list file."""
    return gf.edge_list_entries(_lines(spark, data_dir))


def edge_list_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-list files without a valid edge."""
    lines = _lines(spark, data_dir)
    return gf.files_without_entries(lines, gf.edge_list_entries(lines), ".txt")


def dimacs_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs and declared vertex count of every well-formed DIMACS file."""
    return gf.dimacs_entries(_lines(spark, data_dir))


def dimacs_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """DIMACS files with a malformed integer."""
    return gf.dimacs_errors(_lines(spark, data_dir))


def mtx_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each strict-loader rule per Matrix Market file."""
    return gf.mtx_validation(_lines(spark, data_dir)).select("file_name", "rule", "violations")


def mtx_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed or out-of-range Matrix Market data lines with a reason."""
    q = gf.mtx_quarantine(_lines(spark, data_dir))
    return q.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")


def ingest_mtx_files(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Ingest Matrix Market files not ingested before into an entry table and
    a quarantine table under ``root``; a restart skips committed files."""
    ledger = BatchLedger(spark, root)
    lines = ledger.new_files(_lines(spark, data_dir).where(F.col("file_name").endswith(".mtx")))
    q = gf.mtx_quarantine(lines)
    entries = q.where(F.col("reason").isNull()).select(
        "file_name", F.col("line_no").alias("ord"), "src", "dst", "weight_raw")
    quarantine = q.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")
    ledger.commit({"entries": entries, "quarantine": quarantine}, lines.select("file_name").distinct())
    return {"entries": ledger.read("entries"), "quarantine": ledger.read("quarantine")}


def load_entries(lines: DataFrame) -> DataFrame:
    """Entries of graph files in all three formats; the extension decides the format.

    Matrix Market weights are null unless finite, edge lists have none, and
    DIMACS files with a malformed line yield nothing.
    """
    kinds = {
        "mtx": gf.mtx_entries(lines).withColumn("weight", to_finite_double("weight_raw")),
        "edgelist": gf.edge_list_entries(lines).withColumn("weight", F.lit(None)),
        "dimacs": gf.dimacs_entries(lines),
    }
    mtx, edge_list, dimacs = (
        rows.select("file_name", F.lit(kind).alias("source_format"), "ord", "src", "dst",
                    F.col("weight").cast("double").alias("weight")) for kind, rows in kinds.items())
    return mtx.unionByName(edge_list).unionByName(dimacs)


def graph_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every graph file as text and load the stored files into one entry table."""
    return load_entries(W.through_files(_lines(spark, data_dir), "graph-files"))


def load_graph_folder(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the entry table of the files in ``folder``; returns the graph files that yield no entry."""
    lines = stage(read_files(spark, folder), "graph-lines")
    load_entries(lines).write.mode("overwrite").parquet(out_path)
    files = lines.where(F.col("file_name").rlike("\\.(mtx|txt|gr)$")).select("file_name").distinct()
    return files.join(spark.read.parquet(out_path), "file_name", "left_anti")


# ---------------------------------------------------------------- profiles

def _mtx_rows_and_meta(lines: DataFrame):
    meta = gf.mtx_header_meta(lines)
    entries = gf.mtx_entries(lines, meta)
    rows = entries.select(F.col("file_name").alias("graph"), "src", "dst",
                          to_finite_double("weight_raw").alias("weight"))
    return rows, meta.withColumnRenamed("file_name", "graph")


def mtx_file_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph profile of every Matrix Market file read from its raw lines."""
    rows, meta = _mtx_rows_and_meta(_lines(spark, data_dir))
    return checks.graph_profile(stage(rows, "parsed-entries"), meta).withColumnRenamed("graph", "file_name")


# --------------------------------------------------------------- converters

def _mtx_name(col: str, suffix: str, new: str = ".mtx"):
    return F.regexp_replace(F.col(col), f"\\{suffix}$", new)


def edge_list_to_mtx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge lists as pattern symmetric Matrix Market text, rebased to 1."""
    entries = gf.edge_list_entries(_lines(spark, data_dir))
    low = entries.groupBy("file_name").agg(F.min(F.least("src", "dst")).alias("_low"))
    shift = F.when(F.col("_low") == 0, 1).otherwise(0)
    shifted = entries.join(low, "file_name").withColumns(
        {"src": F.col("src") + shift, "dst": F.col("dst") + shift})
    sizes = shifted.groupBy("file_name").agg(F.max(F.greatest("src", "dst")).alias("n"),
                                             F.count(F.lit(1)).alias("m"))
    head = W.header_lines(sizes, [W.mtx_banner("pattern", "symmetric"),
                                  W.size_line(F.col("n"), F.col("m"))])
    body = W.number_lines(shifted, "file_name", ["ord"], F.concat_ws(" ", "src", "dst"), 3)
    out = head.unionByName(body)
    return out.select(_mtx_name("file_name", ".txt").alias("file_name"), "line_no", "text")


def _dimacs_sizes(arcs: DataFrame, files: DataFrame, count_col: DataFrame) -> DataFrame:
    largest = arcs.groupBy("file_name").agg(F.max(F.greatest("src", "dst")).alias("_max"))
    good = files.where(F.col("error").isNull()).select("file_name", "n")
    return (good.join(largest, "file_name", "left").join(count_col, "file_name", "left")
            .select("file_name", F.coalesce("n", "_max", F.lit(0)).alias("n"),
                    F.coalesce("k", F.lit(0)).alias("k")))


def _dimacs_text(arcs: DataFrame, files: DataFrame, rows: DataFrame, field: str, symmetry: str,
                 order: list[str], values: list[str], suffix: str = ".mtx") -> DataFrame:
    """One Matrix Market file per good DIMACS file: banner, size line, then ``rows`` by ``order``."""
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("k"))
    sizes = _dimacs_sizes(arcs, files, counts)
    head = W.header_lines(sizes, [W.mtx_banner(field, symmetry), W.size_line(F.col("n"), F.col("k"))])
    body = W.number_lines(rows, "file_name", order, F.concat_ws(" ", *values), 3)
    return head.unionByName(body).select(_mtx_name("file_name", ".gr", suffix).alias("file_name"),
                                         "line_no", "text")


def _dimacs_pairs(arcs: DataFrame) -> DataFrame:
    """The lightest arc of each unordered pair, a <= b."""
    return (arcs.groupBy("file_name", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .agg(F.min("weight").alias("w")))


def dimacs_directed_to_mtx(spark: SparkSession, data_dir: str) -> DataFrame:
    """DIMACS files as integer general Matrix Market text keeping every arc."""
    arcs, files = gf.dimacs_read(_lines(spark, data_dir))
    return _dimacs_text(arcs, files, arcs, "integer", "general", ["ord"], ["src", "dst", "weight"])


def dimacs_to_mtx(spark: SparkSession, data_dir: str) -> DataFrame:
    """DIMACS files as integer symmetric Matrix Market text, lightest arc per pair."""
    arcs, files = gf.dimacs_read(_lines(spark, data_dir))
    return _dimacs_text(arcs, files, _dimacs_pairs(arcs), "integer", "symmetric", ["a", "b"], ["b", "a", "w"])


def dimacs_patterns(lines: DataFrame) -> DataFrame:
    """DIMACS lines as unweighted Matrix Market text in two files per source:
    distinct pairs in ``.mtx`` and every arc in ``.directed.mtx``. Loops stay."""
    arcs, files = gf.dimacs_read(lines)
    pairs = _dimacs_text(arcs, files, _dimacs_pairs(arcs), "pattern", "symmetric", ["a", "b"], ["b", "a"])
    return pairs.unionByName(
        _dimacs_text(arcs, files, arcs, "pattern", "general", ["ord"], ["src", "dst"], ".directed.mtx"))


def dimacs_pattern_to_mtx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted Matrix Market text of every DIMACS file, undirected and directed.

    ``write_converted`` writes the files; ``dimacs_errors`` names the sources left out.
    """
    return dimacs_patterns(_lines(spark, data_dir))


def write_converted(lines: DataFrame, out_dir: str) -> None:
    """Write converted files, each under its own name."""
    write_files(lines, out_dir)


def write_mtx_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every graph as symmetric Matrix Market text: truthful banner, lower triangle."""
    entries = graph_entries(spark, data_dir)
    graphs = entries.select("graph").distinct()
    pairs = E.symmetrize_min(entries.where(F.col("weight").isNotNull()))
    stats = pairs.groupBy("graph").agg(
        F.max("dst").alias("n"), F.count(F.lit(1)).alias("k"),
        F.bool_and(F.col("weight") == F.rint("weight")).alias("integral"))
    files = graphs.join(stats, "graph", "left").select(
        F.concat("graph", F.lit(".mtx")).alias("file_name"),
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("k", F.lit(0)).alias("k"),
        F.when(F.coalesce("integral", F.lit(True)), "integer").otherwise("real").alias("field"))
    head = W.header_lines(files, [W.mtx_banner(F.col("field"), F.lit("symmetric")),
                                  W.size_line(F.col("n"), F.col("k"))])
    body = W.number_lines(pairs.withColumn("file_name", F.concat("graph", F.lit(".mtx"))),
                          "file_name", ["src", "dst"],
                          F.concat_ws(" ", "dst", "src", shortest_decimal("weight")), 3)
    return head.unionByName(body)


def prepared_lines(entries: DataFrame, meta: DataFrame) -> DataFrame:
    """Every graph prepared for benchmarking as real symmetric Matrix Market text.

    Zero-based ids are shifted to start at 1. Graphs that preparation leaves
    out get no file, and kept ones without edges get the first two lines only.
    """
    rows = entries.select("graph", "src", "dst", "weight")
    kept = meta.join(checks.excluded_graphs(rows, meta), "graph", "left_anti")
    shift = entries.groupBy("graph").agg(
        F.when(F.min(F.least("src", "dst")) == 0, 1).otherwise(0).alias("shift"))
    edges = stage(checks.prepare_graphs(rows, meta).join(shift, "graph").select(
        F.concat("graph", F.lit(".mtx")).alias("file_name"), (F.greatest("src", "dst") + F.col("shift")).alias("high"),
        (F.least("src", "dst") + F.col("shift")).alias("low"), "weight"), "prepared-edges")
    sizes = edges.groupBy("file_name").agg(F.max("high").alias("top"), F.count(F.lit(1)).alias("k"))
    files = kept.select(F.concat("graph", F.lit(".mtx")).alias("file_name"), "n_rows", "n_cols").join(
        sizes, "file_name", "left")
    n = F.coalesce(F.greatest("n_rows", "n_cols", "top"), F.lit(0))
    head = W.header_lines(files, [W.mtx_banner("real", "symmetric"), W.size_line(n, F.coalesce("k", F.lit(0)))])
    text = F.concat_ws(" ", "high", "low", shortest_decimal("weight"))
    return head.unionByName(W.number_lines(edges, "file_name", ["low", "high"], text, 3))


def prepared_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every prepared graph as a Matrix Market file and read the entries back from the files."""
    lines = W.through_files(prepared_lines(graph_entries(spark, data_dir), graph_meta(spark, data_dir)), "prepared-files")
    meta = gf.mtx_header_meta(lines)
    return gf.mtx_entries(lines, meta).join(meta.select("file_name", F.col("n_rows").alias("n"), "nnz"), "file_name").select(
        "file_name", "n", "nnz", "src", "dst", to_finite_double("weight_raw").alias("weight"))


# ----------------------------------------------------------------- cleaning

def cleaned_pairs(lines: DataFrame, max_weight: int = 1023) -> DataFrame:
    """First entry per unordered pair of each .mtx file with a repaired weight."""
    entries = gf.mtx_entries(lines)
    first = E.dedup_first(entries.select("file_name", "ord", "src", "dst", "weight_raw"),
                          keys=FK)
    return first.select("file_name", "src", "dst",
                        E.repaired_weight(to_finite_double("weight_raw"), max_weight=max_weight)
                        .alias("weight"))


def clean_weighted_mtx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty Matrix Market files cleaned into simple graphs with integer
    weights of at most 1023."""
    return cleaned_pairs(_lines(spark, data_dir))


def write_cleaned_mtx(spark: SparkSession, data_dir: str, out_dir: str, backup_dir: str) -> None:
    """Rewrite every cleaned file with a truthful banner and size line, and
    keep the original lines as a backup."""
    lines = _lines(spark, data_dir)
    mtx = lines.where(F.col("file_name").endswith(".mtx"))
    write_files(mtx, backup_dir)
    pairs = cleaned_pairs(lines)
    meta = gf.mtx_header_meta(lines).select("file_name", "n_rows")
    sizes = (pairs.groupBy("file_name").agg(F.max("dst").alias("_max"), F.count(F.lit(1)).alias("k"))
             .join(meta, "file_name", "left")
             .select("file_name", F.greatest(F.coalesce("n_rows", F.lit(0)), "_max").alias("n"), "k"))
    head = W.header_lines(sizes, [W.mtx_banner("integer", "symmetric"),
                                  W.size_line(F.col("n"), F.col("k"))])
    body = W.number_lines(pairs, "file_name", ["src", "dst"], F.concat_ws(" ", "dst", "src", "weight"), 3)
    write_files(head.unionByName(body), out_dir)


def cleaned_mtx_forest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest totals of every cleaned Matrix Market file."""
    pairs = cleaned_pairs(_lines(spark, data_dir))
    forest = minimum_spanning_forest(pairs, FK)
    files = pairs.select("file_name").distinct()
    sums = checks.forest_summary(forest, files, FK)
    labels = connected_components(pairs.select("file_name", "src", "dst"), keys=FK)
    comps = labels.groupBy("file_name").agg(F.count(F.lit(1)).alias("vertices"),
                                            F.count_distinct("component").alias("components"))
    return sums.join(comps, "file_name").select(
        "file_name", "vertices", "components",
        F.col("mst_weight").cast("bigint").alias("mst_weight"), "mst_edges")


# ------------------------------------------------------------ forest runs

def _forest_totals(pairs: DataFrame, vertex_rows: DataFrame, n_rows: DataFrame) -> DataFrame:
    """Forest weight and size, components over 1..n_rows plus other
    endpoints, and the spanning checks, per file."""
    forest = minimum_spanning_forest(pairs, FK)
    files = n_rows.select("file_name")
    sums = checks.forest_summary(forest, files, FK)
    covered = checks.covered_vertices(forest, files, FK)
    linked_rows = vertex_rows.where(F.col("src") != F.col("dst"))
    labels = connected_components(linked_rows.select("file_name", "src", "dst"), keys=FK)
    linked = labels.groupBy("file_name").agg(F.count(F.lit(1)).alias("linked"),
                                             F.count_distinct("component").alias("lc"))
    ends = E.endpoints(vertex_rows, FK).join(n_rows, "file_name")
    outside = ends.where((F.col("vertex") < 1) | (F.col("vertex") > F.col("n_rows"))) \
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("outside"))
    out = (n_rows.join(sums, "file_name", "left").join(covered, "file_name", "left")
           .join(linked, "file_name", "left").join(outside, "file_name", "left"))
    vset = F.col("n_rows") + F.coalesce("outside", F.lit(0))
    lk = F.coalesce("linked", F.lit(0))
    comps = F.coalesce("lc", F.lit(0)) + vset - lk
    return out.withColumns({"_vset": vset, "components": comps.cast("bigint"),
                            "covers_ok": F.col("covered") == lk})


def mtx_forest_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each Matrix Market file with a declared size, compute and check
    its forest: one result row per file."""
    lines = _lines(spark, data_dir)
    meta = gf.mtx_header_meta(lines)
    sized = meta.where(F.col("n_rows").isNotNull())
    entries = gf.mtx_entries(lines, sized).join(sized.select("file_name", "field"), "file_name")
    use_ends = (F.col("field") == "pattern") | F.col("weight_raw").isNull()
    w = F.when(use_ends, F.least("src", "dst")).otherwise(to_int64("weight_raw"))
    rows = entries.withColumn("weight", w).where(F.col("weight").isNotNull())
    pairs = E.symmetrize_min(rows.select("file_name", "src", "dst", "weight"), FK)
    t = _forest_totals(pairs, rows, sized.select("file_name", "n_rows"))
    t = t.join(sized.select("file_name", "nnz"), "file_name")
    return t.select("file_name", F.col("n_rows").alias("vertices"), F.col("nnz").alias("edges"),
                    F.col("mst_weight").cast("bigint").alias("mst_weight"), "mst_edges",
                    "components", (F.col("mst_edges") == F.col("_vset") - F.col("components"))
                    .alias("edges_ok"), "covers_ok")


def log_mtx_forest_benchmark(spark: SparkSession, data_dir: str, log_dir: str) -> DataFrame:
    """Run the benchmark and append one CSV row per file to a run log, with
    the elapsed time of the run; the header is written only for a new log."""
    from spanwood.sources.versioned import path_exists
    started = time.perf_counter()
    result = mtx_forest_benchmark(spark, data_dir).persist()
    result.count()
    elapsed_ms = (time.perf_counter() - started) * 1000.0
    log = result.select(
        F.lit("spanwood").alias("library"), base_name("file_name").alias("graph"), "vertices", "edges",
        F.lit(spark.sparkContext.defaultParallelism).alias("cores"), "mst_weight", "mst_edges",
        F.lit(round(elapsed_ms, 2)).alias("time_ms"))
    new = not path_exists(spark, log_dir)
    log.coalesce(1).write.mode("append").option("header", new).csv(log_dir)
    result.unpersist()
    return log


def strict_mtx_forest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every Matrix Market file strictly, then compute forests of
    the valid ones from their first nnz entries."""
    lines = _lines(spark, data_dir)
    meta = gf.mtx_header_meta(lines)
    valid = gf.valid_files(gf.mtx_validation(lines, meta))
    good = meta.join(valid.where("valid"), "file_name", "left_semi")
    rows = gf.declared_entries(lines, good).withColumn("weight", gf.leading_digit_weight("weight_raw"))
    pairs = E.symmetrize_min(rows.select("file_name", "src", "dst", "weight"), FK)
    forest = minimum_spanning_forest(pairs, FK)
    files = good.select("file_name")
    sums = checks.forest_summary(forest, files, FK)
    npairs = pairs.groupBy("file_name").agg(F.count(F.lit(1)).alias("_p"))
    ok = (good.select("file_name", "n_rows").join(sums, "file_name", "left")
          .join(npairs, "file_name", "left")
          .select("file_name", F.lit(True).alias("valid"), F.col("n_rows").alias("vertices"),
                  (2 * F.coalesce("_p", F.lit(0))).cast("bigint").alias("edges"),
                  F.col("mst_weight").cast("bigint").alias("mst_weight"), "mst_edges"))
    bad = valid.where(~F.col("valid")).select(
        "file_name", F.lit(False).alias("valid"), F.lit(None).cast("bigint").alias("vertices"),
        F.lit(None).cast("bigint").alias("edges"), F.lit(None).cast("bigint").alias("mst_weight"),
        F.lit(None).cast("bigint").alias("mst_edges"))
    return ok.unionByName(bad)


def packed_fit(lines: DataFrame) -> DataFrame:
    """Whether each Matrix Market file's edges fit 32 bits that hold an id and a weight.

    Ids 0 to n_rows - 1 take ``id_bits`` bits, so weights may reach
    ``max_weight``. The greatest weight together with the id 2 ** id_bits
    means "no edge" and is counted as ``reserved``. Files whose size line does
    not declare at least one row are left out.
    """
    meta = gf.mtx_header_meta(lines).where("n_rows >= 1")
    limits = gf.packed_limits(meta).select("file_name", "id_bits", "max_weight")
    edges = gf.declared_entries(lines, meta).where(
        "src != dst and least(src, dst) >= 1 and greatest(src, dst) <= n_rows")
    edges = edges.withColumn("weight", gf.capped_digit_weight("weight_raw")).join(limits, "file_name")
    top = gf.reserved_edge()
    counts = edges.groupBy("file_name").agg(F.count_if(F.col("weight") > F.col("max_weight")).alias("heavy"),
                                            F.count_if(top).alias("top"))
    fits_ids = F.col("max_weight").isNotNull()
    out = limits.join(counts, "file_name", "left").select(
        "file_name", "id_bits", "max_weight",
        F.when(fits_ids, F.coalesce("heavy", F.lit(0))).alias("too_heavy"),
        F.when(fits_ids, F.coalesce("top", F.lit(0))).alias("reserved"))
    return out.withColumn("fits", F.coalesce(F.expr("too_heavy = 0 and reserved = 0"), F.lit(False)))


def packed_edge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which Matrix Market files have weights that a packed 32-bit edge can hold."""
    return packed_fit(_lines(spark, data_dir))


def load_strict_mtx(lines: DataFrame, out_path: str) -> DataFrame:
    """Write the edges of all acceptable Matrix Market files to ``out_path`` and report on every file.

    Returns file_name, fault, line_no and edges; a refused file has none, and
    no edge of it is written.
    """
    edges, faults = gf.strict_load(lines)
    edges.write.parquet(out_path)
    loaded = lines.sparkSession.read.schema(edges.schema).parquet(out_path).groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    return faults.join(loaded, "file_name", "left").select("file_name", "fault", "line_no", F.coalesce("_n", F.lit(0)).alias("edges"))


def strict_mtx_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Matrix Market files under the limits of packed 32-bit edges, and name the first fault of each refused one."""
    path = scratch_dir(spark, f"strict-edges-{uuid.uuid4().hex}")
    report = load_strict_mtx(_lines(spark, data_dir), path)
    delete_at_exit(spark, path)
    return report


def write_strict_run_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the strict forest job and overwrite its result CSV: eight fields,
    six-decimal times, embedded quotes doubled."""
    started = time.perf_counter()
    result = strict_mtx_forest_run(spark, data_dir).where("valid").persist()
    result.count()
    elapsed = (time.perf_counter() - started) * 1000.0
    rows = result.select(
        F.concat_ws(",", W.csv_field(F.lit("spla")), W.csv_field(F.col("file_name")),
                    W.csv_field(F.col("vertices")), W.csv_field(F.col("edges")),
                    W.csv_field(F.lit(spark.sparkContext.defaultParallelism)),
                    W.csv_field(F.col("mst_weight")), W.csv_field(F.col("mst_edges")),
                    fixed_decimals(F.lit(elapsed), 6)).alias("value"))
    header = spark.createDataFrame([(rl.HEADER,)], "value string")
    header.unionByName(rows).coalesce(1).write.mode("overwrite").text(out_dir)
    result.unpersist()
    return spark.read.text(out_dir)


# --------------------------------------------------------------- run logs

def _runs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log_lines(spark, data_dir)


def run_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run records parsed from every result CSV line."""
    return rl.run_log_records(_runs_lines(spark, data_dir))


def run_log_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-log lines set aside with a reason."""
    q = rl.run_log_quarantine(_runs_lines(spark, data_dir))
    return q.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")


def ingest_run_logs(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Ingest result files not ingested before into a typed run table and a
    quarantine table under ``root``; a restart skips committed files."""
    ledger = BatchLedger(spark, root)
    lines = ledger.new_files(_runs_lines(spark, data_dir))
    q = rl.run_log_quarantine(lines)
    typed = [v.alias(k) for k, v in rl.typed_fields().items()]
    runs = q.where(F.col("reason").isNull()).select("file_name", "line_no", *typed)
    quarantine = q.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")
    ledger.commit({"runs": runs, "quarantine": quarantine}, lines.select("file_name").distinct())
    return {"runs": ledger.read("runs"), "quarantine": ledger.read("quarantine")}


def bench_results_table(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Per graph and backend prefix: statistics of the last ``n`` runs and
    the forest totals of the last one."""
    recs = rl.with_prefix_graph_name(rl.run_log_records(_runs_lines(spark, data_dir)))
    keys = ["graph", "library"]
    kept = R.last_n(recs, keys, ["file_name", "line_no"], n)
    stats = R.mean_sd_ci(keys, kept)
    last = kept.where(F.col("from_last") == 1).select(
        *keys, "mst_weight", F.col("vertices").alias("mst_vertices"), "mst_edges")
    return stats.join(last, keys).select(
        "graph", "library", "time_mean_ms", "time_std_ms", "time_ci95_half_ms",
        "mst_weight", "mst_vertices", "mst_edges")


def backend_time_differences(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Which backend is faster on each graph over its last ``n`` runs, and which differences are noise."""
    recs = rl.with_prefix_graph_name(rl.run_log_records(_runs_lines(spark, data_dir)))
    return R.time_differences(R.last_n(recs, ["graph", "library"], ["file_name", "line_no"], n))


def _family_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = rl.with_lib_graph_name(rl.run_log_records(_runs_lines(spark, data_dir)))
    return R.tag_family(recs, graph_families(spark, data_dir))


SUMMARY_KEYS = ["library", "graph", "family", "vertices", "edges"]


def family_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All run times per library, graph, family and size, with the family."""
    recs = _family_records(spark, data_dir).dropna(subset=["vertices", "edges"])
    return R.run_summary(recs, SUMMARY_KEYS).select(
        *SUMMARY_KEYS, "time_mean_ms", "time_std_ms", "time_min_ms", "time_max_ms", "runs")


def library_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time of SPARK over SPLA per graph from the run summary."""
    summary = family_run_summary(spark, data_dir).where(F.col("library").isin("SPARK", "SPLA"))
    out = summary.groupBy("graph").agg(
        F.min("family").alias("family"), F.min("vertices").alias("vertices"),
        F.avg(F.when(F.col("library") == "SPARK", F.col("time_mean_ms"))).alias("mean_spark"),
        F.avg(F.when(F.col("library") == "SPLA", F.col("time_mean_ms"))).alias("mean_spla"))
    return out.withColumn("speedup", F.when(F.col("mean_spla") != 0,
                                            F.col("mean_spark") / F.col("mean_spla")))


def backend_speedup_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest speedup of each backend over every other, and the graphs where they occur."""
    return R.speedup_ranges(stage(bench_results_table(spark, data_dir), "bench-results"))


def speedup_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speedup, forest rounds, mean degree and vertices of each graph that both libraries ran on."""
    speedups = library_speedup(spark, data_dir).where("speedup is not null").select("graph", "speedup")
    speedups = stage(speedups, "speedups")
    entries = graph_entries(spark, data_dir).join(speedups, "graph", "left_semi")
    forest = minimum_spanning_forest(E.forest_edges(entries), ["graph"])
    rounds = checks.forest_summary(forest, entries.select("graph").distinct())
    vertices = E.endpoints(entries).groupBy("graph").agg(F.count(F.lit(1)).alias("vertices"))
    return (speedups.join(rounds, "graph").join(vertices, "graph")
            .join(checks.graph_dimensions(entries), "graph")
            .select("graph", "speedup", F.col("iterations").alias("rounds"),
                    (2 * F.col("undirected_edges") / F.col("vertices")).alias("mean_degree"), "vertices"))


def write_speedup_measures(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the table of speedups and measures behind the correlations."""
    speedup_measures(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def speedup_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the speedup between the two libraries follows rounds, density and size."""
    table = stage(speedup_measures(spark, data_dir), "speedup-measures")
    return R.correlations(table, "speedup", ["rounds", "mean_degree", "vertices"])


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and the distinct libraries, graphs and families."""
    recs = _family_records(spark, data_dir)

    def joined(c):
        return F.array_join(F.sort_array(F.collect_set(c)), ", ")

    return recs.agg(F.count(F.lit(1)).alias("records"), joined("library").alias("libraries"),
                    joined("graph").alias("graphs"), joined("family").alias("families"))


def _run_line() -> Column:
    """The eight fields of a delivered run as a line of a result log."""
    t = F.when(F.col("time_ms").isNull(), F.lit("")).when(
        F.col("library") == "spark", fixed_decimals("time_ms", 2)).otherwise(fixed_decimals("time_ms", 6))
    return F.concat_ws(",", W.csv_field(F.col("library")),
                       W.csv_field(F.concat("graph", F.lit(".mtx"))),
                       W.csv_field(F.col("vertices")), W.csv_field(F.col("edges")),
                       W.csv_field(F.col("cores")), W.csv_field(shortest_decimal("mst_weight")),
                       W.csv_field(F.col("mst_edges")), t)


def run_log_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the delivered runs to the existing result logs and read every log that got runs.

    The logs are kept under ``root``. A job that stops and is repeated with the
    same ``root`` appends no run twice; without one, they last as long as the session.
    """
    if root is None:
        root = scratch_dir(spark, f"run-logs-{uuid.uuid4().hex}")
        delete_at_exit(spark, root)
    store = RunLogStore(spark, root)
    store.take_over(_runs_lines(spark, data_dir))
    runs = normalized_runs(spark, data_dir)
    store.append(runs.select("run_id", "started_at", F.concat("library", F.lit("_"), "graph", F.lit(".csv")).alias("log"),
                             _run_line().alias("text")))
    lines = store.lines()
    return rl.run_log_records(lines.join(lines.where("run_id is not null").select("file_name").distinct(), "file_name", "left_semi"))


def write_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered runs rendered as one eight-column result CSV per library and graph."""
    runs = normalized_runs(spark, data_dir).withColumn(
        "file_name", F.concat("library", F.lit("_"), "graph", F.lit(".csv")))
    text = _run_line()
    body = W.number_lines(runs, "file_name", ["started_at", "run_id"], text, 2)
    head = W.header_lines(runs.select("file_name").distinct(), [F.lit(rl.HEADER)])
    return head.unionByName(body)


def write_run_log_files(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the rendered run logs, replacing earlier logs of the same names."""
    write_files(write_run_log(spark, data_dir), out_dir)
