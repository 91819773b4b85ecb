"""Reports over delivered benchmark runs (the ``bench_runs`` table).

Unless a report says otherwise, runs are taken once per ``run_id`` (a run
may be delivered twice as identical rows) with the library name trimmed
and lower-cased. Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.functions.scan import join_on
from spanwood.operators import runs as R
from spanwood.operators.day_summaries import day_summaries, rolling_quantiles, store_day_summaries
from spanwood.operators.forecasts import advise, fit_options, observe
from spanwood.session import delete_at_exit, scratch_dir, stage
from spanwood.sources.tables import graph_families, normalized_runs, table

GROUP = ["library", "backend", "graph"]


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_runs(spark, data_dir).where(F.col("time_ms").isNotNull())


def runs_with_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered run row tagged with its graph family, else Unknown."""
    runs = table(spark, data_dir, "bench_runs").select("run_id", "graph")
    return R.tag_family(runs, graph_families(spark, data_dir)).select("run_id", "graph", "family")


def last_n_runs(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The last ``n`` runs of each library, backend and graph by start time."""
    runs = normalized_runs(spark, data_dir)
    return R.last_n(runs, GROUP, ["started_at", "run_id"], n).select(
        "run_id", "library", "backend", "graph", "time_ms", "from_last")


def timing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-time statistics with a Student-t 95% half-width per group and cores."""
    return R.timing_stats(_timed(spark, data_dir), [*GROUP, "cores"])


def runs_regression_alerts(spark: SparkSession, data_dir: str, window: int = 15,
                           widths: float = 3.0) -> DataFrame:
    """Timed runs slower than the mean of their library, backend and graph's
    previous ``window`` timed runs (by start time) by more than ``widths``
    95% half-widths of those runs."""
    alerts = R.regression_alerts(_timed(spark, data_dir), GROUP, ["started_at", "run_id"],
                                 window, widths)
    return alerts.select("run_id", *GROUP, "started_at", "time_ms", "prev_runs", "prev_mean_ms",
                         "prev_half_ms", "excess_ms")


def last_run_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest totals reported by the latest run of each group."""
    return R.last_result(normalized_runs(spark, data_dir), GROUP, ["started_at", "run_id"],
                         ["mst_weight", "vertices", "mst_edges"])


def time_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time per vertex for spark and spla on graphs both measured."""
    runs = _timed(spark, data_dir)
    both = (runs.where(F.col("library").isin("spark", "spla"))
            .groupBy("graph").agg(F.count_distinct("library").alias("_libs"))
            .where(F.col("_libs") == 2).select("graph"))
    smallest = runs.groupBy("graph").agg(F.min("vertices").alias("vertices"))
    means = (runs.where(F.col("library").isin("spark", "spla"))
             .join(both, "graph", "left_semi")
             .groupBy("graph", "library").agg(F.avg("time_ms").alias("mean_ms")))
    out = means.join(smallest, "graph", "inner")
    return out.select("graph", "library", "mean_ms", "vertices",
                      F.when(F.col("vertices") != 0, F.col("mean_ms") / F.col("vertices"))
                      .alias("ms_per_vertex"))


def comparison_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph x library grid of mean and deviation, zero where not measured.

    The library list is a handful of names; it is read once and the grid
    is built by exploding it onto each graph, not by a cross join.
    """
    runs = _timed(spark, data_dir)
    stats = runs.groupBy("graph", "library").agg(
        F.avg("time_ms").alias("mean_ms"), R.sd_or_zero().alias("sd_ms"))
    libraries = sorted(r.library for r in runs.select("library").distinct().collect())
    grid = runs.select("graph").distinct().withColumn(
        "library", F.explode(F.array(*[F.lit(x) for x in libraries]) if libraries
                             else F.array().cast("array<string>")))
    out = grid.join(stats, ["graph", "library"], "left")
    measured = F.col("mean_ms").isNotNull()
    return out.select("graph", "library", measured.alias("measured"),
                      F.coalesce("mean_ms", F.lit(0.0)).alias("mean_ms"),
                      F.coalesce("sd_ms", F.lit(0.0)).alias("sd_ms"))


def core_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time of the distributed library per graph and core count, and the
    speedup over the graph's smallest core count."""
    runs = _timed(spark, data_dir).where(F.col("library") == "spark")
    per = runs.groupBy("graph", "cores").agg(F.count(F.lit(1)).alias("runs"),
                                            F.avg("time_ms").alias("mean_ms"))
    base = per.groupBy("graph").agg(F.min_by("mean_ms", "cores").alias("_base"))
    return per.join(base, "graph").select(
        "graph", "cores", "runs", "mean_ms", F.try_divide("_base", "mean_ms").alias("speedup"))


def edge_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected edges per second per library, backend and graph."""
    runs = normalized_runs(spark, data_dir).where(F.col("time_ms") > 0)
    undirected = F.when(F.col("library") == "spark", F.col("edges")).otherwise(F.col("edges") / 2)
    eps = undirected / (F.col("time_ms") / 1000.0)
    return runs.withColumn("eps", eps.cast("double")).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("eps").alias("mean_eps"),
        F.max("eps").alias("best_eps")).select("library", "backend", "graph", "runs",
                                               "mean_eps", "best_eps")


def warmup_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time of the three warm-up runs against the runs after them."""
    runs = _timed(spark, data_dir)
    warm = F.col("seq") <= 3
    out = runs.groupBy("session_id").agg(
        F.min("graph").alias("graph"), F.min("library").alias("library"),
        F.avg(F.when(warm, F.col("time_ms"))).alias("warm_mean_ms"),
        F.avg(F.when(~warm, F.col("time_ms"))).alias("steady_mean_ms"))
    ratio = F.when(F.col("steady_mean_ms") != 0, F.col("warm_mean_ms") / F.col("steady_mean_ms"))
    return out.withColumn("ratio", ratio)


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile per library and graph from a
    bounded-size quantile sketch (rank error far below one percent)."""
    runs = _timed(spark, data_dir)
    q = F.percentile_approx("time_ms", [0.5, 0.9, 0.99], 10000)
    return runs.groupBy("library", "graph").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "library", "graph", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"))


def runtime_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of run time against reported edges per library and
    backend, warm-ups (seq <= 3) excluded."""
    runs = _timed(spark, data_dir).where(F.col("seq") > 3)
    return R.linear_fit(runs.withColumn("edges", F.col("edges").cast("double")),
                        ["library", "backend"], "edges", "time_ms")


def save_scaling_fit(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Fit and store the coefficients for later prediction."""
    model = runtime_scaling_fit(spark, data_dir)
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def library_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether all libraries and backends reported one forest weight and size."""
    runs = normalized_runs(spark, data_dir)
    out = runs.groupBy("graph").agg(F.count_distinct("library").alias("libraries"),
                                    F.count_distinct("mst_weight").alias("weights"),
                                    F.count_distinct("mst_edges").alias("edge_counts"))
    return out.withColumns({"weights_agree": F.col("weights") == 1,
                            "edges_agree": F.col("edge_counts") == 1})


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay of run records per library and graph."""
    runs = normalized_runs(spark, data_dir)
    lag = (F.unix_micros("logged_at") - F.unix_micros("started_at")) / 1.0e6 \
        - F.coalesce(F.col("time_ms"), F.lit(0.0)) / 1000.0
    flagged = R.out_of_order(runs.withColumn("lag_s", lag), ["library", "graph"])
    return flagged.groupBy("library", "graph").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum((F.col("lag_s") > 3600).cast("long")).alias("late_runs"),
        F.max("lag_s").alias("max_lag_s"),
        F.sum(F.col("out_of_order").cast("long")).alias("out_of_order"))


RUN_COLUMNS = ["run_id", "session_id", "seq", "library", "backend", "graph", "vertices", "edges",
               "cores", "mst_weight", "mst_edges", "time_ms", "started_at", "logged_at"]


def merge_runs(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into a run table keyed by run_id (copies are identical,
    so an existing row is kept and only new ids are added)."""
    fresh = batch.dropDuplicates(["run_id"])
    if target is None:
        return fresh.select(*RUN_COLUMNS)
    return target.unionByName(fresh.join(target.select("run_id"), "run_id", "left_anti")
                              .select(*RUN_COLUMNS))


def runs_merge_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered runs merged into an empty run table: one row per run_id."""
    return merge_runs(None, table(spark, data_dir, "bench_runs"))


def merge_runs_into_table(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge a batch into the persistent run table at ``table_path``.

    The new table version is written next to the current one and then
    becomes current, so a stop mid-merge leaves the old table intact and
    a rerun of the same batch adds nothing.
    """
    from spanwood.sources.versioned import VersionedTable
    store = VersionedTable(spark, table_path)
    current = store.read()
    merged = merge_runs(current, batch)
    return store.commit(merged)


def rolling_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of run time over the last 28 days, for every day with runs, from stored summaries."""
    path = scratch_dir(spark, f"day-summaries-{uuid.uuid4().hex}")
    store_day_summaries(normalized_runs(spark, data_dir), path, batch=0)
    delete_at_exit(spark, path)
    return rolling_quantiles(day_summaries(spark, path))


def backend_advisor(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Expected time of every backend on every graph, learned from other graphs, and the backend to choose.

    The model of all runs, for graphs yet to come, is written to
    ``model_path``; read it back for :func:`spanwood.operators.forecasts.forecast`.
    Without a path it lasts as long as the application.
    """
    runs = normalized_runs(spark, data_dir).where("seq > 3 and time_ms is not null and not isnan(time_ms) and abs(time_ms) < double('inf')")
    edges = F.when(F.col("library") == "spla", F.col("edges") / 2).otherwise(F.col("edges"))
    observed = stage(observe(runs.withColumn("edges", edges.cast("double"))), "run-medians")
    if model_path:
        fit_options(observed).write.parquet(model_path)
    else:
        stage(fit_options(observed), "forecast-model")
    return advise(observed)
