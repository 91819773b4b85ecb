"""Streaming jobs.

Sources are the parquet tables read with ``readStream`` (any file source
works the same way); progress lives in a checkpoint location, so a restart
resumes after the last committed micro-batch. Sinks are ``foreachBatch``
merges into tables whose writes are idempotent per batch: re-running a
batch after a failure neither loses nor repeats rows.

The registered jobs run their stream to completion over the whole
table (``availableNow``) in a fresh folder under the session's checkpoint
folder and returns the resulting table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.operators import edges as E
from spanwood.operators.forest import connected_components, minimum_spanning_forest
from spanwood.session import scratch_dir, stage
from spanwood.sources.tables import table
from spanwood.sources.versioned import VersionedTable, is_folder, path_exists


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table, a single file or a folder of part files, as a stream source."""
    schema = table(spark, data_dir, name).schema
    reader, path = spark.readStream.schema(schema), os.path.join(data_dir, f"{name}.parquet")
    if not is_folder(spark, path):  # a stream reads folders only
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), data_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _fresh(spark: SparkSession, name: str) -> str:
    return scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")


# ------------------------------------------------------------ run streams

def dedup_runs_into(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append each run_id once to the run table at ``table_path``.

    Each batch is de-duplicated and anti-joined with the table, so a run
    delivered again later (even days later) is dropped, and a batch replayed
    after a failure adds nothing new.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["run_id"])
        if path_exists(spark, table_path):
            fresh = fresh.join(spark.read.parquet(table_path).select("run_id"), "run_id", "left_anti")
        fresh.write.mode("append").parquet(table_path)

    run_to_end(stream, handle, checkpoint)


def run_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered runs passed on once per run_id into a run table."""
    root = _fresh(spark, "run-dedup")
    out = os.path.join(root, "runs")
    dedup_runs_into(table_stream(spark, data_dir, "bench_runs"), out, os.path.join(root, "ckpt"))
    return spark.read.parquet(out)


def hourly_stats_stream(stream: DataFrame) -> DataFrame:
    """Per-hour (by start time) statistics over distinct runs.

    No watermark: late runs update their window whenever they arrive. The
    de-duplication state holds the run ids seen; use the RocksDB state
    store provider for large streams.
    """
    runs = stream.dropDuplicates(["run_id"]).withColumn("library", F.lower(F.trim("library")))
    return (runs.groupBy(F.window("started_at", "1 hour").alias("w"), "library", "graph")
            .agg(F.count(F.lit(1)).alias("runs"), F.count("time_ms").alias("timed_runs"),
                 F.avg("time_ms").alias("mean_ms"), F.max("time_ms").alias("max_ms"))
            .select(F.col("w.start").alias("window_start"), "library", "graph", "runs",
                    "timed_runs", "mean_ms", "max_ms"))


def hourly_stats_into(stream: DataFrame, root: str) -> None:
    """Take in what is new in ``stream`` and write the hours that changed under ``root``.

    The stream's state lies there too, so a stopped stream goes on where it
    was. A batch that is repeated after a stop writes the same rows again.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id)).write.parquet(os.path.join(root, "changed", f"{epoch_id}-{uuid.uuid4().hex}"))

    run_to_end(hourly_stats_stream(stream), handle, os.path.join(root, "ckpt"), mode="update")


def read_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """The latest statistics of every hour, library and graph that ``hourly_stats_into`` has written."""
    keys, values = ["window_start", "library", "graph"], ["runs", "timed_runs", "mean_ms", "max_ms"]
    changed = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(root, "changed"))
    latest = changed.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("now"))
    return latest.select(*keys, "now.*")


def run_stream_hourly_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly run-time statistics maintained by a stateful stream, which resumes when ``root`` is given again."""
    root = root or _fresh(spark, "run-hourly")
    hourly_stats_into(table_stream(spark, data_dir, "bench_runs"), root)
    return read_hourly_stats(spark, root)


# ---------------------------------------------------- component labels

def update_components(labels: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Component labels after adding ``batch`` (graph, src, dst) entries.

    Only components touched by the batch are recomputed: their vertices are
    re-linked to their current label by star edges, and the batch's edges
    are added. Labels stay the smallest vertex id of each component.
    """
    edges = batch.select("graph", "src", "dst")
    new_vertices = E.endpoints(edges)
    if labels is None:
        return connected_components(edges, new_vertices)
    touched = (labels.join(new_vertices, ["graph", "vertex"], "left_semi")
               .select("graph", "component").distinct())
    affected = labels.join(touched, ["graph", "component"], "left_semi")
    star = affected.select("graph", F.col("vertex").alias("src"), F.col("component").alias("dst"))
    vertices = new_vertices.unionByName(affected.select("graph", "vertex")).distinct()
    relabelled = connected_components(edges.unionByName(star), vertices)
    untouched = labels.join(vertices, ["graph", "vertex"], "left_anti")
    return untouched.unionByName(relabelled.select("graph", "vertex", "component"))


def components_stream_into(stream: DataFrame, root: str) -> VersionedTable:
    store = VersionedTable(stream.sparkSession, os.path.join(root, "labels"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        store.commit(update_components(store.read(), batch))

    run_to_end(stream, handle, os.path.join(root, "ckpt"))
    return store


def streaming_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component labels maintained while graph entries arrive as a stream."""
    root = _fresh(spark, "components-stream")
    store = components_stream_into(table_stream(spark, data_dir, "graph_entries"), root)
    return store.read()


# ------------------------------------------------------- forest upserts

class ForestUpserter:
    """Keeps a forest table current as batches of entries land.

    An edge that was left out once closes a cycle in which it comes last, and
    new edges do not change that. So the forests of the graphs in a batch come
    from their old forests and the batch alone; older entries are never read
    again. Every contraction round picks forest edges only, so the rounds are
    those of a full run too. Applying a batch twice changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.forest = VersionedTable(spark, os.path.join(root, "forest"))

    def apply(self, batch: DataFrame) -> None:
        new = stage(E.forest_edges(batch), "upsert-edges")
        if new.isEmpty():
            return
        old = self.forest.read()
        if old is None:
            merged = minimum_spanning_forest(new)
        else:
            changed = stage(new.select("graph").distinct(), "upsert-graphs")
            known = old.join(changed, "graph", "left_semi").select("graph", "src", "dst", "weight")
            fresh = minimum_spanning_forest(E.symmetrize_min(known.unionByName(new)))
            merged = old.join(changed, "graph", "left_anti").unionByName(fresh)
        self.forest.commit(merged.select("graph", "src", "dst", "weight", "round"))

    def read(self) -> DataFrame | None:
        return self.forest.read()


def forest_upsert_stream(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run the forest upsert over graph_entries read as a stream."""
    upserter = ForestUpserter(spark, root)
    run_to_end(table_stream(spark, data_dir, "graph_entries"),
                lambda batch, epoch_id: upserter.apply(batch), os.path.join(root, "ckpt"))
    return upserter.read()


def forest_upsert_on_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final forest table after graph_entries lands in two batches (split at
    the median entry_id): only graphs present in a batch are recomputed."""
    root = _fresh(spark, "forest-upsert")
    entries = table(spark, data_dir, "graph_entries")
    split = entries.approxQuantile("entry_id", [0.5], 0.01)
    upserter = ForestUpserter(spark, root)
    if split:
        upserter.apply(entries.where(F.col("entry_id") <= split[0]))
        upserter.apply(entries.where(F.col("entry_id") > split[0]))
    return upserter.read()
