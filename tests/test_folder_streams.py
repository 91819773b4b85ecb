"""Streams read tables that are folders of part files as well as single files."""

import datetime
import os

from spanwood.streaming import jobs

RUN = "run_id long, library string, graph string, started_at timestamp, time_ms double"


def write_runs(spark, folder):
    hour = datetime.datetime(2026, 3, 1, 10)
    rows = [(1, "A ", "g", hour, 2.0), (2, "a", "g", hour, 4.0), (1, "A ", "g", hour, 2.0)]
    spark.createDataFrame(rows, RUN).repartition(3).write.parquet(os.path.join(folder, "bench_runs.parquet"))


def test_runs_in_part_files(spark, scratch):
    write_runs(spark, scratch)
    assert sorted(row["run_id"] for row in jobs.run_stream_dedup(spark, scratch).collect()) == [1, 2]


def test_hours_of_runs_in_part_files(spark, scratch):
    write_runs(spark, scratch)
    stats = jobs.run_stream_hourly_stats(spark, scratch).collect()
    assert [(row["library"], row["runs"], row["mean_ms"]) for row in stats] == [("a", 2, 3.0)]


def test_entries_in_part_files(spark, scratch):
    rows = [(1, "g", 3, 2), (2, "g", 2, 1), (3, "g", 7, 7)]
    entries = spark.createDataFrame(rows, "entry_id long, graph string, src long, dst long")
    entries.repartition(3).write.parquet(os.path.join(scratch, "graph_entries.parquet"))
    labels = {row["vertex"]: row["component"] for row in jobs.streaming_components(spark, scratch).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 7: 7}
