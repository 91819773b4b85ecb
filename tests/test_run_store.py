"""Appends to result logs: what is new is added once, whatever happened before."""

from collections import defaultdict

from spanwood.plans import file_jobs
from spanwood.sources.run_logs import HEADER
from spanwood.sources.run_store import RunLogStore


def runs(spark, ids, log="spark_a.csv"):
    return spark.createDataFrame([(i, 1000 - i, log, f"run {i}") for i in ids], "run_id long, started_at long, log string, text string")


def read(store):
    found = defaultdict(list)
    for row in sorted(store.lines().collect(), key=lambda r: (r["file_name"], r["line_no"])):
        found[row["file_name"]].append((row["line_no"], row["text"]))
    return dict(found)


def test_appends_go_on_where_the_log_ends(spark, scratch):
    store = RunLogStore(spark, f"{scratch}/logs")
    old = spark.createDataFrame([("results/x/spark_a.csv", 1, HEADER), ("results/x/spark_a.csv", 4, "old"), ("results/x/spark_a.csv", 4, "old"),
                                 ("results/w/spark_a.csv", 9, "other folder")], "file_name string, line_no long, text string")
    for _ in range(2):  # the second time adds nothing
        store.take_over(old)
        store.append(runs(spark, [1, 2, 2]).unionByName(runs(spark, [7], "spla_b.csv")))
    store.append(runs(spark, [1, 3]))
    assert read(store) == {
        "results/w/spark_a.csv": [(9, "other folder")],
        "results/x/spark_a.csv": [(1, HEADER), (4, "old"), (5, "run 2"), (6, "run 1"), (7, "run 3")],
        "results/spla_b.csv": [(1, HEADER), (2, "run 7")]}


def test_a_stopped_append_is_repeated_whole(spark, scratch):
    store, option = RunLogStore(spark, f"{scratch}/logs"), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set(option, "false")  # as if the job had stopped after its last line
    try:
        store.append(runs(spark, [1, 2]))
    finally:
        settings.unset(option)
    assert read(store) == {}
    store.append(runs(spark, [1, 2]))
    store.append(runs(spark, [2, 1]))
    assert read(store) == {"results/spark_a.csv": [(1, HEADER), (2, "run 2"), (3, "run 1")]}


def test_delivered_runs_reach_their_logs_once(spark, odd_dir, scratch):
    root = f"{scratch}/logs"
    first = file_jobs.run_log_append(spark, odd_dir, root).collect()
    again = file_jobs.run_log_append(spark, odd_dir, root).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    delivered = spark.read.parquet(f"{odd_dir}/bench_runs.parquet").selectExpr("run_id", "lower(trim(library)) || '_' || graph || '.csv' log").distinct()
    wanted = {row["log"]: row["count"] for row in delivered.groupBy("log").count().collect()}
    appended = RunLogStore(spark, root).lines().where("run_id is not null")
    found = {row[0].rsplit("/", 1)[-1]: row[1] for row in appended.groupBy("file_name").count().collect()}
    assert found == wanted
    held = {(row["file_name"], row["line_no"]) for row in first}
    assert {(row["file_name"], row["line_no"]) for row in appended.collect()} <= held


def test_the_benchmark_log_has_eight_columns(spark, sf_small, scratch):
    file_jobs.log_mtx_forest_benchmark(spark, sf_small, f"{scratch}/log")
    text = spark.read.text(f"{scratch}/log").collect()
    assert text[0]["value"] == HEADER and len(text) > 1
    assert all(len(row["value"].split(",")) == 8 and row["value"].startswith("spanwood,") for row in text[1:])
