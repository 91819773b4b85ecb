"""A stream of runs that is stopped and started again counts every run once."""

from pyspark.sql import functions as F

from spanwood.streaming.jobs import hourly_stats_into, read_hourly_stats
from tests.compare import assert_same_rows


def test_restarted_streams_neither_lose_nor_repeat_runs(spark, odd_dir, scratch):
    runs = spark.read.parquet(f"{odd_dir}/bench_runs.parquet").orderBy("logged_at", "run_id")
    inbox, root = f"{scratch}/inbox", f"{scratch}/stats"
    runs.where("run_id % 3 != 0").coalesce(1).write.parquet(inbox)
    hourly_stats_into(spark.readStream.schema(runs.schema).parquet(inbox), root)
    early = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/changed").count()
    runs.where("run_id % 30 < 2").coalesce(1).write.mode("append").parquet(inbox)  # late runs and runs delivered again
    hourly_stats_into(spark.readStream.schema(runs.schema).parquet(inbox), root)
    hourly_stats_into(spark.readStream.schema(runs.schema).parquet(inbox), root)  # nothing new

    seen = runs.where("run_id % 3 != 0 or run_id % 30 < 2").dropDuplicates(["run_id"]).withColumn("library", F.lower(F.trim("library")))
    want = seen.groupBy(F.date_trunc("hour", "started_at").alias("window_start"), "library", "graph").agg(
        F.count(F.lit(1)), F.count("time_ms"), F.avg("time_ms"), F.max("time_ms"))
    assert_same_rows(read_hourly_stats(spark, root).collect(), want.collect())
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/changed").count()
    assert early < written < 2 * early  # only hours that changed were written again
