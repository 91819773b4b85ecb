"""Quantiles of run times over a moving window, from stored summaries of single days.

A summary is a sketch of bounded size. Sketches of several days merge into one
without the runs behind them, so a window never reads old runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 1000  # keeps ranks within about 0.3 % of the number of runs
STORED = "library string, graph string, n long, times binary, batch long, day date"


def store_day_summaries(runs: DataFrame, path: str, batch: int) -> None:
    """Add one summary per library, graph and day of ``runs`` to the table at ``path``.

    ``runs`` has library, graph, started_at and time_ms, one row per run; times
    that are null or not finite are left out. It must hold all runs of the days
    in it: when late runs arrive, pass those days whole with a higher
    ``batch``, and their new summaries count instead of the older ones. Days
    are those of UTC.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / 86_400_000_000).cast("int"))
    timed = runs.where("not isnan(time_ms) and abs(time_ms) < double('infinity')").withColumn("day", day)
    (timed.groupBy("library", "graph", "day")
     .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("time_ms", F.lit(SKETCH_SIZE)).alias("times"))
     .withColumn("batch", F.lit(batch).cast("long"))
     .repartition("day").write.mode("append").partitionBy("day").parquet(path))


def day_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of every library, graph and day: library, graph, day, n, times."""
    stored = spark.read.schema(STORED).parquet(path)
    newest = stored.groupBy("library", "graph", "day").agg(F.max_by(F.struct("n", "times"), "batch").alias("s"))
    return newest.select("library", "graph", "day", "s.n", "s.times")


def rolling_quantiles(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Runs, median and 90th percentile over ``days`` days up to each day that has a summary.

    Every summary goes to the windows it belongs to, so a window meets at most
    ``days`` sketches, however many runs they cover.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    spread = summaries.select("*", ahead).withColumn("day", F.date_add("day", F.col("ahead")))
    windows = spread.groupBy("library", "graph", "day").agg(
        F.sum("n").alias("n"), F.min("ahead").alias("nearest"), F.kll_merge_agg_double("times", F.lit(SKETCH_SIZE)).alias("times"))
    return windows.where("nearest = 0").select(
        "library", "graph", "day", "n", F.kll_sketch_get_quantile_double("times", F.lit(0.5)).alias("p50_ms"),
        F.kll_sketch_get_quantile_double("times", F.lit(0.9)).alias("p90_ms"))
