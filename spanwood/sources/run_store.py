"""Result logs that grow by appended runs, each run exactly once.

Every append is one folder of lines, and each appended line carries the id of
its run. Spark marks a folder as finished only after all of it is written, so
lines and run ids appear together or not at all. A job that stops halfway
leaves a folder that nobody reads; repeated, it appends what is missing.
One job at a time may append to a store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.functions.numbering import number_rows
from spanwood.functions.text import base_name
from spanwood.sources.run_logs import HEADER


class RunLogStore:
    """Lines (file_name, line_no, text, run_id) of result logs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def lines(self) -> DataFrame:
        """Every line of every finished append; lines taken over from elsewhere have no run id."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = files.listStatus(path(self.root)) if files.exists(path(self.root)) else []
        done = [f.getPath().toString() for f in found if files.exists(path(f.getPath(), "_SUCCESS"))]
        schema = "file_name string, line_no long, text string, run_id long"
        return self.spark.read.schema(schema).parquet(*done) if done else self.spark.createDataFrame([], schema)

    def _add(self, lines: DataFrame) -> None:
        lines.select("file_name", "line_no", "text", "run_id").write.parquet(os.path.join(self.root, f"append-{uuid.uuid4().hex}"))

    def take_over(self, lines: DataFrame) -> None:
        """Add existing lines (file_name, line_no, text) as they are, each once."""
        new = lines.dropDuplicates(["file_name", "line_no"]).join(self.lines(), ["file_name", "line_no"], "left_anti")
        self._add(new.withColumn("run_id", F.lit(None).cast("long")))

    def append(self, runs: DataFrame) -> None:
        """Append runs (run_id, started_at, log, text) that the store does not hold yet, oldest first.

        ``log`` is a base name. The runs go to the log of that name, the last
        path if there are several, and their line numbers go on from its
        greatest. Without one, results/``log`` begins with a header.
        """
        held = self.lines()
        new = runs.dropDuplicates(["run_id"]).join(held.where("run_id is not null").select("run_id"), "run_id", "left_anti")
        ends = held.groupBy("file_name").agg(F.max("line_no").alias("last"))
        logs = ends.groupBy(base_name("file_name").alias("log")).agg(F.max(F.struct("file_name", "last")).alias("at"))
        placed = number_rows(new, ["log"], ["started_at", "run_id"], "position").join(logs, "log", "left")
        name = F.coalesce("at.file_name", F.concat(F.lit("results/"), "log"))
        body = placed.select(name.alias("file_name"), (F.coalesce("at.last", F.lit(1)) + F.col("position")).alias("line_no"), "text", "run_id")
        heads = placed.where("at is null and position = 1").select(
            name.alias("file_name"), F.lit(1).cast("long").alias("line_no"), F.lit(HEADER).alias("text"), F.lit(None).cast("long").alias("run_id"))
        self._add(heads.unionByName(body))
