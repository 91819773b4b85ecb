"""Loading the parquet tables a job reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def graph_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "graph_entries")


def graph_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "graph_meta")


def graph_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "graph_families")


def graph_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw graph-file lines; (file_name, line_no) is unique."""
    return table(spark, data_dir, "graph_file_lines")


def run_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw result-log lines, one row per (file_name, line_no)."""
    return table(spark, data_dir, "run_log_lines").dropDuplicates(["file_name", "line_no"])


def bench_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered runs, one row per run_id (redeliveries are identical copies)."""
    return table(spark, data_dir, "bench_runs").dropDuplicates(["run_id"])


def normalized_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct runs with ``library`` trimmed and lower-cased."""
    return bench_runs(spark, data_dir).withColumn("library", F.lower(F.trim("library")))
