"""Restartable ingestion: output tables written in batches with a manifest.

Each commit writes every output under ``<root>/<name>/batch=<id>`` and then
the list of files it covered under ``<root>/_files/batch=<id>``. A batch
counts only once its file list is committed, so a stop mid-batch leaves
nothing visible, and a restart ingests exactly the files not yet listed.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.sources.versioned import path_exists


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _batches(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        files = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_files"))
        fs = files.getFileSystem(conf)
        if not fs.exists(files):
            return []
        out = []
        for status in fs.listStatus(files):
            m = re.fullmatch(r"batch=(\w+)", status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(m.group(1))
        return sorted(out)

    def ingested_files(self) -> DataFrame | None:
        batches = self._batches()
        if not batches:
            return None
        return self.spark.read.parquet(
            *[os.path.join(self.root, "_files", f"batch={b}") for b in batches])

    def new_files(self, lines: DataFrame) -> DataFrame:
        """Rows of ``lines`` whose file has not been committed yet."""
        done = self.ingested_files()
        return lines if done is None else lines.join(done, "file_name", "left_anti")

    def commit(self, outputs: dict[str, DataFrame], files: DataFrame) -> str:
        batch = uuid.uuid4().hex
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(os.path.join(self.root, name, f"batch={batch}"))
        files.write.mode("overwrite").parquet(os.path.join(self.root, "_files", f"batch={batch}"))
        return batch

    def read(self, name: str) -> DataFrame | None:
        paths = [os.path.join(self.root, name, f"batch={b}") for b in self._batches()]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)
