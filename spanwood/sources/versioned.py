"""A parquet table whose updates are whole new versions.

Each commit writes ``<path>/v=<n>``; Spark's commit protocol leaves a
``_SUCCESS`` marker only when the write finished, and readers take the
highest committed version. A stop during a commit therefore leaves the
previous version current, and repeating the commit is safe.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(conf), p

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def read(self) -> DataFrame | None:
        v = self.versions()
        if not v:
            return None
        return self.spark.read.parquet(os.path.join(self.path, f"v={v[-1]}"))

    def commit(self, df: DataFrame) -> DataFrame:
        v = self.versions()
        nxt = (v[-1] + 1) if v else 0
        target = os.path.join(self.path, f"v={nxt}")
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage behind the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the storage behind the session."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
