"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spanwood") -> SparkSession:
    """A session configured the way the library expects.

    On a cluster, pass the cluster master and size ``shuffle_partitions`` to
    the data (roughly input bytes / 128 MB); AQE coalesces small partitions
    and splits skewed ones at run time either way.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``,
    so that checkpoints land in the cluster's shared storage. A local session
    without either gets a fresh folder; on a cluster that is an error, since
    other machines could not read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="spanwood-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A path for written tables under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have ``path``, which this run has written, deleted when the application ends."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in shared storage and read it back.

    This cuts the lineage, so a lost executor never repeats the steps before
    it. The table is packed tightly, since it takes up shared storage until
    the application ends, when it is deleted.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
