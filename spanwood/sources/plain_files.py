"""Text files written by many tasks at once, each file under its own name.

A line table is cut into chunks of lines. Their sizes tell where each chunk
begins in its file, so every task writes its chunks in place, and a repeated
task writes the same bytes to the same place. A file gets its name only when
all of it is there; until then an earlier file of that name stays as it was.

The folder must be one that all machines have mounted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwood.functions.numbering import number_rows
from spanwood.session import stage
from spanwood.sources.writers import read_text_files, write_text_files

CHUNK_LINES = 100_000


def mounted_folder(spark: SparkSession, folder: str) -> str | None:
    """``folder`` as a path of the machine's own file system, or None if other storage serves it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return found.getPath() if found.getScheme() == "file" else None


def _inside(folder: str, name: str) -> str:
    """The path of a file in ``folder``; names that lead out of it are refused."""
    path = os.path.normpath(os.path.join(folder, name))
    if not path.startswith(os.path.join(os.path.normpath(folder), "")):
        raise ValueError(f"{name!r} lies outside the folder")
    return path


def _unfinished(path: str, run: str) -> str:
    return os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.{run}")


def write_plain_files(lines: DataFrame, folder: str, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Write ``lines`` (file_name, line_no, text) as one file per file_name; returns file_name and bytes.

    Every line ends in a newline. A file_name may hold folders of its own.
    Other files in ``folder`` are left alone.
    """
    run = os.urandom(8).hex()
    rows = stage(lines.select("file_name", "line_no", "text").withColumn("chunk", F.floor(F.col("line_no") / chunk_lines)), "file-lines")
    sizes = rows.groupBy("file_name", "chunk").agg(F.sum(F.octet_length("text").cast("long") + 1).alias("size"))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    places = stage(sizes.withColumn("place", F.coalesce(F.sum("size").over(earlier), F.lit(0))), "file-chunks")

    def write(frame: pd.DataFrame) -> pd.DataFrame:
        name, place = frame["file_name"].iloc[0], int(frame["place"].iloc[0])
        data = "".join(text + "\n" for text in frame.sort_values("line_no")["text"]).encode()
        path = _unfinished(_inside(folder, name), run)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with os.fdopen(os.open(path, os.O_CREAT | os.O_WRONLY, 0o644), "wb") as file:
            file.seek(place)
            file.write(data)
        return pd.DataFrame({"file_name": [name], "bytes": [len(data)]})

    schema = "file_name string, bytes long"
    written = stage(rows.join(places, ["file_name", "chunk"]).groupBy("file_name", "chunk").applyInPandas(write, schema), "file-writes")

    def name_files(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, size in zip(frame["file_name"], frame["bytes"]):
                path = _inside(folder, name)
                part = _unfinished(path, run)
                if os.path.exists(part):  # not so when a repeated task has named it before
                    if os.path.getsize(part) != size:
                        raise OSError(f"{part} is incomplete: all machines must share its folder")
                    os.replace(part, path)
                elif not os.path.exists(path) or os.path.getsize(path) != size:
                    raise OSError(f"{path} is missing: all machines must share its folder")
            yield frame

    return stage(written.groupBy("file_name").agg(F.sum("bytes").alias("bytes")).mapInPandas(name_files, schema), "files")


def read_plain_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in ``folder`` and below: file_name (path within the folder), line_no from 1, text.

    Only newlines end a line, and several tasks share a large file. Files
    whose names begin with a dot or an underscore are passed over.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    raw = raw.select(F.substr(full, F.locate(base, full) + len(base)).alias("file_name"), F.col("value").alias("text"),
                     F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"))
    return number_rows(raw, ["file_name"], ["_block", "_pos"], "line_no").select("file_name", "line_no", "text")


def write_files(lines: DataFrame, folder: str) -> None:
    """One ordinary file per file_name where ``folder`` is mounted; on other storage a folder of ordered parts each."""
    if path := mounted_folder(lines.sparkSession, folder):
        write_plain_files(lines, path)
    else:
        write_text_files(lines, folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that ``write_files`` wrote, or those of any folder of text files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "file_name=*")
    parts = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return read_text_files(spark, folder) if parts else read_plain_files(spark, folder)
