"""Spanning forests kept current while links change price, close and reopen.

Changes are only ever appended; the latest entry of a pair says what its link
costs now. The forest after a batch comes from the forest before it:

* a link that was left out stays out as long as the tree path between its ends
  has not become dearer, because it is still the last edge of a cycle;
* where a forest edge became dearer or closed, the forest falls into fragments,
  and only links between two fragments can come in.

So a batch that closes nothing and raises no price needs of the older changes
only those of its own pairs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.operators import edges as E
from spanwood.operators.forest import connected_components, minimum_spanning_forest
from spanwood.session import scratch_dir, stage
from spanwood.sources.versioned import VersionedTable, path_exists
from spanwood.streaming.jobs import run_to_end, table_stream

PAIR = ["graph", "src", "dst"]
FOREST = "graph string, src long, dst long, weight double"


def latest_links(changes: DataFrame) -> DataFrame:
    """What the entry with the largest id says of each pair: graph, src < dst, weight, entry_id."""
    return changes.groupBy(*PAIR).agg(F.max_by("weight", "entry_id").alias("weight"), F.max("entry_id").alias("entry_id"))


class LinkFeed:
    """The state of a feed under ``root``: all changes, the current forest and a log of what entered and left it.

    A batch that is repeated after a stop changes nothing: its changes say
    the same again, the forest is replaced as a whole, and log rows written
    twice are read once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.changes, self.moves = os.path.join(root, "changes"), os.path.join(root, "log")
        self.forest = VersionedTable(spark, os.path.join(root, "forest"))

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(folder)

    def apply(self, batch: DataFrame, number: int) -> None:
        """Take in changes (graph, src, dst, weight, entry_id): no weight means 1, weight 0 closes the link, loops count for nothing."""
        rows = E.canonicalize(E.drop_self_loops(batch.select(*PAIR, "weight", "entry_id")))
        written = os.path.join(self.changes, f"{number}-{uuid.uuid4().hex}")
        latest_links(E.unit_or_weight(rows)).write.parquet(written)
        touched = self.spark.read.parquet(written).select(*PAIR)
        if touched.isEmpty():
            return
        changes = self._read(self.changes)
        now = stage(latest_links(changes.join(touched, PAIR, "left_semi")).drop("entry_id"), "feed-now")
        graphs = stage(touched.select("graph").distinct(), "feed-graphs")
        old = self.forest.read()
        old = self.spark.createDataFrame([], FOREST) if old is None else old
        before = stage(old.join(graphs, "graph", "left_semi"), "feed-before")

        open_now = now.where("weight != 0")
        priced = before.join(now.withColumnRenamed("weight", "new"), PAIR)
        lost = stage(priced.where("new = 0 or new > weight").select(*PAIR), "feed-lost")
        pool = before.join(touched, PAIR, "left_anti").unionByName(open_now)
        if not lost.isEmpty():
            broken = lost.select("graph").distinct()
            whole = before.join(broken, "graph", "left_semi").join(lost, PAIR, "left_anti")
            parts = stage(connected_components(whole), "feed-fragments")
            links = latest_links(changes.join(broken, "graph", "left_semi")).where("weight != 0").drop("entry_id")
            links = links.join(touched, PAIR, "left_anti")
            for end in ("src", "dst"):
                place = parts.select("graph", F.col("vertex").alias(end), F.col("component").alias(f"{end}_part"))
                links = links.join(place, ["graph", end], "left").withColumn(f"{end}_part", F.coalesce(f"{end}_part", end))
            pool = pool.unionByName(links.where("src_part != dst_part").select(*PAIR, "weight"))
        after = stage(minimum_spanning_forest(stage(pool, "feed-pool")).drop("round"), "feed-after")

        was = before.withColumnRenamed("weight", "old_weight")
        moves = was.join(after, PAIR, "full").where("not (old_weight <=> weight)")
        action = F.when(F.col("old_weight").isNull(), "added").when(F.col("weight").isNull(), "removed").otherwise("repriced")
        moves.select(F.lit(number).cast("long").alias("batch"), action.alias("action"), *PAIR, "old_weight", "weight").write.parquet(
            os.path.join(self.moves, f"{number}-{uuid.uuid4().hex}"))
        self.forest.commit(old.join(graphs, "graph", "left_anti").unionByName(after))

    def read_forest(self) -> DataFrame:
        """The forest of all open links: graph, src, dst, weight."""
        found = self.forest.read()
        return self.spark.createDataFrame([], FOREST) if found is None else found

    def read_log(self) -> DataFrame:
        """Forest edges that each batch added, removed or repriced: batch, action, graph, src, dst, old_weight, weight."""
        if not path_exists(self.spark, self.moves):
            return self.spark.createDataFrame([], f"batch long, action string, {FOREST.replace('weight', 'old_weight')}, weight double")
        return self._read(self.moves).distinct()


def forest_change_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The forest of every graph's open links, graph entries taken as a feed of changes; resumes when ``root`` is given again."""
    root = root or scratch_dir(spark, f"link-feed-{uuid.uuid4().hex}")
    feed = LinkFeed(spark, root)
    run_to_end(table_stream(spark, data_dir, "graph_entries", max_files_per_trigger=1000), feed.apply, os.path.join(root, "ckpt"))
    return feed.read_forest()
