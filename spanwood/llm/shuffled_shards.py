"""Globally shuffled training shards by a two-pass external shuffle.

Pass one scatters whole records uniformly into buckets that fit in memory, by
a seeded hash. Pass two shuffles each bucket in memory (Spark's ``shuffle`` is
a Fisher-Yates shuffle) and deals the records out: record number ``p`` of the
whole shuffled sequence goes to shard ``p mod shards`` at slot ``p div
shards``. Shard sizes therefore differ by one record at most. Everything runs
as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shuffle_into_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                        seed: int = 17, bucket_bytes: int = 8 << 20) -> DataFrame:
    """Every row of ``docs`` in the struct ``record``, with its ``shard`` and ``slot``.

    Slots count from 0 without gaps in each shard. The scatter hashes the id,
    or the text where the id is null. Repeated rows each get a place of their
    own. A null text has no bytes. An empty table gives an empty result. The
    input columns stay inside ``record``, so their names cannot clash with
    the added ones.
    """
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)) + 16
    total = docs.agg(F.sum(n_bytes)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    mark = F.xxhash64(F.lit(seed), id_col, F.when(F.col(id_col).isNull(), F.col(text_col)))
    bucket = F.pmod(mark, F.lit(buckets)).alias("bucket")
    sizes = docs.groupBy(bucket).count()
    scattered = docs.select(bucket, mark.alias("mark"), F.struct(*[docs[c] for c in docs.columns]).alias("record"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    starts = sizes.select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    packed = (scattered.repartition(buckets, "bucket").sortWithinPartitions("bucket", "mark")
              .groupBy("bucket").agg(F.collect_list("record").alias("records")))
    dealt = packed.join(starts, "bucket").select("start", F.posexplode(F.shuffle("records", seed)).alias("pos", "record"))
    position = F.col("start") + F.col("pos")
    return dealt.select("record", (position % shards).cast("int").alias("shard"),
                        F.floor(position / shards).cast("long").alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the records as one Parquet folder ``shard=N`` per shard, in slot order."""
    (placed.repartition("shard").sortWithinPartitions("shard", "slot")
     .select("record.*", "slot", "shard").write.partitionBy("shard").parquet(path))
