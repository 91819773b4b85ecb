"""Skew-safe running aggregates.

A window partitioned by a group key sends the whole group to one task, which
fails when one graph or library holds a large share of the rows. These
helpers instead cut every group into segments by ranges of the first order
column, so a hot group spans many tasks, compute the scan inside each
(group, segment), and carry each segment's total into later segments
through a small table of per-segment aggregates (one row per segment).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL key is a group)."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _segments(df: DataFrame, group: list[str], order: list[Column | str],
              partitions: int | None) -> DataFrame:
    """Adds ``_seg``: the bucket of the first order column among ``n`` ranges.

    Bucket bounds are approximate quantiles of that column (``n`` numbers on
    the driver), so the assignment is a pure function of the row and a group
    holding many rows spreads over many segments.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = order[0]
    if not isinstance(first, str):
        raise TypeError("the first order column must be given by name")
    dtype = df.schema[first].dataType.simpleString()
    key = F.unix_micros(first) if dtype.startswith("timestamp") else F.col(first)
    keyed = df.withColumn("_segkey", key.cast("double"))
    bounds = [] if n <= 1 else keyed.approxQuantile("_segkey", [i / n for i in range(1, n)], 0.001)
    arr = F.array(*[F.lit(float(b)) for b in sorted(set(bounds))]) if bounds else F.array().cast("array<double>")
    seg = F.size(F.filter(arr, lambda b: b <= F.col("_segkey")))
    return keyed.withColumn("_seg", seg).drop("_segkey")


def running_aggregate(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                      value: Column | str, how: str, out: str,
                      inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = max/min/sum of ``value`` over the group's rows up to
    each row in ``order`` (excluding the row itself unless ``inclusive``).

    ``order`` must make rows unique within a group. NULL when no row
    precedes an exclusive scan.
    """
    group = list(group)
    agg = _AGG[how]
    v = F.col(value) if isinstance(value, str) else value
    seg = _segments(df.withColumn("_v", v), group, list(order), partitions)
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    local = Window.partitionBy(*group, "_seg").orderBy(*order).rowsBetween(*frame)
    seg = seg.withColumn("_local", agg("_v").over(local))
    totals = seg.groupBy(*group, "_seg").agg(agg("_v").alias("_segv"))
    before = Window.partitionBy(*group).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", agg("_segv").over(before)).drop("_segv")
    joined = join_on(seg, carry, [*group, "_seg"], "inner")
    if how == "sum":
        combined = F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0))
        combined = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), None).otherwise(combined)
    elif how == "max":
        combined = F.greatest("_local", "_carry")
    else:
        combined = F.least("_local", "_carry")
    return joined.withColumn(out, combined).drop("_v", "_seg", "_local", "_carry")
