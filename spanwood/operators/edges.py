"""Edge-table projections, filters and deduplication.

Every function takes and returns a DataFrame of graph entries. ``keys`` names
the columns that identify a graph (``graph`` by default), so one job handles
many graphs at once. Row order, where it matters, comes from an ``ord``
column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.functions.numbering import number_rows

KEYS = ("graph",)


def _keys(keys: Sequence[str] | None) -> list[str]:
    return list(KEYS if keys is None else keys)


def drop_self_loops(entries: DataFrame) -> DataFrame:
    """Rows whose endpoints differ."""
    return entries.where(F.col("src") != F.col("dst"))


def canonicalize(entries: DataFrame) -> DataFrame:
    """Smaller endpoint first, so both stored directions compare equal."""
    return entries.withColumns({
        "src": F.least("src", "dst"),
        "dst": F.greatest("src", "dst"),
    })


def mirror(entries: DataFrame) -> DataFrame:
    """Both directions of every row, a loop once, flagged by ``mirrored``."""
    forward = entries.withColumn("mirrored", F.lit(False))
    backward = (entries.where(F.col("src") != F.col("dst"))
                .withColumns({"src": F.col("dst"), "dst": F.col("src"),
                              "mirrored": F.lit(True)}))
    return forward.unionByName(backward)


def rebase_ids(entries: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Add 1 to every id of graphs whose smallest id is exactly 0.

    The per-graph minimum is a partial aggregate; the join back to the
    entries is sized at run time by AQE (broadcast when small).
    """
    k = _keys(keys)
    low = entries.groupBy(*k).agg(F.min(F.least("src", "dst")).alias("_low"))
    shift = F.when(F.col("_low") == 0, F.lit(1)).otherwise(F.lit(0))
    return (entries.join(low, k, "inner")
            .withColumns({"src": F.col("src") + shift, "dst": F.col("dst") + shift})
            .drop("_low"))


def default_weights(entries: DataFrame) -> DataFrame:
    """Both fill policies for a missing weight: unit, and the smaller endpoint."""
    return entries.withColumns({
        "weight_unit": F.coalesce(F.col("weight"), F.lit(1.0)),
        "weight_min_endpoint": F.coalesce(F.col("weight"),
                                          F.least("src", "dst").cast("double")),
    })


def repaired_weight(weight="weight", src="src", dst="dst", max_weight: int = 1023):
    """Repair a weight into an integer in 0..max_weight.

    A weight in (0, max_weight] is truncated toward zero; any other weight
    (missing, non-numeric, non-positive or too large) falls back to the
    smaller endpoint, reduced to ``m mod max_weight + 1`` when above the cap.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    m = F.least(F.col(src), F.col(dst))
    fallback = F.when(m <= max_weight, m).otherwise(F.pmod(m, F.lit(max_weight)) + 1)
    good = w.isNotNull() & ~F.isnan(w) & (w > 0) & (w <= max_weight)
    return F.when(good, w.cast("bigint")).otherwise(fallback).cast("bigint")


def repair_weights(entries: DataFrame, max_weight: int = 1023) -> DataFrame:
    return entries.withColumn("weight", repaired_weight(max_weight=max_weight))


def drop_zero_weights(entries: DataFrame) -> DataFrame:
    """Explicit zero weights (either sign) are no edge; NULL weights stay."""
    return entries.where(F.col("weight").isNull() | (F.col("weight") != 0))


def distinct_edges(entries: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct (keys, src, dst, weight); NULLs compare equal."""
    return entries.select(*_keys(keys), "src", "dst", "weight").distinct()


def symmetrize_min(entries: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Loop-free, one row per unordered pair with its least non-null weight."""
    k = _keys(keys)
    return (canonicalize(drop_self_loops(entries))
            .groupBy(*k, "src", "dst").agg(F.min("weight").alias("weight")))


def dedup_first(entries: DataFrame, keys: Sequence[str] | None = None,
                order_by: str = "ord") -> DataFrame:
    """The first row of each unordered loop-free pair by ``order_by``.

    Implemented as an arg-min aggregate rather than a window, so a pair (or
    a graph) holding a large share of the rows is combined map-side before
    the shuffle.
    """
    k = _keys(keys)
    payload = [c for c in entries.columns if c not in (*k, "src", "dst", order_by)]
    first = F.min(F.struct(F.col(order_by).alias("_o"), *[F.col(c) for c in payload]))
    out = (canonicalize(drop_self_loops(entries))
           .groupBy(*k, "src", "dst").agg(first.alias("_first")))
    return out.select(*k, "src", "dst", F.col("_first._o").alias(order_by),
                      *[F.col(f"_first.{c}").alias(c) for c in payload])


def sum_duplicates(entries: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Per directed coordinate: sum of non-null weights and the row count."""
    k = _keys(keys)
    return entries.groupBy(*k, "src", "dst").agg(
        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("entries"))


def unit_or_weight(entries: DataFrame) -> DataFrame:
    """Missing weights count as 1, the forest's convention."""
    return entries.withColumn("weight", F.coalesce(F.col("weight"), F.lit(1.0)))


def forest_edges(entries: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """The simple undirected graph the forest runs on.

    Loops dropped, a missing weight counts as 1, and each unordered pair
    weighs the least weight of its rows in either direction.
    """
    return symmetrize_min(unit_or_weight(entries), keys)


def endpoints(entries: DataFrame, keys: Sequence[str] | None = None,
              name: str = "vertex") -> DataFrame:
    """Distinct src and dst values per graph."""
    k = _keys(keys)
    return (entries.select(*k, F.explode(F.array("src", "dst")).alias(name))
            .distinct())


RANGE_CHUNK = 1 << 20


def declared_range(sizes: DataFrame, keys: Sequence[str] | None = None,
                   size_col: str = "n", name: str = "vertex",
                   chunk: int = RANGE_CHUNK) -> DataFrame:
    """Ids 1..n for every graph row of ``sizes``.

    Large ranges are cut into chunks of ``chunk`` ids that are spread over
    tasks before expansion, so no single task materialises a whole range.
    """
    k = _keys(keys)
    n = F.col(size_col)
    starts = (sizes.where(n >= 1)
              .select(*k, n.alias("_n"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"),
                                           F.floor((n - 1) / chunk).cast("bigint")))
                      .alias("_chunk")))
    starts = starts.repartition(*[F.col(c) for c in k], F.col("_chunk"))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(lo + chunk - 1, F.col("_n"))
    return starts.select(*k, F.explode(F.sequence(lo, hi)).alias(name))


def vertex_set(entries: DataFrame, meta: DataFrame | None = None,
               keys: Sequence[str] | None = None, name: str = "vertex") -> DataFrame:
    """1..n_rows where a size is declared, plus any endpoint outside it;
    otherwise the distinct endpoints."""
    k = _keys(keys)
    ends = endpoints(entries, k, name)
    if meta is None:
        return ends
    sizes = (meta.where(F.col("n_rows").isNotNull())
             .select(*k, F.col("n_rows").alias("n"))
             .join(entries.select(*k).distinct(), k, "left_semi"))
    declared = declared_range(sizes, k, "n", name)
    outside = (ends.join(sizes, k, "left")
               .where(F.col("n").isNull() | (F.col(name) < 1) | (F.col(name) > F.col("n")))
               .select(*k, name))
    return declared.unionByName(outside)


def vertex_numbers(entries: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``vertex`` and its ``number``: 1 to the graph's vertex count in ascending order of id."""
    k = _keys(keys)
    ranked = number_rows(endpoints(entries, k), k, ["vertex"], "_r", start=0)
    return ranked.select(*k, "vertex", (F.col("_r") + 1).cast("bigint").alias("number"))


def renumber(entries: DataFrame, numbers: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``entries`` with both endpoints replaced by their ``vertex_numbers``."""
    k = _keys(keys)
    for end in ("src", "dst"):
        new = numbers.select(*k, F.col("vertex").alias(end), F.col("number").alias("_number"))
        entries = entries.join(new, [*k, end]).withColumn(end, F.col("_number")).drop("_number")
    return entries


def block_of(col) -> "F.Column":
    """Id block of a vertex: floor(id / 1024)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.shiftright(c, 10)


def first_in_window(df: DataFrame, partition: Sequence[str], order) -> DataFrame:
    """Rows ranked first per partition (used only where order is the point)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
