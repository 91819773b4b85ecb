"""Mix text sources to target weights with a low-discrepancy schedule.

Every source's documents form one stream of words in a seeded random order,
repeated when the source is wanted more than once, and cut into blocks of
equal length. Slot ``i`` of the mixture takes the golden-ratio point
``frac(i * phi)`` and maps it through the cumulative source weights; the
slots of a source are ranked, and slot rank ``r`` takes block ``r``. Every
stretch of the mixture then holds the sources in nearly their target shares.

Ranks and stream positions are running totals over segments of a source, so
one source with a third of all rows spreads over many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.llm.rows import number_documents
from spanwood.session import stage

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (5 ** 0.5 - 1) / 2
SEGMENT_SLOTS = 65_536
STREAM_SEGMENTS = 1024


def allot(sizes: list[int], weights: list[float], total: float, least: float = 0.0, most: float = 2.0) -> list[float]:
    """Words to take of each source: ``total`` shared by weight.

    Each source gets its weight times a common unit, but at least ``least``
    and at most ``most`` times its size. The unit is such that the targets
    add up to ``total``, as far as these bounds allow.
    """
    def held(unit: float) -> list[float]:
        return [min(max(unit * weight, least * size), most * size) for size, weight in zip(sizes, weights)]

    # between two units at which a source meets a bound, the targets grow evenly
    turns = sorted(bound * size / weight for size, weight in zip(sizes, weights) if weight for bound in (least, most))
    at = bisect_right(turns, total, key=lambda unit: sum(held(unit)))
    if at in (0, len(turns)):
        return held(turns[-1] if at else 0)
    low, high = held(turns[at - 1]), held(turns[at])
    part = (total - sum(low)) / (sum(high) - sum(low))
    return [a + part * (b - a) for a, b in zip(low, high)]


def _running(rows: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the source."""
    keys = ["source_no", "segment"]
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("sum"))
    carry = F.sum("sum").over(Window.partitionBy("source_no").orderBy("segment").rowsBetween(*earlier))
    carried = totals.select(*keys, F.coalesce(carry, F.lit(0)).alias("carry"))
    inside = F.sum(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier))
    rows = rows.withColumn(out, F.coalesce(inside, F.lit(0)))
    return rows.join(carried, keys).withColumn(out, F.col(out) + F.col("carry")).drop("carry")


def _schedule(sources: DataFrame, targets: list[float], slots: int) -> DataFrame:
    """One row per slot of the mixture: slot, source_no and the slot's rank."""
    bounds = np.cumsum(targets) / max(sum(targets), 1)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["id"].to_numpy() * GOLDEN % 1 * bounds[-1]
            yield pd.DataFrame({"slot": frame["id"], "source_no": np.searchsorted(bounds, points, side="right")})

    placed = sources.sparkSession.range(slots).mapInPandas(place, "slot long, source_no int")
    # a source too small for the schedule to hit still gets one slot
    middles = [int(slots * (bounds[i] - targets[i] / 2 / sum(targets))) for i in range(len(targets))] if slots else []
    small = sources.where("target > 0").join(placed.select("source_no").distinct(), "source_no", "left_anti")
    added = small.select(F.element_at(F.lit(middles or [0]), F.col("source_no") + 1).cast("long").alias("slot"), "source_no")
    placed = placed.union(added).withColumns({"segment": F.floor(F.col("slot") / SEGMENT_SLOTS), "one": F.lit(1)})
    return _running(placed, ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, least: float = 0.0,
                most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = 512, seed: int = 29) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the mixture.

    Sources in code-point order, null last, get ``weights`` in turn. The
    mixture has ``share`` times the words of ``docs``; no source gives less
    than ``least`` or more than ``most`` times its words. The first frame has
    row (a number for each input row), id, size, source_size and target; the
    second one row per piece of a document in the mixture: slot, row,
    first_word and n_words. A document without words, or of a null text, has
    size 0 and no pieces. Repeated rows are documents of their own. The
    number of sources must fit on the driver; rows of a source need not.
    """
    sized = stage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row["size"] for row in found]
    targets = allot(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), least, most)
    wanted = [round(target) for target in targets]
    slots = -(-sum(wanted) // block_words)
    sources = sized.sparkSession.createDataFrame(
        [(i, row["source"], row["size"], targets[i], wanted[i]) for i, row in enumerate(found)],
        "source_no int, source string, source_size long, target double, wanted long")
    schedule = stage(_schedule(sources, targets, slots), "mix-slots")
    blocks = schedule.groupBy("source_no").agg(F.count(F.lit(1)).alias("n"))
    sources = sources.join(blocks, "source_no", "left").withColumn("block", F.ceil(F.col("wanted") / F.col("n")))

    mark = F.xxhash64(F.lit(seed), "id")
    known = sized.withColumnRenamed("source", "own").join(sources, F.col("own").eqNullSafe(F.col("source")))
    stream = _running(known.withColumns({"mark": mark, "segment": F.pmod(mark, F.lit(STREAM_SEGMENTS))}),
                      ["mark", "row"], "size", "start")
    passes = F.sequence(F.lit(0), F.ceil(F.col("wanted") / F.col("source_size")) - 1)
    taken = (stream.where("size > 0 and wanted > 0").withColumn("pass", F.explode(passes))
             .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
             .withColumn("end", F.least(F.col("start") + F.col("size"), "wanted")).where("start < end"))
    pieces = taken.withColumn("rank", F.explode(F.expr("sequence(start div block, (end - 1) div block)")))
    first = F.greatest("start", F.col("rank") * F.col("block"))
    pieces = pieces.withColumns({"first_word": first - F.col("start"),
                                 "n_words": F.least("end", (F.col("rank") + 1) * F.col("block")) - first})
    mixture = pieces.join(schedule, ["source_no", "rank"]).select("slot", "row", "id", "first_word", "n_words")
    return known.select("row", "id", "size", "source_size", "target"), mixture


def words_taken(documents: DataFrame, mixture: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: the words that the mixture takes of each, repeats counted."""
    taken = mixture.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     **options) -> DataFrame:
    """``docs`` with each row as often as the mixture takes its first word.

    Every source is passed over once at least, so no document is lost;
    documents without words stay as they are. Rows that share an id are
    documents of their own.
    """
    rows, _ = number_documents(docs, id_col, text_col)
    named = rows.select(F.col("row").alias("id"), F.col("record")[text_col].alias("text"),
                        F.col("record")[source_col].alias("source"))
    _, mixture = mix_sources(named, least=1.0, id_col="id", **options)
    times = mixture.where("first_word = 0").groupBy(F.col("id").alias("row")).count().where("count > 1")
    copies = F.explode(F.expr("sequence(1, coalesce(count, 1))"))
    return rows.join(times, "row", "left").select("record", copies.alias("copy")).select("record.*")
