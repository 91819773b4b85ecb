"""Documents drawn by how much they resemble a target collection.

Every run of one to three words of a text is hashed into a bucket. A bucket
is worth the more, the more often the target uses it and the less often the
documents do. A document's weight is the sum over its features, and random
noise from a Gumbel distribution turns the highest scores into a weighted
sample without replacement.

The cutoff is found by selection, not by sorting all documents: each round,
every partition reports the median of what it still has in question, the
weighted median of these medians splits the rest, and at least a quarter of it
is settled for good.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.numbering import number_rows
from spanwood.llm.text_arrays import LOWER
from spanwood.session import stage

BUCKETS = 10_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_OTHER = re.compile(rb"[^0-9a-z\x80-\xff]")
_LOWER = LOWER.tobytes()
_PORTION = 1 << 20


def feature_hashes(text: str) -> Iterator[tuple[int, list[int]]]:
    """Word count and feature hashes of a text, about a megabyte of it at a time.

    A hash of two or three words goes on from the hash of all but the last
    one, so no joined text is built.
    """
    data = text.encode().translate(_LOWER)
    single = double = None
    at = 0
    while at < len(data):
        gap = _OTHER.search(data, at + _PORTION)
        end = gap.start() if gap else len(data)
        words = _WORD.findall(data, at, end)
        at = end
        if not words:
            continue
        ones = list(map(crc32, words))
        following = [b" " + word for word in words]
        twos = [] if single is None else [crc32(following[0], single)]
        twos += map(crc32, following[1:], ones)
        before = ([] if double is None else [double]) + twos
        threes = list(map(crc32, following[len(words) - len(before) + 1:], before))
        single, double = ones[-1], twos[-1] if twos else None
        yield len(words), ones + twos + threes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            for _, hashes in feature_hashes(text.as_py() or ""):
                counts += np.bincount(np.array(hashes, np.int64) % BUCKETS, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, n_words, n_features and weight of every document."""
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((len(batch), 3), np.int64)
            for i, text in enumerate(batch["text"]):
                for n_words, hashes in feature_hashes(text.as_py() or ""):
                    rows[i] += n_words, len(hashes), gains[np.array(hashes, np.int64) % BUCKETS].sum()
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, rows.T.copy())],
                                             names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long")


def _median_of_medians(medians: list[tuple[int, tuple]]) -> tuple:
    """The median that has half of all counted keys on either side of its partition's."""
    medians = sorted(medians, key=lambda entry: entry[1])
    half, seen = sum(n for n, _ in medians) / 2, 0
    for n, key in medians:
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def cutoff_key(keys: DataFrame, wanted: int, few: int = 1000) -> tuple | None:
    """The ``wanted``-th key of ``keys`` in ascending order of all its columns; None if ``wanted`` is 0.

    The columns must not hold nulls and no two rows may be equal. Each round
    reads the keys in question once: every partition counts its keys up to the
    pivot and beyond it and reports the median of both sides, so the driver
    gets a few values from each partition. When less than half of a table is
    still in question, that half is written anew, and so all rounds together
    read a few times the keys. The last ``few`` keys are sorted directly.
    """
    if wanted <= 0:
        return None
    columns = keys.columns
    fields = ", ".join(f"{side}_{name} {kind}" for side in ("low", "high") for name, kind in keys.dtypes)
    order = F.struct(*columns)

    def halves(pivot: tuple | None):
        def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frame = pd.concat(list(frames) or [pd.DataFrame(columns=columns)]).sort_values(columns)
            beyond, level = np.zeros(len(frame), bool), np.ones(len(frame), bool)
            for name, value in zip(columns, pivot or ()):
                column = frame[name].to_numpy()
                beyond |= level & (column > value)
                level &= column == value
            split = int((~beyond).sum())
            sides = [frame.iloc[:split], frame.iloc[split:]]
            row = {"n_low": split, "n_high": len(frame) - split}
            for side, part in zip(("low", "high"), sides):
                middle = part.iloc[(len(part) - 1) // 2] if len(part) else dict.fromkeys(columns)
                row |= {f"{side}_{name}": middle[name] for name in columns}
            if len(frame):
                yield pd.DataFrame([row])
        return report

    def inside(low: tuple | None, high: tuple | None):
        kept = keys
        for bound, test in ((low, order.__gt__), (high, order.__le__)):
            if bound is not None:
                kept = kept.where(test(F.struct(*[F.lit(v).cast(kind).alias(name)
                                                  for v, (name, kind) in zip(bound, keys.dtypes)])))
        return kept

    low = high = pivot = None
    held = left = None
    while True:
        found = inside(low, high).mapInPandas(halves(pivot), f"n_low long, n_high long, {fields}").collect()
        below = sum(row["n_low"] for row in found)
        left = below + sum(row["n_high"] for row in found)
        held = held or left
        if low is None and high is None and wanted > left:
            raise ValueError("fewer keys than wanted")
        if pivot is not None:
            if wanted <= below:
                high, left, side = pivot, below, "low"
            else:
                low, left, side, wanted = pivot, left - below, "high", wanted - below
        else:
            side = "low"
        if left <= few:
            rest = sorted(tuple(row) for row in inside(low, high).collect())
            return rest[wanted - 1]
        pivot = _median_of_medians([(row[f"n_{side}"], tuple(row[f"{side}_{name}"] for name in columns))
                                    for row in found if row[f"n_{side}"]])
        if 2 * left < held:
            keys, held = stage(inside(low, high), "keys-in-question"), left
            low = high = None


def draw_like_target(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document with n_features, weight, score and, if it is drawn, its rank from 1.

    Drawn are ``percent`` in a hundred of the documents with at least
    ``least_words`` words, rounded down: those with the highest scores, equal
    scores by smaller id. Texts are lower-cased in A-Z; a null or empty text
    has no features and weight 0, and an empty target makes all buckets rare.
    Repeated rows take part each. An empty table gives an empty result. Only
    the id and the text of ``docs`` are read, so other columns may have any name.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = weigh(docs, target, id_col, text_col).withColumns(
        {"score": F.col("weight") + F.coalesce(gumbel, F.lit(0)), "row": F.monotonically_increasing_id()})
    scored = stage(scored, "target-scores")
    # Documents without an id come last among equal scores.
    able = scored.where(F.col("n_words") >= least_words)
    key = [(-F.col("score")).alias("lost"), F.col("id").isNull().cast("int").alias("nameless"),
           F.coalesce("id", F.lit("" if dict(scored.dtypes)["id"] == "string" else 0).cast(scored.schema["id"].dataType))
           .alias("id"), F.col("row")]
    last = cutoff_key(able.select(*key), able.count() * percent // 100)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    bound = F.struct(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(last, able.select(*key).dtypes)])
    drawn = (F.col("n_words") >= least_words) & (F.struct(*key) <= bound)
    winners = number_rows(scored.where(drawn), [], [F.desc("score"), F.asc_nulls_last("id"), "row"], "rank")
    return winners.select(*columns, "rank").unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
