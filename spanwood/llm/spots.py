"""Bit tables of fixed size that let tasks pass over rows before a shuffle.

A table marks the places of many keys. A key whose place is free is surely
not among them; one whose place is taken may be, so an exact step must
follow. With very many keys the table lets more rows through, never fewer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPOT_BITS, PIECE_BITS = 26, 12
ID_SPOT = f"shiftrightunsigned(xxhash64(id), {64 - SPOT_BITS})"


def _fill(frame: pd.DataFrame) -> pd.DataFrame:
    words = np.zeros(1 << PIECE_BITS, np.int64)
    words[frame["word"].to_numpy(np.int64) % len(words)] = frame["bits"].to_numpy(np.int64)
    return pd.DataFrame({"piece": frame["piece"].iloc[:1], "words": [words.tobytes()]})


def mark_spots(spots: DataFrame) -> Broadcast:
    """The table of a column ``spot`` of whole numbers below 2 ** SPOT_BITS."""
    bit = F.expr("shiftleft(1L, cast(spot % 64 as int))")
    words = spots.groupBy(F.shiftright("spot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    pieces = words.withColumn("piece", F.shiftright("word", PIECE_BITS)).groupBy("piece")
    pieces = pieces.applyInPandas(_fill, "piece long, words binary")
    table = np.zeros((1 << SPOT_BITS - 6 - PIECE_BITS, 1 << PIECE_BITS), np.int64)
    for row in pieces.collect():  # as many at most as the table has pieces
        table[row["piece"]] = np.frombuffer(row["words"], np.int64)
    return spots.sparkSession.sparkContext.broadcast(table.ravel())


def is_marked(table: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """Which of ``spots`` are taken."""
    spots = spots.astype(np.int64)
    return (table[spots >> 6] >> (spots & 63) & 1).astype(bool)
