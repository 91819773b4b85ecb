"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, total: int, wanted: int, id_col: str = "id") -> DataFrame:
    """The ``wanted`` rows with the smallest hash of their id, of about ``total`` rows.

    Rows above a hash that lets about twice as many through are passed over
    first, so that a sort sends no more than that from all tasks together.
    """
    mark = F.xxhash64(id_col)
    if total > 2 * wanted:
        rows = rows.where(mark <= -2**63 + 2**64 * 2 * wanted // total)
    return rows.orderBy(mark, id_col).limit(wanted)
