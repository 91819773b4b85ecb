"""Row numbers, for steps that keep or drop documents whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.session import stage


def number_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``docs`` as (row, record), and as (row, id, text).

    They are written once, so that the numbers are the same whenever they are read.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("record")), "numbered-rows")
    return rows, rows.select("row", F.col("record")[id_col].alias("id"), F.col("record")[text_col].alias("text"))
