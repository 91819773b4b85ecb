"""A training corpus from raw documents, in stages that are each written and read again.

1. quality: documents that the quality classifier rejects go.
2. exact_copies: one of several equal texts stays.
3. near_copies: one document of each group of near copies stays.
4. mixture: small sources are repeated, up to twice, towards the target weights.
5. tokens: what is left is encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.llm.exact_copies import drop_copies
from spanwood.llm.near_copies import drop_near_copies
from spanwood.llm.piece_tokens import encode_documents
from spanwood.llm.quality_trees import drop_poor
from spanwood.llm.source_mix import repeat_documents
from spanwood.session import stage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, taught by the labels table, accepts."""
    return drop_poor(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row for each distinct text."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row for each group that shares 80 % of its five-word shingles."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, some of them twice, so that the sources near their target weights."""
    return repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row."""
    return encode_documents(docs).select("doc_id", "ids", "n_tokens")


STAGES = [
    ("quality", keep_good),
    ("exact_copies", keep_one_of_equals),
    ("near_copies", keep_one_of_similar),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus made from the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"corpus-{name}")
    return docs
