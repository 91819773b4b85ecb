"""Jobs of ``(spark, data_dir)`` that apply this package's operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.llm.exact_copies import find_copies
from spanwood.llm.license_notices import scan_notices
from spanwood.llm.maxent_lm import score_texts
from spanwood.llm.near_copies import link_near_copies
from spanwood.llm.piece_tokens import encode_documents
from spanwood.llm.quality_trees import score_quality
from spanwood.llm.repeated_spans import cut_repeats
from spanwood.llm.shuffled_shards import shuffle_into_shards
from spanwood.llm.source_mix import mix_sources, words_taken
from spanwood.llm.target_sample import draw_like_target
from spanwood.llm.token_alignment import align_tokens
from spanwood.llm.toxic_passages import score_toxicity
from spanwood.llm.vector_search import nearest


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, so that one of each stays."""
    return find_copies(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, held_out = _documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    return score_quality(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs, held_out = _documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted",
                         F.size("passages").alias("n_passages"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document in twenty, drawn by its resemblance to the benchmark texts."""
    return draw_like_target(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    return align_tokens(_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    taken = words_taken(*mix_sources(_documents(spark, data_dir)))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, and where it stands."""
    return scan_notices(_documents(spark, data_dir))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable a language model finds each document; a seventh of them is held out of its training."""
    return score_texts(_documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, searched among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to."""
    encoded = encode_documents(_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("text", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return link_near_copies(_documents(spark, data_dir), width=3, percent=85)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return cut_repeats(_documents(spark, data_dir)).drop("kept")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 globally shuffled shards."""
    placed = shuffle_into_shards(_documents(spark, data_dir), 40)
    text = F.coalesce("record.text", F.lit(""))
    return placed.select(
        "record.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
