"""Language-model scores of made-up tables whose batches look alike."""

from math import log10

import numpy as np
from pyspark.sql import functions as F

from spanwood.llm.maxent_lm import SHORT_RUN, _add_runs, score_texts


def test_batches_with_equal_ids_keep_their_own_sums(spark):
    rows = [(i % 50, "seen words here" if i < 50 else "seen") for i in range(100)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    found = score_texts(docs, F.lit(False)).collect()
    assert len(found) == 100 and all(row["n_known"] == row["n_tokens"] for row in found)
    for row in found:  # 100 ends, 100 "seen", 50 of each other word
        logs = 2 * log10(101) + (row["n_tokens"] - 2) * log10(51)
        assert abs(row["base_score"] - logs + row["n_tokens"] * log10(300 + 4 + 1)) < 1e-9


def test_context_tells_apart_words_of_one_class(spark):
    rows = [(i, "new york" if i % 2 else "old pork") for i in range(8000)] + [(10_000, "new york"), (10_001, "new pork")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row for row in score_texts(docs, F.col("doc_id") >= 10_000).collect()}
    assert found[10_000]["base_score"] == found[10_001]["base_score"]
    assert found[10_000]["score"] > found[10_001]["score"] + 0.3


def test_chances_of_all_texts_of_one_word_stay_below_one(spark):
    words = [f"w{i}" for i in range(50)]
    rows = [(i, words[i * i % 50]) for i in range(30_000)] + [(100_000 + i, word) for i, word in enumerate(["", "unseen", *words])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") >= 100_000).where("held_out").collect()
    assert 0.5 < sum(10 ** row["score"] for row in found) <= 1


def test_runs_of_any_length_are_added_up():
    lengths = [1, 2, SHORT_RUN, SHORT_RUN + 1, 40, 1]
    first, at = np.cumsum([0, *lengths[:-1]]), np.arange(sum(lengths))[::-1]
    values = np.arange(3 * len(at)).reshape(-1, 3)
    assert (_add_runs(values, at, first) == np.add.reduceat(values[at], first)).all()
