"""The corpus pipeline over a whole small table."""

import corpus_pipeline


def test_each_distinct_good_text_is_encoded(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    docs = documents
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, sf_small)
        assert docs.columns == documents.columns
    mixed = {row["doc_id"]: row["count"] for row in docs.groupBy("doc_id").count().collect()}
    assert set(mixed.values()) <= {1, 2} and docs.select("text").distinct().count() == len(mixed)
    tokens = corpus_pipeline.run(spark, sf_small).groupBy("doc_id").count().collect()
    assert tokens and {row["doc_id"]: row["count"] for row in tokens} == mixed
