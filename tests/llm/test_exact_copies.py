"""Copies among made-up rows whose ids repeat or are missing."""

from spanwood.llm.exact_copies import build_index, drop_copies, find_copies


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(5, "A"), (5, "B"), (6, "A"), (7, "C"), (7, "C"), (None, "D"), (None, "D"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((row["text"], row["doc_id"]) for row in drop_copies(docs).collect())
    assert kept == [("A", 6), ("B", 5), ("C", 7), ("D", None)]
    found = find_copies(docs).collect()
    assert len(found) == len(rows) and sum(row["kept"] for row in found) == 4


def test_texts_behind_one_key_are_chained_and_told_apart(spark):
    rows = [(i, f"Text {i % 40}") for i in range(200)] + [(None, "text 3"), (900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = find_copies(docs, bucket_entries=4, key_bits=2).collect()
    want = {i: (160 + i % 40, 6 if i % 40 == 3 else 5) for i in range(200)}
    want |= {None: (163, 6), 900: (901, 2), 901: (901, 2)}
    assert {row["doc_id"]: (row["keep_id"], row["group_size"]) for row in found} == want and len(found) == len(rows)
    assert sorted(row["doc_id"] for row in found if row["kept"]) == [*range(160, 200), 901]
    index = build_index(docs.selectExpr("monotonically_increasing_id() row", "doc_id id", "text"), 4, 2).where("keep is not null")
    assert index.count() == 41 and index.select("key").distinct().count() <= 4
