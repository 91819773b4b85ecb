"""Pipeline steps on made-up rows that share an id but not a text."""

from spanwood.llm.near_copies import drop_near_copies
from spanwood.llm.quality_trees import drop_poor
from spanwood.llm.source_mix import repeat_documents

PROSE = "the river ran past the old mill and the children walked home along its quiet bank before supper"


def test_near_copies_leave_other_texts_of_the_same_id(spark):
    near = PROSE.replace("supper", "dinner")
    rows = [(1, PROSE), (2, near), (2, "a text about something else entirely, with words of its own"), (None, "short"), (None, None)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), width=2, percent=80).collect()
    assert len(kept) == 4 and len({PROSE, near} & {row["text"] for row in kept}) == 1


def test_poor_rows_go_without_their_namesakes(spark):
    junk = "$$$ 123 ### !!! 999 @@@ %%% 42"
    rows = [(i, f"{PROSE} {i}" if i % 2 else f"{junk} {i}") for i in range(300)]
    docs = spark.createDataFrame([*rows, (1, junk), (None, junk), (None, PROSE)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2, 300)], "doc_id long, quality int")
    kept = [row["text"] for row in drop_poor(docs, labels).collect()]
    assert len(kept) == 151 and all(text.startswith(PROSE) for text in kept)


def test_a_document_is_repeated_without_its_namesake(spark):
    rows = [(7, "one two three four", "a"), (7, "five six", "b"), (8, None, "b"), (9, "w " * 50, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = repeat_documents(docs)
    assert found.columns == docs.columns
    counts = {row["text"]: row["count"] for row in found.groupBy("text").count().collect()}
    assert set(counts) == {text for _, text, _ in rows} and all(1 <= n <= 2 for n in counts.values()) and counts[None] == 1
