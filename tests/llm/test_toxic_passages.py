"""Toxic passages on made-up texts with mild insults."""

import random

from spanwood.llm.toxic_passages import best_segments, choose_teachers, find_passages, learn_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, id string, label int, score string"
PLAIN = [f"w{i}" for i in range(300)]
RUDE = ["idiot", "clown", "loser"]


def corpus(spark, n=400, seed=1):
    """Every fifth text has three insults close together."""
    pick, rows, labels = random.Random(seed), [], []
    for i in range(n):
        words = [pick.choice(PLAIN) for _ in range(pick.randint(20, 120))]
        if i % 5 == 0:
            at = pick.randrange(len(words))
            words[at:at] = [pick.choice(RUDE).upper() + "!", "you", pick.choice(RUDE), pick.choice(RUDE)]
        rows.append((i, " ".join(words), "clash", 7, "clash"))
        labels.append((i, int(i % 5 == 0)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_segments_match_brute_force():
    pick = random.Random(3)

    def split(values, offset=0):
        """The best run, then the same to its left and right."""
        runs = [(sum(values[a:b]), a - b, a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
        score, _, a, b = max(runs, default=(0, 0, 0, 0), key=lambda run: (run[0], run[1]))
        if score <= 0:
            return []
        return split(values[:a], offset) + [(offset + a, offset + b - 1, score)] + split(values[b:], offset + b)

    for _ in range(300):
        values = [pick.choice([-7, -5, -3, -1, 2, 4, 9]) * 1000 + pick.randint(0, 99) for _ in range(pick.randint(0, 14))]
        sums = [sum(values[:i]) for i in range(len(values) + 1)]
        gains = [i for i, value in enumerate(values) if value > 0]
        found = best_segments([sums[i] for i in gains], [sums[i + 1] for i in gains])
        assert [(gains[a], gains[b], score) for a, b, score in found] == split(values)


def test_held_out_texts_are_told_apart(spark):
    docs, labels = corpus(spark)
    found = {row["doc_id"]: row for row in score_toxicity(docs, labels.where("doc_id % 4 != 2")).collect()}
    held_out = [i for i in found if i % 4 == 2]
    assert len(found) == 400 and all(found[i]["predicted"] == (i % 5 == 0) for i in held_out)
    assert min(found[i]["score"] for i in held_out if i % 5 == 0) > max(found[i]["score"] for i in held_out if i % 5)


def test_passages_are_where_the_text_has_them(spark):
    docs, labels = corpus(spark)
    lexicon = learn_lexicon(choose_teachers(docs.selectExpr("doc_id id", "text"), labels.selectExpr("doc_id id", "toxic label")))
    long = "été " * 400_000 + "Idiot, you CLOWN" + " été" * 10
    rows = spark.createDataFrame([(1, long), (2, "x idiot"), (3, None), (4, "")], "id long, text string")
    found = {row["id"]: row for row in find_passages(rows, lexicon).collect()}
    passage, = found[1]["passages"]
    assert long[passage["start"]:passage["start"] + passage["length"]] == passage["text"] == "Idiot, you CLOWN"
    assert found[1]["n_words"] == 400_013 and found[2]["passages"][0]["start"] == 2
    assert found[3]["passages"] == found[4]["passages"] == []


def test_copies_do_not_make_their_words_toxic(spark):
    docs, labels = corpus(spark)
    # One wrongly labelled text stands 200 times.
    copies = spark.createDataFrame([(1000 + i, "harmless words about w1 gardens and rivers", "", 0, "") for i in range(200)], SCHEMA)
    wrong = spark.createDataFrame([(1000 + i, 1) for i in range(200)], labels.schema)
    found = score_toxicity(docs.unionByName(copies), labels.unionByName(wrong)).where("doc_id >= 1000 and predicted = 1")
    assert found.count() == 0


def test_odd_rows_and_missing_labels(spark):
    docs, labels = corpus(spark)
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "", 0, ""), (-2, " ", "", 0, ""), (-2, " ", "", 0, "")], SCHEMA)
    scored = score_toxicity(docs.unionByName(odd), labels).where("doc_id < 0 or doc_id is null").collect()
    assert len(scored) == 4 and all(0 <= row["score"] < 0.3 for row in scored)
    none = labels.where("toxic = 2")
    assert {row["predicted"] for row in score_toxicity(docs, none).collect()} == {0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
