"""A common phrase amid different words, in made-up texts."""

import hashlib
from collections import Counter

from spanwood.llm import repeated_spans


def test_a_phrase_amid_different_words_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BUSY_STRETCHES", 64, raising=False)
    phrase = " a common phrase of more than fifty bytes, seen everywhere "
    rows = [(i, hashlib.sha256(b"%d" % i).hexdigest() + phrase + hashlib.sha256(b"-%d" % i).hexdigest()) for i in range(2000)]
    crowded, answer = spark.sparkContext.accumulator(0), repeated_spans._answer

    def watched(length):
        def count(batches):
            for batch in batches:
                different = {*zip(batch["lead"].to_pylist(), batch["bytes"].to_pylist())}
                crowded.add(sum(n > 1000 for n in Counter(lead for lead, _ in different).values()))
                yield batch
        return lambda batches: answer(length)(count(batches))

    monkeypatch.setattr(repeated_spans, "_answer", watched)
    found = {row["doc_id"]: row for row in repeated_spans.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert crowded.value == 0  # leads with many different stretches
    assert found[0]["n_removed"] == 0 and all(found[i]["n_removed"] >= len(phrase) for i in range(1, 2000))
