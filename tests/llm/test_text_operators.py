"""Operators on whole texts, compared with plain Python on small made-up rows."""

import hashlib
import re
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from spanwood.llm.exact_copies import drop_copies, find_copies, split_directory
from spanwood.llm.license_notices import TEMPLATES, align, scan_notices
from spanwood.llm.maxent_lm import score_texts
from spanwood.llm.near_copies import link_near_copies
from spanwood.llm.piece_tokens import encode_documents, encoding_differences
from spanwood.llm.quality_trees import score_quality
from spanwood.llm.repeated_spans import cut_repeats
from spanwood.llm.shuffled_shards import shuffle_into_shards
from spanwood.llm.source_mix import allot, mix_sources, words_taken

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i * i % 97} turns{i}" for i in range(120))
ODD = [None, "", " ", "one", "One", "two words", "É école", "é école", "long " * 5000, BASE, BASE, BASE.upper(),
       BASE.replace("turns7 ", "x "), "before " + BASE[200:900] + " after", "aaaa" * 40, "tab\tand\nline\x00end"]
SCHEMA = "doc_id long, text string, source string, id string, bucket int, slot string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else "a" if i % 2 else "b", "clash", 1, None) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def lower(text):
    return (text or "").encode().lower()


def test_exact_copies_keep_the_largest_id(docs, empty):
    found = by_id(find_copies(docs, bucket_entries=2))
    groups = {}
    for i, text in enumerate(ODD):
        groups.setdefault(lower(text), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert found[i]["text_sha256"] == hashlib.sha256(text).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert find_copies(empty).count() == 0


def test_directory_doubles_until_buckets_fit():
    slots = split_directory({0: 9, 1: 1, 2: 1, 3: 1}, 2, 5)
    assert [bucket for _, bucket, _ in slots] == [0, 1, 2, 2] and slots[0][2] == 2
    assert split_directory({}, 0, 5) == [(0, 0, 0)]


def test_near_copies_match_brute_force(docs, empty):
    sets = []
    for text in ODD:
        words = WORD.findall(lower(text).decode())
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, bool(words)))})
    root = list(range(len(ODD)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = by_id(link_near_copies(docs, width=3, percent=85))
    assert [found[i]["component_id"] for i in range(len(ODD))] == root
    assert [found[i]["n_shingles"] for i in range(len(ODD))] == [len(s) for s in sets]
    assert link_near_copies(empty).count() == 0


def test_crowded_groups_are_linked_through_their_members(spark):
    def text(step):  # neighbours in the chain are near copies, its ends are not
        return " ".join(f"w{i}" if i >= step * 4 else f"new{i}" for i in range(400))

    docs = spark.createDataFrame([(i, text(i)) for i in range(45)], "doc_id long, text string")
    assert {row["component_id"] for row in link_near_copies(docs, width=3, percent=85).collect()} == {0}


def test_repeated_spans_match_brute_force(docs, empty):
    first, found = {}, by_id(cut_repeats(docs))
    for i, text in enumerate(ODD):
        data = (text or "").encode()
        cut = [False] * len(data)
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                cut[at:at + 50] = [True] * 50
        rest = bytes(b for b, gone in zip(data, cut) if not gone)
        spans = sum(gone and not before for gone, before in zip(cut, [False, *cut]))
        assert (found[i]["n_removed"], found[i]["n_spans"], bytes(found[i]["kept"])) == (sum(cut), spans, rest)
    assert cut_repeats(empty).count() == 0


def test_shards_hold_every_row_once(docs, empty):
    placed = shuffle_into_shards(docs, 3, bucket_bytes=2000).select("record.doc_id", "shard", "slot").collect()
    assert sorted(row["doc_id"] for row in placed) == list(range(len(ODD)))
    sizes = Counter(row["shard"] for row in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in placed} == {(s, i) for s in sizes for i in range(sizes[s])}
    assert shuffle_into_shards(empty, 3).count() == 0


def test_mixture_meets_its_targets(docs, empty):
    taken = words_taken(*mix_sources(docs, block_words=16)).collect()
    for target in {row["target"] for row in taken}:
        assert abs(sum(row["taken"] for row in taken if row["target"] == target) - target) <= 1
    assert all(row["taken"] <= 2 * row["size"] for row in taken) and len(taken) == len(ODD)
    assert allot([10, 100, 100], [3, 1, 2], 315) == pytest.approx([20, 295 / 3, 590 / 3])
    assert words_taken(*mix_sources(empty)).count() == 0


def test_likelihood_base_is_exact_and_model_beats_it(spark, docs, empty):
    held = F.col("doc_id") % 3 == 1
    found = by_id(score_texts(docs, held))
    tokens = [[*WORD.findall(lower(text).decode()), None] for text in ODD]
    count = Counter(token for i, words in enumerate(tokens) if i % 3 != 1 for token in words)
    total = sum(count.values())
    for i, words in enumerate(tokens):
        base = sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_tokens"] == len(words)
        assert found[i]["n_known"] == sum(count[w] > 0 for w in words) and found[i]["score"] < 0
    pattern = spark.createDataFrame([(i, "red ends blue starts " * 200) for i in range(40)], "doc_id long, text string")
    row = score_texts(pattern, held).where("held_out").first()
    assert row["score"] > 0.8 * row["base_score"]
    assert score_texts(empty, held).count() == 0


def test_quality_is_learned(spark, docs, empty):
    good = [(i, f"Plain words follow each other here, number {i}.", 1) for i in range(0, 80, 2)]
    poor = [(i, "BUY!!! NOW!!! " * (i % 7 + 2), 0) for i in range(1, 80, 2)]
    rows = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    scored = score_quality(rows, rows.where("doc_id < 60").select("doc_id", "quality")).join(rows, "doc_id")
    assert scored.where("doc_id >= 60 and predicted != quality").count() == 0
    assert score_quality(docs, rows).where("score between 0 and 1").count() == len(ODD)
    assert score_quality(empty, rows).count() == 0


def test_pieces_decode_to_the_text_and_match_the_other_library(docs, empty):
    found = by_id(encode_documents(docs))
    assert all(found[i]["text"] == (text or "") for i, text in enumerate(ODD))
    assert encoding_differences(docs).count() == 0
    assert encode_documents(empty).count() == 0


def test_notices_are_found_where_they_stand(spark, docs, empty):
    text = f"Some text. {TEMPLATES['MIT']}. {TEMPLATES['MIT']}. The version of the work.\n{TEMPLATES['GPL-3.0'].upper()}."
    found = scan_notices(spark.createDataFrame([(1, text), (2, "The license of the software")], "doc_id long, text string")).collect()
    assert [text[row["start"]:row["end"]].lower() for row in found] == [
        TEMPLATES["MIT"].lower(), TEMPLATES["MIT"].lower(), TEMPLATES["GPL-3.0"].lower()]
    assert align("x a b q c".split(), "a b z c".split()) == [(1, 0), (2, 1), (4, 3)]
    assert scan_notices(docs).count() == scan_notices(empty).count() == 0
