"""The drawn documents equal those of a plain full sort."""

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

from pyspark.sql import functions as F

from spanwood.llm import target_sample
from spanwood.llm.target_sample import cutoff_key, draw_like_target

WORDS = "river Stone école 漢字 a1 under over light x-ray window".split()
TEXTS = [None, "", " ", "one", "ONE two", "z" * 9000] + [
    " ".join(WORDS[(i * k + k * k) % len(WORDS)] for k in range(15 + i % 30)) for i in range(80)]
TEXTS += TEXTS[20:24]  # repeated texts
TARGET = ["river stone under light", "École river", None, ""]
SCHEMA = "doc_id long, text string, id string, score string, row int"


def features(text):
    data = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", data)
    runs = [b" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run) % 10_000 for run in runs]


def expected(texts, target, percent):
    found = [features(text) for text in texts]
    s, t = Counter(f for _, fs in found for f in fs), Counter(f for text in target for f in features(text)[1])
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = {}
    for i, (_, fs) in enumerate(found):
        weight = sum(floor(1000 * log((t[f] + 1) * s_all / ((s[f] + 1) * t_all))) for f in fs)
        noise = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(fs), weight, weight + floor(-1000 * log(-log((noise + 0.5) / 2**32))))
    able = [i for i, (n, _) in enumerate(found) if n >= 20]
    drawn = sorted(able, key=lambda i: (-rows[i][2], i))[:percent * len(able) // 100]
    return {i: (*row, drawn.index(i) + 1 if i in drawn else None) for i, row in rows.items()}


def test_draws_match_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(target_sample, "_PORTION", 40)  # texts are read in several portions
    docs = spark.createDataFrame([(i, text, "clash", "clash", 1) for i, text in enumerate(TEXTS)], SCHEMA).repartition(5)
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    for percent in (0, 5, 40, 100):
        found = {r[0]: tuple(r)[1:] for r in draw_like_target(docs, target, percent=percent).collect()}
        assert found == expected(TEXTS, TARGET, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(None, " ".join(WORDS * 3), None, None, None)], SCHEMA)
    assert draw_like_target(none, none).count() == 0
    row, = draw_like_target(one, none, percent=100).collect()
    assert row["doc_id"] is None and row["rank"] == 1


def test_cutoff_is_exact_down_to_the_last_key(spark):
    keys = spark.range(700).select((F.col("id") * 37 % 11).alias("a"), (F.col("id") * 53 % 701).alias("b")).repartition(6)
    ordered = sorted(tuple(row) for row in keys.collect())
    for wanted in (1, 2, 350, 699, 700):
        assert cutoff_key(keys, wanted, few=1) == ordered[wanted - 1]
    assert cutoff_key(keys, 0) is None
