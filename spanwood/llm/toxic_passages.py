"""Toxic passages by maximum-scoring segments over word log-odds.

Each word is worth its log-odds between toxic and clean documents, drawn
towards zero by a Dirichlet prior and by its own uncertainty, less a small
toll that every word pays. A passage is a run of words whose sum can be
enlarged at neither end; one linear scan finds all of them. By extreme-value
statistics, the best passage of a clean text grows with the logarithm of its
length; what a passage scores beyond that is evidence, and the evidence of all
its passages makes the score of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.llm.text_arrays import LOWER, Texts, prefix_codes, shingles, split_words, substring_hashes, texts
from spanwood.session import stage

UNIT = 1000  # word scores are whole thousandths, so that sums are exact
_PLAIN = LOWER.copy()  # all but letters, digits and bytes beyond ASCII separates words
_PLAIN[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 32
_WINDOW = 1 << 20


def _words(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; a very long text is hashed a window at a time."""
    data = _PLAIN[part.data]
    cuts = [0]
    while len(part.offsets) == 2 and len(data) - cuts[-1] > _WINDOW:
        spaces = np.flatnonzero(data[cuts[-1] + _WINDOW:] == 32)
        if not len(spaces):
            break
        cuts.append(cuts[-1] + _WINDOW + int(spaces[0]))
    found = []
    for start, end in zip(cuts, [*cuts[1:], len(data)]):
        window = data[start:end]
        words = split_words(window, part.offsets if len(cuts) == 1 else np.array([0, len(window)]))
        found.append((words.start + start, words.end + start,
                      substring_hashes(prefix_codes(window), words.start, words.end).view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found))


def best_segments(before: list[int], after: list[int]) -> list[tuple[int, int, int]]:
    """All maximal scoring segments: first item, last item and score.

    Item i is positive: it raises the running sum from ``before[i]`` to
    ``after[i]``; negative items only show as a lower ``before``. Each
    candidate remembers the nearest one to its left that starts lower, so the
    scan takes linear time.
    """
    first, last, low, high, left = [], [], [], [], []
    for i, (start, end) in enumerate(zip(before, after)):
        begin = i
        while True:
            j = len(low) - 1
            while j >= 0 and low[j] >= start:
                j = left[j]
            if j < 0 or high[j] >= end:
                break
            begin, start = first[j], low[j]
            for column in (first, last, low, high, left):
                del column[j:]
        for column, value in ((first, begin), (last, i), (low, start), (high, end), (left, j)):
            column.append(value)
    return [(a, b, end - start) for a, b, start, end in zip(first, last, low, high)]


class Lexicon(NamedTuple):
    """Scores of the telling words and what their sums look like in clean texts."""

    codes: np.ndarray  # sorted word hashes
    scores: np.ndarray  # thousandths, the toll already taken off
    toll: int  # what every other word costs
    decay: float  # chance runs of score s are as rare as exp(-decay * s)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text, and a sketch that most near copies share: its least shingle hash."""
    for batch in batches:
        sketch, terms = [], []
        for part in texts(batch["text"]):
            start, _, codes = _words(part)
            first = np.searchsorted(start, part.offsets)
            owner, joined = shingles(part, 3)
            least = np.full(len(part.offsets) - 1, 2**64 - 1, np.uint64)
            np.minimum.at(least, owner, joined)
            sketch.append(least.view(np.int64))
            terms += [np.unique(codes[a:b]) for a, b in zip(first[:-1], first[1:])]
        offsets = np.cumsum([0, *map(len, terms)])
        values = np.concatenate(terms) if terms else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["label"], pa.array(np.concatenate(sketch) if sketch else np.empty(0, np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))], names=["id", "label", "sketch", "terms"])


def choose_teachers(docs: DataFrame, labels: DataFrame, training_rows: int = 50_000) -> DataFrame:
    """Labelled documents to learn from (id, label, terms): ``docs`` (id, text), ``labels`` (id, label 0 or 1).

    About ``training_rows`` labels are used, chosen by a hash of their id, which
    bounds what is sent to all tasks whatever the number of documents. Near
    copies with the same label count as one, so that a large group of them
    cannot make its words, or texts without toxic words, look toxic.
    """
    bound = max(labels.count(), training_rows)
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(bound)) < training_rows)
    kind = docs.schema["id"].dataType.simpleString()
    seen = docs.join(F.broadcast(chosen), "id").select("id", "label", "text").mapInArrow(
        _terms, f"id {kind}, label int, sketch long, terms array<long>")
    return stage(seen.groupBy("label", "sketch").agg(F.min("id").alias("id"), F.min_by("terms", "id").alias("terms")), "teachers")


def learn_lexicon(teachers: DataFrame, toll: float = 0.1, most_terms: int = 50_000, certainty: float = 2.0) -> Lexicon:
    """Word scores from the documents of ``choose_teachers``.

    The prior is worth as many words as the smaller class has; a score is the
    log-odds less ``certainty`` standard deviations, or zero. At most
    ``most_terms`` words are kept, the strongest ones.
    """
    counts = teachers.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    counts = stage(counts, "word-counts")
    n_toxic, n_clean = (float(n or 0) for n in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    prior = max(min(n_toxic, n_clean), 1.0)
    alpha = prior * (F.col("toxic") + F.col("clean")) / max(n_toxic + n_clean, 1.0)
    toxic, clean = F.col("toxic") + alpha, F.col("clean") + alpha
    odds = F.log(toxic / (n_toxic + prior - toxic)) - F.log(clean / (n_clean + prior - clean))
    sure = F.signum(odds) * F.greatest(F.abs(odds) - certainty * F.sqrt(1 / toxic + 1 / clean), F.lit(0.0))
    telling = counts.select("term", sure.alias("score"), (clean / (n_clean + prior)).alias("share"))
    telling = telling.where("abs(score) >= 0.001").orderBy(F.desc(F.abs("score")), "term").limit(most_terms).toPandas()
    telling = telling.sort_values("term")
    scores = telling["score"].to_numpy(float) - toll
    share = telling["share"].to_numpy(float)
    low, high = 0.0, 1.0
    surplus = lambda d: (share * np.expm1(d * scores)).sum() + (1 - share.sum()) * np.expm1(-d * toll)
    while high < 64 and surplus(high) < 0:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if surplus(middle) < 0 else (low, middle)
    return Lexicon(telling["term"].to_numpy(np.int64), np.rint(UNIT * scores).astype(np.int64), round(UNIT * toll), high)


def find_passages(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``id``, n_words and ``passages`` of each text (id, text), in order: start, length, score and the passage itself.

    ``start`` and ``length`` count characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, scores, toll, _ = shared.value
        for batch in batches:
            count, passages = [], []
            for part in texts(batch["text"]):
                start, end, found = _words(part)
                place = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
                worth = np.where(codes[place] == found, scores[place], -toll) if len(codes) else np.full(len(found), -toll)
                sums = np.concatenate([[0], np.cumsum(worth)])
                first = np.searchsorted(start, part.offsets)
                count.append(np.diff(first))
                gains = np.flatnonzero(worth > 0)
                bounds = np.searchsorted(gains, first)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    mine, spans = gains[a:b], []
                    for left, right, score in best_segments(sums[mine].tolist(), sums[mine + 1].tolist()):
                        opening, at, to = part.offsets[i], start[mine[left]], end[mine[right]]
                        text = part.data[at:to].tobytes().decode()
                        before = int(np.count_nonzero((part.data[opening:at] & 0xC0) != 0x80))
                        spans.append({"start": before, "length": len(text), "score": score / UNIT, "text": text})
                    passages.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.concatenate(count) if count else np.empty(0, np.int64)),
                 pa.array(passages, pa.list_(_PASSAGE))], names=["id", "n_words", "passages"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        search, f"id {kind}, n_words long, passages array<struct<start: long, length: long, score: double, text: string>>")


_PASSAGE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64()), ("text", pa.string())])


def _fit_link(sample: pd.DataFrame) -> tuple[float, float]:
    """Intercept and slope of a logistic curve from evidence to label."""
    x = np.column_stack([np.ones(len(sample)), sample["evidence"].to_numpy(float)])
    y, weights = sample["label"].to_numpy(float), np.array([-2.0, 1.0])
    start, hold = weights.copy(), np.array([0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - hold * (weights - start)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), slope)
    return float(weights[0]), float(max(weights[1], 1e-6))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", training_rows: int = 50_000, accept: float = 0.3) -> DataFrame:
    """Toxicity of every document: id, score from 0 to 1, predicted (1 from ``accept`` on) and its passages.

    Words and the final scale are learned from at most about ``training_rows``
    rows of ``labels`` (id, label 0 or 1; others and nulls are passed over);
    every whole text is searched. A passage counts by how far it exceeds what
    clean texts of the same length reach by chance. Texts that are null, empty
    or without a toxic word have no evidence and get the lowest score. Without
    usable labels all documents do. Repeated rows are scored each; an empty
    table gives an empty result. Only the id and text of ``docs`` are read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)")
    teachers = choose_teachers(rows, known, training_rows)
    lexicon = learn_lexicon(teachers)
    found = stage(find_passages(rows, lexicon), "passages")
    best = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    clean = found.join(F.broadcast(teachers.where("label = 0").select("id")), "id").agg(
        F.count(F.lit(1)), F.sum(F.col("n_words") * F.exp(-lexicon.decay * best))).first()
    rarity = float(np.log((clean[0] + 1) / ((clean[1] or 0.0) + 1)))
    chance = rarity + F.log(F.greatest("n_words", F.lit(1)))
    beyond = F.transform("passages", lambda p: F.greatest(lexicon.decay * p["score"] - F.greatest(chance, F.lit(0.0)), F.lit(0.0)))
    evidence = F.log1p(F.aggregate(beyond, F.lit(0.0), lambda a, b: a + b))
    found = found.withColumn("evidence", evidence)
    base, slope = _fit_link(found.join(F.broadcast(teachers.select("id", "label")), "id").select("evidence", "label").toPandas())
    score = 1 / (1 + F.exp(-(base + slope * F.col("evidence"))))
    return found.select(F.col("id").alias(id_col), score.alias("score"), (score >= accept).cast("int").alias("predicted"),
                        "n_words", "passages")
