"""Text quality by histogram gradient-boosted trees over document statistics.

Every document is reduced to a short vector of statistics of its whole text.
Trees are fitted on binned statistics: each level is grown from histograms of
gradients. A fitted model is a handful of flat arrays, and scoring walks all
documents of a batch down all trees at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.llm.rows import number_documents
from spanwood.llm.samples import first_by_hash
from spanwood.llm.text_arrays import split_words, texts
from spanwood.session import stage

STATISTICS = ["log_words", "word_length", "word_length_spread", "upper_share", "digit_share", "mark_share",
              "space_share", "wide_share", "distinct_words", "distinct_lines", "log_line_length", "marks_per_word",
              "longest_word_share", "longest_word"]
_KINDS = np.zeros(256, np.int64)  # upper, digit, mark, space, wide, new line
_KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 5
_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3
_KINDS[[32, *range(9, 14)]] = 4


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for part in texts(batch["text"]):
            data, offsets = part.data, part.offsets
            n = len(offsets) - 1
            of = np.repeat(np.arange(n), np.diff(offsets))
            kinds = np.bincount(of * 6 + _KINDS[data], minlength=6 * n).reshape(n, 6)
            words = split_words(data, offsets)
            length, count = (words.end - words.start).astype(float), np.diff(words.first)
            owner = np.repeat(np.arange(n), count)
            some, size = np.maximum(count, 1), np.maximum(np.diff(offsets), 1)
            mean = np.bincount(owner, length, n) / some
            spread = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / some - mean**2, 0))
            longest = np.zeros(n)
            np.maximum.at(longest, owner, length)
            repeats = np.ones((n, 4))
            raw = data.tobytes()
            for i in range(n):
                text = raw[offsets[i]:offsets[i + 1]]
                tokens, lines = text.split(), text.split(b"\n")
                distinct = set(tokens)
                some_word = max(distinct, key=len, default=b"")
                repeats[i] = (len(distinct) / some[i], len(set(lines)) / len(lines), len(text) / len(lines),
                              tokens.count(some_word) / some[i])
            rows.append(np.column_stack([
                np.log1p(count), mean, spread, kinds[:, [1, 2, 3, 4, 5]] / size[:, None], repeats[:, :2],
                np.log1p(repeats[:, 2]), kinds[:, 3] / some, repeats[:, 3], np.log1p(longest)]))
        values = np.concatenate(rows) if rows else np.empty((0, len(STATISTICS)))
        yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(column) for column in values.T)],
                                         names=["id", *STATISTICS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the statistics of each whole text; null counts as empty, which gives zeros and ones."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_statistics, f"id {id_type}, " + ", ".join(f"{name} double" for name in STATISTICS))


class Trees(NamedTuple):
    """Complete binary trees of one depth: node k has children 2k + 1 and 2k + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    value: np.ndarray  # (trees, leaves)
    base: float


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boost logistic-loss trees on at most ``bins`` quantile bins per statistic.

    With one class only, or no rows, every score is that class's smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    inner, n_features = 2**depth - 1, x.shape[1]
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value, base = np.zeros((trees, inner + 1)), float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(feature, threshold, value, base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges, x.T)])
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best_gain, best = np.zeros(width), [(0, bins)] * width
            for f in range(n_features):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                cut = gain[:, :len(edges[f])].argmax(1) if len(edges[f]) else np.zeros(width, int)
                for k in np.flatnonzero(gain[np.arange(width), cut] > best_gain + 1e-9) if len(edges[f]) else ():
                    best_gain[k], best[k] = gain[k, cut[k]], (f, cut[k])
            for k, (f, cut) in enumerate(best):
                feature[t, first + k] = f
                threshold[t, first + k] = edges[f][cut] if cut < bins else np.inf
            split = np.array(best)[node - first]
            node = 2 * node + 1 + (binned[np.arange(len(y)), split[:, 0]] > split[:, 1])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        margin += value[t][leaf]
    return Trees(feature, threshold, value, base)


def score_rows(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row, all rows going down a tree together."""
    margin, rows = np.full(len(x), model.base), np.arange(len(x))
    inner = model.feature.shape[1]
    for feature, threshold, value in zip(model.feature, model.threshold, model.value):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        margin += value[node - inner]
    return 1 / (1 + np.exp(-margin))


def _scored(rows: DataFrame, labels: DataFrame, training_rows: int) -> DataFrame:
    """``rows`` (key, a struct that holds the id, and text) as the fields of the key and a score."""
    found = text_statistics(rows, "key", "text").select("id.*", *STATISTICS)
    found, keys = stage(found, "text-statistics"), found.columns[:-len(STATISTICS)]
    known = labels.where("label in (0, 1)")
    sample = first_by_hash(found.join(known, "id"), known.count(), training_rows).toPandas()
    sample = sample.sort_values(["id", *STATISTICS])
    model = fit_trees(sample[STATISTICS].to_numpy(float), sample["label"].to_numpy(float))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[keys].assign(score=score_rows(model, frame[STATISTICS].to_numpy(float)))

    return found.mapInPandas(score, "".join(f"{key} {found.schema[key].dataType.simpleString()}, " for key in keys)
                             + "score double")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", training_rows: int = 50_000, accept: float = 0.7) -> DataFrame:
    """Quality of every document: id, score from 0 to 1, and predicted (1 from ``accept`` on).

    The trees learn from ``labels`` (id, label 0 or 1; other labels and nulls
    are passed over). At most ``training_rows`` of them are used, those with
    the smallest hash of the id, so the fit is bounded while every document
    is scored. Empty and null texts get a score like any other. Repeated rows
    are scored each; an empty table gives an empty result.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("key"), F.col(text_col).alias("text"))
    scored = _scored(rows, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), training_rows)
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", training_rows: int = 50_000, accept: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose quality score is below ``accept``, each judged by its own text."""
    rows, named = number_documents(docs, id_col, text_col)
    scored = _scored(named.select(F.struct("row", "id").alias("key"), "text"),
                     labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), training_rows)
    return rows.join(scored.where(F.col("score") < accept).select("row"), "row", "left_anti").select("record.*")
