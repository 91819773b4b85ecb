"""Language-model scores from a hashed maximum-entropy model.

A token is predicted in three steps: its class, which comes from the ending
of the word; its group within the class; and the word within the group. Class
and group are each predicted by a softmax over hashed features of the words
before: the last word, the last two words, and the word before the last with a
gap. The last step is the word's share of its group, in which all words unseen
in training count as one word seen once. Tasks update the weights by gradient
steps on their documents, and the updates are averaged.

Word counts never meet in one place: tasks own ranges of word hashes, add up
the counts of their range and send each batch of documents its share of the
log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.llm.text_arrays import LOWER, mix, prefix_codes, split_words, substring_hashes, texts
from spanwood.session import stage

CLASSES, FEATURE_ROWS, FEATURES = 32, 8192, 3  # each class has as many groups as there are classes
GROUPS = CLASSES * CLASSES
END = np.uint64(0)  # code and class of the end of a text; it is alone in its class
STEP_CHOICES = 4096
SHORT_RUN = 6  # rows of the weight table that are this often in a step are added up together
RANGE_BYTES = 48 << 20  # of text for each range of word hashes
WEIGHT_PARTS = 64
TASKS_AVERAGED = 1024  # by one task at a time


class Tokens(NamedTuple):
    """Tokens of several texts in order, each text closed by an end, and the choices that lead to them.

    A choice is that of a token's class or, except for ends, that of its group.
    """

    owner: np.ndarray  # text number
    code: np.ndarray  # the lowest bits are the class, the next ones the group
    chooser: np.ndarray  # token number of each choice
    chosen: np.ndarray
    features: np.ndarray  # (choices, FEATURES + 1) rows of the weight table; the last has no context


def _tokens(part) -> Tokens:
    data = LOWER[part.data]
    words = split_words(data, part.offsets)
    n = len(part.offsets) - 1
    ending = data[words.end - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(words.end - 2, words.start)]
    kind = np.uint64(1) + mix(ending) % np.uint64(CLASSES - 1)
    codes = substring_hashes(prefix_codes(data), words.start, words.end) >> np.uint64(12)
    codes = codes // np.uint64(CLASSES) * np.uint64(CLASSES) + kind
    codes = np.insert(codes, words.first[1:], END)
    owner = np.repeat(np.arange(n), np.diff(words.first) + 1)
    last = np.r_[END, codes[:-1]]  # the end of the text before stands for this text's beginning
    gap = np.r_[END, last[:-1]]
    gap = np.where(last == END, END, gap)
    keys = np.column_stack([mix(last), mix(last * np.uint64(3) + mix(gap)), mix(gap + np.uint64(7))])
    kind = codes % np.uint64(CLASSES)
    inner = np.flatnonzero(codes != END)
    keys = np.concatenate([keys, mix(keys[inner] + kind[inner, None])])
    rows = (keys % np.uint64(FEATURE_ROWS)).astype(np.int64) + np.arange(FEATURES) * FEATURE_ROWS
    alone = FEATURES * FEATURE_ROWS + np.r_[np.zeros(len(codes), np.int64), kind[inner].astype(np.int64)]
    chosen = np.r_[kind, codes[inner] // np.uint64(CLASSES) % np.uint64(CLASSES)].astype(np.int64)
    return Tokens(owner, codes, np.r_[np.arange(len(codes)), inner], chosen, np.column_stack([rows, alone]))


def _chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    margin = weights.take(features[:, 0], 0)
    for i in range(1, FEATURES + 1):
        margin += weights.take(features[:, i], 0)
    margin -= margin.max(1, keepdims=True)
    np.exp(margin, out=margin)
    margin /= margin.sum(1, keepdims=True)
    return margin


def _take_steps(weights: np.ndarray, past: np.ndarray, tokens: Tokens, rate: float) -> None:
    """Adaptive gradient steps over the choices, in place."""
    for low in range(0, len(tokens.chosen), STEP_CHOICES):
        features, chosen = tokens.features[low:low + STEP_CHOICES], tokens.chosen[low:low + STEP_CHOICES]
        slope = _chances(weights, features)
        slope[np.arange(len(chosen)), chosen] -= 1
        order = np.argsort(features, axis=None)
        rows = features.ravel()[order]
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        total, rows = _add_runs(slope, order // (FEATURES + 1), first), rows[first]
        seen = past.take(rows, 0)
        seen += total**2
        past[rows] = seen
        seen += 1
        total *= rate
        total /= np.sqrt(seen, out=seen)
        weights[rows] = weights.take(rows, 0) - total


def _add_runs(values: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows ``at`` of ``values``, from each place in ``first`` to the next.

    Most runs are short: their rows are added place by place, and only long runs one by one.
    """
    total, length = values.take(at[first], 0), np.diff(np.r_[first, len(at)])
    short = np.flatnonzero((length > 1) & (length <= SHORT_RUN))
    rest = values.take(at[first[short] + 1], 0)
    for place in range(2, SHORT_RUN):
        longer = np.flatnonzero(length[short] > place)
        rest[longer] += values.take(at[first[short[longer]] + place], 0)
    total[short] += rest
    for run in np.flatnonzero(length > SHORT_RUN):
        total[run] = np.add.reduceat(values.take(at[first[run]:first[run] + length[run]], 0), [0])[0]
    return total


def _log_chances(weights: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Log10 probability of every choice."""
    found = np.empty(len(tokens.chosen))
    for low in range(0, len(found), STEP_CHOICES):
        chosen = tokens.chosen[low:low + STEP_CHOICES]
        chances = _chances(weights, tokens.features[low:low + STEP_CHOICES])
        found[low:low + STEP_CHOICES] = np.log10(chances[np.arange(len(chosen)), chosen])
    return found


def train_weights(docs: DataFrame, rounds: int = 2, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights learned from all ``docs`` (id, text), and the number of tokens in each group.

    Each round takes its share of the documents. In a round every task starts
    from the common weights; afterwards the tasks' weights are averaged by the
    number of tokens they saw.
    """
    weights = np.zeros((FEATURES * FEATURE_ROWS + CLASSES, CLASSES), np.float32)
    sizes = np.zeros(GROUPS, np.int64)
    for turn in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(weights)  # of fixed size

        def train(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, past, seen = start.value.copy(), np.zeros_like(start.value), np.zeros(GROUPS, np.int64)
            for batch in batches:
                for part in texts(batch["text"]):
                    tokens = _tokens(part)
                    _take_steps(own, past, tokens, rate)
                    seen += np.bincount((tokens.code % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
            if seen.any():
                pieces = np.array_split((own - start.value).ravel(), WEIGHT_PARTS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(WEIGHT_PARTS)), pa.array([TaskContext.get().partitionId()] * WEIGHT_PARTS, pa.int64()),
                     pa.array([float(seen.sum())] * WEIGHT_PARTS), pa.array([piece.tobytes() for piece in pieces]),
                     pa.array([part.tobytes() for part in np.array_split(seen, WEIGHT_PARTS)])],
                    names=["piece", "task", "seen", "change", "sizes"])

        def average(frame: pd.DataFrame) -> pd.DataFrame:
            seen = frame["seen"].sum()
            change = sum(np.frombuffer(c, np.float32) * (n / seen) for c, n in zip(frame["change"], frame["seen"]))
            counted = sum(np.frombuffer(c, np.int64) for c in frame["sizes"])
            return pd.DataFrame({"piece": frame["piece"].iloc[:1], "task": 0, "seen": seen,
                                 "change": [change.astype(np.float32).tobytes()], "sizes": [counted.tobytes()]})

        kind = "piece long, task long, seen double, change binary, sizes binary"
        share = docs.where(F.pmod(F.xxhash64("id", F.lit("round")), F.lit(rounds)) == turn)
        changes = share.select("text").mapInArrow(train, kind).withColumn("task", F.expr(f"task div {TASKS_AVERAGED}"))
        changes = changes.groupBy("piece", "task").applyInPandas(average, kind).groupBy("piece").applyInPandas(average, kind)
        found = changes.toPandas().sort_values("piece")
        if len(found):
            weights = weights + np.frombuffer(b"".join(found["change"]), np.float32).reshape(weights.shape)
            sizes += np.frombuffer(b"".join(found["sizes"]), np.int64)
    return weights, sizes


def _pack(rows: list[tuple]) -> pa.RecordBatch:
    names = ["range", "batch", "codes", "docs", "counts", "ids"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


PACKED = "range long, batch long, codes binary, docs binary, counts binary, ids binary"


def _count_words(weights, group_sizes: np.ndarray, ranges: int):
    """Each batch of documents as one row per range of word hashes, and one row with what is known already."""
    group_logs = np.log10(group_sizes + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_name = TaskContext.get().partitionId() << 32
        for name, batch in enumerate(batches, first_name):
            if not len(batch):
                continue
            ids, held = batch["id"].to_numpy(zero_copy_only=False), batch["held_out"].to_numpy(zero_copy_only=False)
            keys, docs, counts, facts = [], [], [], []
            for part in texts(batch["text"]):
                tokens = _tokens(part)
                n = len(part.offsets) - 1
                context = np.bincount(tokens.owner[tokens.chooser], _log_chances(weights.value, tokens), n)
                context -= np.bincount(tokens.owner, group_logs[(tokens.code % np.uint64(GROUPS)).astype(np.int64)], n)
                facts.append(np.column_stack([context, np.bincount(tokens.owner, minlength=n)]))
                key = np.sort((tokens.owner.astype(np.uint64) << np.uint64(52)) | tokens.code)
                first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
                keys.append(key[first] & np.uint64(2**52 - 1))
                docs.append((key[first] >> np.uint64(52)).astype(np.uint32) + np.uint32(part.first))
                counts.append(np.diff(np.r_[first, len(key)]).astype(np.uint32))
            keys, docs, counts = map(np.concatenate, (keys, docs, counts))
            signed = np.where(held[docs], 0, 1).astype(np.uint8)
            place = (mix(keys) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(place.astype(np.uint16) if ranges < 65536 else place, kind="stable")
            bounds = np.searchsorted(place[order], np.arange(ranges + 1))
            for r in range(ranges):
                now = order[bounds[r]:bounds[r + 1]]
                if len(now):
                    yield _pack([(r, name, keys[now].tobytes(), docs[now].tobytes(), counts[now].tobytes(), signed[now].tobytes())])
            yield _pack([(name % ranges, name, None, np.concatenate(facts).tobytes(), held.astype(np.uint8).tobytes(),
                          ids.astype(np.int64).tobytes())])
    return count


def _own_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of the words of whole ranges; answer every batch with sums for its documents."""
    asked = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["codes"] is None:  # facts about documents travel on unchanged
                yield _pack([tuple(row.values())])
            else:
                asked.append((row["batch"], *(np.frombuffer(row[c], kind) for c, kind in (
                    ("codes", np.uint64), ("docs", np.uint32), ("counts", np.uint32), ("ids", np.uint8)))))
    if not asked:
        return
    codes = np.unique(np.concatenate([a[1] for a in asked]))
    total = np.zeros(len(codes))
    places = []
    for _, words, _, counts, learned in asked:
        places.append(np.searchsorted(codes, words).astype(np.uint32))
        total += np.bincount(places[-1], counts * learned, len(codes))
    yield _pack([(-1, np.count_nonzero(total), None, None, None, None)])
    logs, shares = np.log10(total + 1), np.log10(np.maximum(total, 1))
    for (name, _, docs, counts, _), place in zip(asked, places):
        found, at = np.unique(docs, return_inverse=True)
        sums = np.stack([np.bincount(at, counts * of_word[place]) for of_word in (logs, total > 0, shares)])
        yield _pack([(0, name, b"", found.tobytes(), sums.tobytes(), None)])


def _finish(n_tokens: int, n_words: int):
    """Put the sums of all ranges together, for each batch of documents."""
    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        facts = frame[frame["ids"].notna()]
        out = []
        for row in facts.itertuples():
            ids, held = np.frombuffer(row.ids, np.int64), np.frombuffer(row.counts, np.uint8)
            known = np.frombuffer(row.docs).reshape(len(ids), -1)
            sums = np.zeros((3, len(ids)))
            for other in frame[frame["ids"].isna()].itertuples():
                sums[:, np.frombuffer(other.docs, np.uint32)] += np.frombuffer(other.counts).reshape(3, -1)
            context, tokens = known.T
            out.append(pd.DataFrame({
                "id": ids, "held_out": held.astype(bool), "n_tokens": tokens.astype(np.int64),
                "n_known": sums[1].round().astype(np.int64), "train_tokens": n_tokens,
                "base_score": sums[0] - tokens * np.log10(n_tokens + n_words + 1),
                "score": sums[2] + context}))
        return pd.concat(out)
    return finish


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the documents where ``held_out`` is not true.

    Returns id, held_out, n_tokens (words lower-cased in A-Z, and one end),
    n_known (tokens seen in training), train_tokens, base_score (add-one word
    frequencies alone) and score (the model). All words unseen in training
    share one unseen word of their group. A null text counts as empty, which
    is a single end. Ids must be whole numbers and not null; repeated rows
    are scored each. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out")).where("id is not null")
    weights, group_sizes = train_weights(rows.where("not held_out"))
    weights = rows.sparkSession.sparkContext.broadcast(weights)
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = 1 + total // RANGE_BYTES
    # written first, so that a repeated task finds the same batches under the same names
    sent = stage(rows.mapInArrow(_count_words(weights, group_sizes, ranges), PACKED), "batch-words")
    answers = stage(sent.repartitionById(ranges, F.col("range").cast("int")).mapInArrow(_own_ranges, PACKED), "word-sums")
    n_words = answers.where("range = -1").agg(F.sum("batch")).first()[0] or 0
    result = ("id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return (answers.where("range >= 0").groupBy("batch").applyInPandas(_finish(int(group_sizes.sum()), n_words), result)
            .withColumnRenamed("id", id_col))
