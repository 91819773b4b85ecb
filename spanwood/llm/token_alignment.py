"""Which tokens of two tokenizers cover the same text.

Both tokenizers end a token wherever a single space follows a visible
character. Between two such cuts every stretch of text is therefore encoded and
aligned on its own, once for all its occurrences in a block of documents. A
group is the shortest run of tokens after which both tokenizers end at the same
byte; all tokens of a group are linked with each other.

A very long document is read in byte ranges by many tasks. Any range splits
into what stands before its first cut, what lies between its first and last
cut, and what follows. The middle is closed and can be aligned at once. The open
ends are joined with those of the neighbours in a tree: joining is
associative, so every level joins runs of neighbours in parallel.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spanwood.llm.text_arrays import texts
from spanwood.session import stage

MARK = "▁"  # stands for a space
FAN = 16
# A space after a visible character and before anything else. White space beyond ASCII does not count as visible.
CUT = re.compile(rb"(?<=[^\x00-\x20\x7f])(?<!\xc2[\x85\xa0])(?<!\xe1\x9a\x80)(?<!\xe2\x80[\x80-\x8b\xa8\xa9\xaf])"
                 rb"(?<!\xe2\x81\x9f)(?<!\xe3\x80\x80) (?=[\s\S])")


# What a byte-level tokenizer takes as one word.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CROWDED = 256  # groups with more links than this are counted by distinct tokens


class Aligned(NamedTuple):
    """Aligned stretches, the text between two cuts with the space before it."""

    figures: np.ndarray  # for each stretch: tokens of a, tokens of b, groups, links
    sound: np.ndarray  # whether both tokenizers give back the text; if not, the rest is empty
    groups: list[str]  # a1,a2|b1;a3|b2,b3;
    n_pairs: np.ndarray
    pairs: np.ndarray  # a id << 32 | b id, stretch by stretch; a pair may come again
    times: np.ndarray


def _byte_ranks(byte_model: str) -> dict[bytes, int]:
    """Ids by token bytes. Each byte has a printable character of its own in the model file."""
    model = json.loads(byte_model)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    merged = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    ids = [model["vocab"]["".join(pair)] for pair in merged]
    if ids != sorted(ids):
        raise ValueError("the ids of the byte-level model do not follow its merges")
    tokens = [*byte_of, *map("".join, merged)]
    return {bytes(map(byte_of.get, token)): model["vocab"][token] for token in tokens}


class Aligner:
    """Encodes stretches with both tokenizers and finds where their tokens end together."""

    def __init__(self, byte_model: str, piece_model: bytes):
        ranks = _byte_ranks(byte_model)
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the piece model has pieces that go on beyond a space")
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.size_a, self.size_b = (np.array(list(map(len, tokens))) for tokens in (self.bytes_a, self.bytes_b))
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(pieces))) for mark in ",|;"]

    def align(self, stretches: list[bytes]) -> Aligned:
        plain = [text.decode() for text in stretches]
        a, b = [self.a.encode_ordinary(" " + text) for text in plain], self.b.encode(plain)
        sound = np.array([all(b"".join([tokens[i] for i in ids]) == text for tokens, ids in ((self.bytes_a, x), (self.bytes_b, y)))
                          for x, y, text in zip(a, b, [b" " + text for text in stretches])], bool)
        for i in np.flatnonzero(~sound):
            a[i], b[i] = [], []
        return self.match(a, b, sound)

    def match(self, a: list[list[int]], b: list[list[int]], sound: np.ndarray) -> Aligned:
        """Groups and links of token sequences that cover the same bytes, stretch by stretch."""
        n_a, n_b = (np.array(list(map(len, ids)), np.int64) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.zeros((2, (int(end_a[-1]) if len(a) else 0) + 1), bool)
        ends[0, end_a], ends[1, end_b] = True, True
        closes_a, closes_b = ends[1, end_a], ends[0, end_b]  # the last tokens of each group
        of_a, of_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        in_a, in_b = np.bincount(of_a), np.bincount(of_b)
        links, before_b = in_a * in_b, np.cumsum(in_b) - in_b
        stretch = np.repeat(np.arange(len(n_a)), n_a)
        owner = stretch[closes_a]  # of each group
        sums = np.zeros((len(n_a), 2), np.int64)
        np.add.at(sums, owner, np.column_stack([np.ones_like(links), links]))

        partners = np.where(links <= CROWDED, in_b, 0)[of_a]
        at = np.repeat(np.arange(len(a)), partners)
        other = np.arange(len(at)) - np.repeat(np.cumsum(partners) - partners, partners) + before_b[of_a[at]]
        pairs, times, holder = [a[at] << 32 | b[other]], [np.ones(len(at), np.int64)], [stretch[at]]
        for group in np.flatnonzero(links > CROWDED):
            from_a = int(np.searchsorted(of_a, group))
            x, n = np.unique(a[from_a:from_a + in_a[group]], return_counts=True)
            y, m = np.unique(b[before_b[group]:before_b[group] + in_b[group]], return_counts=True)
            pairs.append((x[:, None] << 32 | y).ravel())
            times.append(np.outer(n, m).ravel())
            holder.append(np.full(len(pairs[-1]), owner[group]))
        pairs, times, holder = map(np.concatenate, (pairs, times, holder))
        order = np.argsort(holder, kind="stable")

        # All ids in the order in which they are written: the a tokens of a group, then its b tokens.
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + before_b[of_a]] = 3 * a + closes_a
        line[np.arange(len(b)) + np.cumsum(in_a)[of_b]] = 3 * b + 2 * closes_b
        written, to = [self.written[i] for i in line.tolist()], np.cumsum(n_a + n_b).tolist()
        groups = ["".join(written[i:j]) for i, j in zip([0, *to], to)]
        return Aligned(np.column_stack([n_a, n_b, sums]), sound, groups, np.bincount(holder, minlength=len(n_a)),
                       pairs[order], times[order])


@lru_cache(maxsize=1)
def _aligner(byte_model: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_model, piece_model)


# ------------------------------------------------- very long documents

def _open_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands before the first cut of each byte range, between its first and last, and after."""
    for batch in batches:
        rows = []
        for data in batch["data"].to_pylist():
            # Near the start of a range, what comes before a space may be out of sight.
            cuts = [match.start() for match in CUT.finditer(data) if match.start() > 2]
            if not cuts:
                rows.append((False, data, None, b""))
            else:
                middle = data[cuts[0] + 1:cuts[-1]].decode() if len(cuts) > 1 else None
                rows.append((True, data[:cuts[0]], middle, data[cuts[-1] + 1:]))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["row"], batch["at"],
             *(pa.array(column, kind) for column, kind in zip(columns, (pa.bool_(), pa.binary(), pa.string(), pa.binary())))],
            names=["id", "row", "at", "cut", "first", "middle", "last"])


def join_ends(frame: pd.DataFrame) -> pd.DataFrame:
    """Join the open ends of neighbouring ranges: one row with the ends of them all, and the texts that this closes."""
    frame, closed, whole = frame.sort_values("at"), [], None
    for row in frame.to_dict("records"):
        if whole is None:
            whole = row
            continue
        whole["upto"] = row["upto"]
        if not row["cut"]:
            whole["last" if whole["cut"] else "first"] += row["first"]
        elif not whole["cut"]:
            whole |= {"cut": True, "first": whole["first"] + row["first"], "last": row["last"]}
        else:
            closed.append(row | {"place": 2 * row["at"], "text": (whole["last"] + row["first"]).decode()})
            whole["last"] = row["last"]
    return pd.DataFrame([whole | {"place": None, "text": None}, *closed])


def closed_parts(docs: DataFrame, range_bytes: int) -> DataFrame | None:
    """Texts (id, row, place, text) that can be aligned on their own; joined by spaces they are the documents.

    ``docs`` has (id, row, text). None if it has no rows.
    """
    data, kind = F.col("text").cast("binary"), docs.schema["id"].dataType.simpleString()
    last = F.floor((F.octet_length("text") - 1) / range_bytes)
    ranges = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda at: F.struct(
        at.alias("at"), F.substring(data, (at * range_bytes + 1).cast("int"), F.lit(range_bytes)).alias("data")))
    ends = docs.select("id", "row", F.inline(ranges)).repartition("row", "at").mapInArrow(
        _open_ends, f"id {kind}, row long, at long, cut boolean, first binary, middle string, last binary")
    ends = stage(ends, "open-ends")
    most = ends.agg(F.max("at")).first()[0]
    if most is None:
        return None
    columns = ["id", "row", "place", "text"]
    parts = ends.where("middle is not null").select("id", "row", (2 * F.col("at") + 1).alias("place"), F.col("middle").alias("text"))
    ends = ends.select("id", "row", "at", F.col("at").alias("upto"), "cut", "first", "last")
    reach = 1
    while reach <= most:
        reach *= FAN
        joined = ends.groupBy("row", F.floor(F.col("at") / reach)).applyInPandas(
            join_ends, f"id {kind}, row long, at long, upto long, cut boolean, first binary, last binary, place long, text string")
        joined = stage(joined, "joined-ends")
        parts = parts.unionByName(joined.where("place is not null").select(columns))
        ends = joined.where("place is null").drop("place", "text")
    outer = F.array(F.struct(F.lit(0).cast("long").alias("place"), F.col("first").cast("string").alias("text")),
                    F.struct((2 * F.col("upto") + 2).alias("place"), F.when(F.col("cut"), F.col("last").cast("string")).alias("text")))
    return parts.unionByName(ends.select("id", "row", F.inline(outer)).where("text is not null"))


# --------------------------------------------------- blocks of documents

_LONGS = pa.list_(pa.int64())
_BLOCK = {"row": _LONGS, "sound": pa.list_(pa.bool_()), "pair": _LONGS, "docs": _LONGS, "part_row": _LONGS, "part_pair": _LONGS,
          "details": pa.binary()}
_BLOCK_SQL = ("row array<long>, sound array<boolean>, pair array<long>, docs array<long>, part_row array<long>, "
              "part_pair array<long>, details binary")


def _spread(offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all members of the ``chosen`` groups, and which choice each belongs to."""
    sizes = np.diff(offsets)[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[chosen][owner], owner


def _align_block(aligner: Aligner, docs: list[bytes], row: np.ndarray) -> dict[str, object]:
    """Figures, stretches and linked pairs of some documents; ``row`` is -1 for whole documents."""
    number, uses = {}, []
    for text in docs:
        uses.append([number.setdefault(piece, len(number)) for piece in CUT.split(text)] if text else [])
    known = aligner.align(list(number))
    sound = [bool(known.sound[use].all()) for use in uses]
    uses = [use if fine else [] for use, fine in zip(uses, sound)]
    groups = []
    for use, at in zip(uses, row.tolist()):
        text = "".join([known.groups[k] for k in use])[:-1]
        groups.append(text if at >= 0 else hashlib.sha256(text.encode()).hexdigest() if use else "")
    count = np.array(list(map(len, uses)), np.int64)
    flat = np.fromiter(chain.from_iterable(uses), np.int64, count.sum())
    owner = np.repeat(np.arange(len(docs)), count)
    figures = np.zeros((len(docs), 4), np.int64)
    np.add.at(figures, owner, known.figures[flat])
    offsets = np.concatenate([[0], np.cumsum(known.n_pairs)])
    pair, local = np.unique(known.pairs, return_inverse=True)
    size = max(len(number), 1)
    once = np.unique(owner * size + flat)  # each stretch once for each document
    place, of = _spread(offsets, once % size)
    held = np.unique((once // size)[of] * max(len(pair), 1) + local[place])
    holder, held = held // max(len(pair), 1), held % max(len(pair), 1)
    part = row[holder] >= 0
    details = {"figures": figures, "groups": groups, "n_stretches": count.astype(np.int32), "stretches": flat.astype(np.int32),
               "n_pair": len(pair), "n_pairs": known.n_pairs.astype(np.int32), "pairs": local.astype(np.int32), "times": known.times}
    return {"row": row, "sound": sound, "pair": pair, "docs": np.bincount(held[~part], minlength=len(pair)),
            "part_row": row[holder[part]], "part_pair": pair[held[part]],
            "details": zstandard.compress(pickle.dumps(details, protocol=5), 1)}  # for the last step only


def _finish_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to the figures of each document how common its links are."""
    for batch in batches:
        for i in range(len(batch)):
            block = pickle.loads(zstandard.decompress(batch["details"][i].as_py()))
            common, best = np.zeros((2, block["n_pair"]), np.int64)
            if batch["answer"][i].is_valid:
                at, n, top = (batch["answer"][i].values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                common[at], best[at] = n, top
            n_pairs, pairs, times = block["n_pairs"], block["pairs"], block["times"]
            worth = np.zeros((len(n_pairs), 2), np.int64)
            np.add.at(worth, np.repeat(np.arange(len(n_pairs)), n_pairs),
                      np.column_stack([times * best[pairs], times * common[pairs]]))
            count = block["n_stretches"]
            sums = np.zeros((len(count), 2), np.int64)
            np.add.at(sums, np.repeat(np.arange(len(count)), count), worth[block["stretches"]])
            figures = np.column_stack([block["figures"], sums])
            yield pa.RecordBatch.from_arrays(
                [*(batch[name][i].values for name in ("id", "row", "place", "sound")), pa.array(block["groups"], pa.string()),
                 *map(pa.array, figures.T.copy())], names=["id", "row", "place", "sound", "groups", *_FIGURES])


_FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _fold_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the parts of each document, which come in order, and hash their groups on the way."""
    current, done = None, []

    def close():
        if current:
            _, key, digest, sums, sound = current
            done.append((key, digest.hexdigest() if sound else "", *(sums * sound).tolist()))

    kind = None
    for batch in batches:
        kind = batch["id"].type
        figures = np.column_stack([batch[name].to_numpy() for name in _FIGURES])
        for i, (row, key, sound, groups) in enumerate(zip(*(batch[c].to_pylist() for c in ("row", "id", "sound", "groups")))):
            if current is None or current[0] != row:
                close()
                current = [row, key, hashlib.sha256(groups.encode()), figures[i].copy(), sound]
            else:
                current[2].update(b";" + groups.encode())
                current[3] += figures[i]
                current[4] &= sound
    close()
    if done:
        columns = list(zip(*done))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])],
                                         names=["id", "groups", *_FIGURES])


def model_paths(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the piece model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align_tokens(docs: DataFrame, paths: tuple[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text",
                 range_bytes: int = 1 << 20, block_bytes: int = 1 << 20) -> DataFrame:
    """How the tokens of a byte-level (a) and a piece tokenizer (b) match in each document.

    Returns id, n_a, n_b, n_groups, n_links (token pairs within a group),
    n_best (links that no other partner of their a token beats in the number of
    documents that hold them), count_sum (that number, summed over links) and
    groups_sha256, a digest of all groups in order. Both tokenizers encode the
    text with a space before it. A text that is null, empty or not given back by
    both tokenizers has no tokens: zeros and an empty digest. Repeated rows
    count each; an empty table gives an empty result. Texts longer than
    ``range_bytes`` are read by several tasks; where such a text has no space to
    be cut at, the stretch is encoded as one. Only the id and text are read.
    """
    with open((paths or model_paths())[0], encoding="utf-8") as first, open((paths or model_paths())[1], "rb") as second:
        shared = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > range_bytes
    long_docs = stage(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-documents")
    parts = closed_parts(long_docs, range_bytes)
    whole = rows.where(~is_long).select("id", F.lit(-1).cast("long").alias("row"), F.lit(0).cast("long").alias("place"), "text")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for part in texts(batch["text"], block_bytes):
                n, raw = len(part.offsets) - 1, part.data.tobytes()
                here = {name: batch[name].slice(part.first, n) for name in ("id", "place", "row")}
                block = _align_block(aligner, [raw[a:b] for a, b in zip(part.offsets[:-1], part.offsets[1:])],
                                     here["row"].to_numpy())
                lists = [pa.ListArray.from_arrays([0, n], here[name]) for name in ("id", "place")]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([block[name]], form) for name, form in _BLOCK.items())],
                                                 names=["id", "place", *_BLOCK])

    texts_in = whole if parts is None else whole.unionByName(parts)
    blocks = texts_in.mapInArrow(align, f"id array<{kind}>, place array<long>, {_BLOCK_SQL}")
    blocks = stage(blocks.withColumn("block", F.monotonically_increasing_id()), "aligned-blocks")

    asked = blocks.select("block", F.posexplode(F.arrays_zip("pair", "docs")).alias("at", "of")).select(
        "block", "at", "of.pair", "of.docs")
    held = asked.select("pair", "docs")
    if parts is not None:
        checked = blocks.select(F.inline(F.arrays_zip("row", "sound"))).where("row >= 0 and not sound").select("row").distinct()
        held_by_parts = blocks.select(F.inline(F.arrays_zip(F.col("part_row").alias("row"), F.col("part_pair").alias("pair"))))
        held = held.unionByName(held_by_parts.distinct().join(checked, "row", "left_anti").select("pair", F.lit(1).cast("long").alias("docs")))
    counts = held.groupBy("pair").agg(F.sum("docs").alias("n"))
    partners = Window.partitionBy(F.shiftright("pair", 32))  # as many rows at most as the piece model has ids
    counts = counts.withColumn("top", F.col("n") == F.max("n").over(partners))
    answers = asked.select("block", "at", "pair").join(counts, "pair").groupBy("block").agg(
        F.collect_list(F.struct("at", "n", "top")).alias("answer"))
    fields = ", ".join(f"{name} long" for name in _FIGURES)
    found = blocks.drop("pair", "docs", "part_row", "part_pair").join(answers, "block", "left").mapInArrow(
        _finish_block, f"id {kind}, row long, place long, sound boolean, groups string, {fields}")
    result = [F.col("id").alias(id_col), *_FIGURES, F.col("groups").alias("groups_sha256")]
    if parts is None:
        return found.select(result)
    found = stage(found, "aligned-documents")
    folded = found.where("row >= 0").repartition("row").sortWithinPartitions("row", "place").mapInArrow(
        _fold_parts, f"id {kind}, groups string, {fields}")
    return found.where("row < 0").select(result).unionByName(folded.select(result))
