"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

A document is its set of distinct word shingles. Documents with the same set
form one class, of which only the smallest id is looked at further. Banded
MinHash signatures propose candidates. A candidate pair's signatures are
compared in batches; after each batch the pair is dropped when the posterior
probability that its similarity reaches the threshold is below
``miss_probability``. What is left is confirmed on the full shingle sets.

Bands that few documents share give pairs. Documents of crowded bands are
gathered into families, whose members are compared block by block inside
tasks; a block reports one link per document, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.llm.links import components
from spanwood.llm.rows import number_documents
from spanwood.llm.spots import ID_SPOT, is_marked, mark_spots
from spanwood.llm.text_arrays import mix, shingles, texts
from spanwood.session import stage

BANDS, ROWS = 21, 6  # a pair at similarity 0.85 shares no band in 5 cases of 100,000; at 0.8 in 2 of 1,000
CODE_BITS = np.uint64(12)  # a shingle is known by the upper 52 bits of its hash
CROWDED = 32
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 18, 2000  # a task marks links in a table of documents by documents
TILE = 512  # documents, and shingles, of which a task holds shared counts at once
COMPARE = 18  # signature values compared before each look at the posterior
_SEEDS = np.random.default_rng(7).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, sorted distinct shingle codes of several texts, and where each text's codes begin."""
    for part in texts(column):
        owner, codes = shingles(part, width)
        keys = np.sort((owner.astype(np.uint64) << (np.uint64(64) - CODE_BITS)) | (codes >> CODE_BITS))
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
        n = len(part.offsets) - 1
        first = np.searchsorted(keys, np.arange(n, dtype=np.uint64) << (np.uint64(64) - CODE_BITS))
        yield part.first, keys & np.uint64(2**52 - 1), np.r_[first, len(keys)]


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes, first in _sets(batch["text"], width):
                size = np.diff(first)
                full, n = np.flatnonzero(size), len(size)
                least = np.zeros((n, BANDS * ROWS), np.uint32)
                sums = np.zeros((2, n), np.uint64)
                if len(full):
                    starts, short = first[full], codes.astype(np.uint32)
                    for k, (flip, factor) in enumerate(_SEEDS.T):
                        least[full, k] = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), starts)
                    sums[0, full] = np.add.reduceat(mix(codes), starts)
                    sums[1, full] = np.add.reduceat(mix(codes + np.uint64(1 << 60)), starts)
                bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (n, 1))
                for row in range(ROWS):
                    bands = mix(bands + least[:, row::ROWS])
                marks = (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, n), pa.array(size), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(np.arange(0, BANDS * n + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                     pa.array([row.tobytes() for row in marks], pa.binary())],
                    names=["id", "n_shingles", "set_a", "set_b", "bands", "marks"])
    return sign


def least_matches(similarity: float, miss_probability: float) -> list[int]:
    """For each number of compared signature values, the fewest matches that keep a pair.

    With a uniform prior, the chance that a pair with m of n matches is at
    least ``similarity`` alike equals that of at most m hits in n + 1 draws.
    """
    found = []
    for n in range(COMPARE, BANDS * ROWS + 1, COMPARE):
        chance, m = (1 - similarity) ** (n + 1), 0
        while chance < miss_probability:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        found.append(m)
    return found


def _plausible(a: np.ndarray, b: np.ndarray, needed: list[int]) -> np.ndarray:
    """Which rows of two arrays of signature marks stay after all batches."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, least in enumerate(needed):
        part = slice(i * COMPARE, (i + 1) * COMPARE)
        matches = matches + (a[left, part] == b[left, part]).sum(1)
        left, matches = left[matches >= least], matches[matches >= least]
    return left


def _alike(common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size_a + size_b - common)


def _family_links(percent: int, needed: list[int]):
    """Links inside one block pair: every document with the least id of its component there."""
    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("id").sort_values("id", ignore_index=True)
        n = len(frame)
        marks = np.frombuffer(b"".join(frame["marks"]), np.uint8).reshape(n, -1)
        sets = [np.frombuffer(codes, np.uint64) for codes in frame["codes"]]
        size = np.array([len(codes) for codes in sets])
        owner, codes = np.repeat(np.arange(n), size), np.concatenate(sets)
        _, codes, count = np.unique(codes, return_inverse=True, return_counts=True)
        shared = count[codes] > 1  # a shingle of one document only is in no intersection
        codes, owner = (np.cumsum(count > 1) - 1)[codes[shared]], owner[shared]
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], owner[order]
        cuts = np.searchsorted(codes, np.arange(0, int(codes[-1]) + 1 + TILE, TILE)) if len(codes) else [0]
        root = np.arange(n)
        near = np.eye(n, dtype=bool)
        for top in range(0, n, TILE):  # few rows of the product at once, each with the documents after it
            common = np.zeros((min(TILE, n - top), n - top), np.float32)
            for low, (first, last) in enumerate(zip(cuts[:-1], cuts[1:])):
                row, column = owner[first:last] - top, codes[first:last] - low * TILE
                table = np.zeros((n - top, TILE), np.float32)
                table[row[row >= 0], column[row >= 0]] = 1
                common += table[:len(common)] @ table.T
            for i in range(top, top + len(common)):
                others = np.arange(i + 1, n)
                kept = others[_plausible(np.broadcast_to(marks[i], (len(others), marks.shape[1])), marks[others], needed)]
                near[i, kept] = _alike(common[i - top, kept - top].astype(np.int64), size[i], size[kept], percent)
        for top in range(0, n, TILE):
            near[:, top:top + TILE] |= near[top:top + TILE].T
        while True:
            lower = np.array([root[row].min() for row in near])
            if (lower == root).all():
                break
            root = lower[lower]
        ids = frame["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(n)]
    return link


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80, miss_probability: float = 1e-5) -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``width``-word shingles (words
    lower-cased in A-Z) have a Jaccard similarity of at least ``percent`` in
    100; links chain. ``component_id`` is the smallest id of the component and
    ``kept`` marks that document. A text with fewer words is one shingle;
    one without words, or null, has none and is linked with nothing, as is a
    row with a null id. Repeated rows share a component. An empty table gives
    an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stage(docs.mapInArrow(_signatures(width), "id long, n_shingles long, set_a long, set_b long, "
                                                       "bands array<long>, marks binary"), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    classes = stage(usable.groupBy("set_a", "set_b").agg(F.min("id").alias("b")), "shingle-classes")
    heads = usable.join(classes.select(F.col("b").alias("id")), "id")

    members = heads.select("id", F.explode("bands").alias("band"))
    buckets = stage(members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("hub"))
                    .where("n > 1"), "buckets")
    members = stage(members.join(buckets, "band"), "bucket-members")
    listed = members.where(F.col("n") <= CROWDED).groupBy("band").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    pairs = F.flatten(F.transform("ids", lambda a: F.transform(
        F.filter("ids", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = stage(listed.select(F.inline(pairs)).distinct(), "near-pairs")
    crowded = members.where(F.col("n") > CROWDED)
    families = components(crowded.select(F.col("id").alias("a"), F.col("hub").alias("b")))

    needed = least_matches(percent / 100, miss_probability)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[side].to_pylist()), np.uint8).reshape(len(batch), -1)
                        for side in ("marks_a", "marks_b"))
                yield batch.select(["a", "b"]).take(pa.array(_plausible(a, b, needed)))

    marks = heads.select("id", "marks")
    for side in ("a", "b"):
        pairs = pairs.join(marks.select(F.col("id").alias(side), F.col("marks").alias(f"marks_{side}")), side)
    pairs = stage(pairs.mapInArrow(prune, "a long, b long"), "plausible-pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(families.select("id")).distinct()
    spots = mark_spots(wanted.select(F.expr(ID_SPOT).alias("spot")))

    def collect_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_marked(spots.value, batch["spot"].to_numpy())))
            for at, codes, first in _sets(batch["text"], width):
                sets = [codes[i:j].tobytes() for i, j in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(sets)), pa.array(sets, pa.binary())],
                                                 names=["id", "codes"])

    likely = docs.withColumn("spot", F.expr(ID_SPOT)).mapInArrow(collect_codes, "id long, codes binary")
    sets = stage(likely.join(wanted, "id"), "shingle-sets")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["codes_a"], batch["codes_b"]):
                a, b = (np.frombuffer(codes.as_buffer(), np.uint64) for codes in (a, b))
                both = np.sort(np.concatenate([a, b]))
                keep.append(bool(_alike((both[1:] == both[:-1]).sum(), len(a), len(b), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("codes").alias(f"codes_{side}")), side)
    confirmed = pairs.mapInArrow(confirm, "a long, b long")

    relatives = families.join(sets, "id").join(marks, "id")
    weight = relatives.groupBy("component").agg(
        F.ceil(F.greatest(F.sum(F.length("codes")) / 8 / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCUMENTS))
        .cast("int").alias("blocks"))
    relatives = relatives.join(weight, "component").withColumn("own", F.expr("pmod(xxhash64(id), blocks)"))
    relatives = relatives.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    block_pair = [F.col("component"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    inside = (relatives.select(*block_pair, "id", "codes", "marks").groupBy("component", "i", "j")
              .applyInPandas(_family_links(percent, needed), "a long, b long"))

    found = components(confirmed.union(inside)).select(F.col("id").alias("b"), "component")
    classed = signed.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "b", "id"))
    return classed.join(found, "b", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies.

    Rows are judged each for itself, so different texts that share an id, or
    have none, do not stand for each other. Of a group, its first row stays.
    """
    rows, named = number_documents(docs, id_col, text_col)
    dropped = link_near_copies(named, "row", "text", **options).where("not kept").select("row")
    return rows.join(dropped, "row", "left_anti").select("record.*")
