"""Exact duplicate documents, found with an extendible-hash index on shared files.

Every text, lower-cased in A-Z only, gets a 64-bit address key. A directory of
key prefixes says which bucket a key belongs to. It starts as one slot and
doubles whenever an overfull bucket must be split by one more key bit. Owner
tasks hold whole buckets and go through them key by key: different texts
behind one key are chained, and a text joins a group only if all its bytes
are those of the group's text.

Copies collapse before the shuffle, so a text that makes up a third of the
corpus costs one row per batch of documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.llm.rows import number_documents
from spanwood.session import stage

MAX_DIRECTORY_BITS = 20


def _bodies(column: pa.Array) -> list[bytes]:
    return [(text.as_py() or "").encode().lower() for text in column]


def _keys(bodies: list[bytes], key_bits: int) -> np.ndarray:
    """Address keys: the first ``key_bits`` bits of a hash, the others zero."""
    found = b"".join(hashlib.blake2b(body, digest_size=8).digest() for body in bodies)
    return np.frombuffer(found, ">u8").astype(np.uint64) >> np.uint64(64 - key_bits) << np.uint64(64 - key_bits)


def split_directory(prefix_counts: dict[int, int], bits: int, bucket_entries: int) -> list[tuple[int, int, int]]:
    """Directory slots ``(slot, bucket, global depth)`` of an extendible hash.

    ``prefix_counts`` counts index entries by the first ``bits`` key bits.
    Starting from one bucket, an overfull bucket splits by its next bit; when
    its depth equals the directory's, the directory doubles first.
    """
    sums = [[prefix_counts.get(i, 0) for i in range(1 << bits)]]
    while len(sums[0]) > 1:  # entries by ever shorter prefixes
        last = sums[0]
        sums.insert(0, [last[i] + last[i + 1] for i in range(0, len(last), 2)])
    directory, depth, full = [(0, 0)], 0, [(0, 0)]  # slot -> (local depth, prefix)
    while full:
        local, prefix = full.pop()
        if local == bits or sums[local][prefix] <= bucket_entries:
            continue
        if local == depth:
            directory, depth = [bucket for bucket in directory for _ in range(2)], depth + 1
        for side in (0, 1):
            child, width = (local + 1, 2 * prefix + side), 1 << (depth - local - 1)
            directory[child[1] * width:(child[1] + 1) * width] = [child] * width
            full.append(child)
    numbers = {bucket: i for i, bucket in enumerate(dict.fromkeys(directory))}
    return [(slot, numbers[bucket], depth) for slot, bucket in enumerate(directory)]


def build_directory(docs: DataFrame, bucket_entries: int, key_bits: int) -> np.ndarray:
    """The bucket of each directory slot, for the keys of ``docs``; slots are as many as a power of two."""
    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.unique(_keys(_bodies(batch["text"]), key_bits))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])

    keys = stage(docs.select("text").mapInArrow(address, "key long").distinct(), "copy-keys")
    bits = min(MAX_DIRECTORY_BITS, max(0, math.ceil(math.log2(max(1, keys.count()) / bucket_entries)) + 3))
    prefix = F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)
    counts = {row.p: row["count"] for row in keys.groupBy(prefix.alias("p")).count().collect()}
    return np.array([bucket for _, bucket, _ in split_directory(counts, bits, bucket_entries)])


def _collapse(buckets: np.ndarray, key_bits: int):
    """One entry for each different text of a batch, with the rows (row, id) that have it."""
    depth = len(buckets).bit_length() - 1

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = {}
            for i, body in enumerate(_bodies(batch["text"])):
                places.setdefault(body, []).append(i)
            keys = _keys(list(places), key_bits)
            slots = keys >> np.uint64(64 - depth) if depth else np.zeros(len(keys), np.int64)
            order = pa.array([i for rows in places.values() for i in rows], pa.int64())
            members = pa.StructArray.from_arrays([batch[name].take(order) for name in ("row", "id")], ["row", "id"])
            ends = np.cumsum([0, *map(len, places.values())]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets[slots.astype(np.int64)]), pa.array(keys.view(np.int64)), pa.array(list(places), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), members)], names=["bucket", "key", "body", "members"])
    return collapse


def _rank(member: dict) -> tuple:
    """Order in which rows of equal texts are kept: the largest id, null last."""
    return (member["id"] is not None, member["id"], member["row"]) if member["id"] is not None else (False, 0, member["row"])


def _chain(schema: pa.Schema):
    """Groups of the entries of whole buckets, which come sorted by key.

    Each entry is passed on with the name of its group. When a key is
    through, each group of its chain gives one more row with what is kept.
    """
    def close(key: tuple, chain: dict) -> Iterator[dict]:
        for place, (body, (group, keep, size)) in enumerate(chain.items()):
            yield {"bucket": key[0], "key": key[1], "chain": place, "group": group, "keep": keep, "group_size": size,
                   "digest": hashlib.sha256(body).digest()}

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, chain = None, {}  # a dictionary compares the bytes of texts that hash alike
        for batch in batches:
            done = []
            for bucket, key, body, members in zip(*(batch[name] for name in ("bucket", "key", "body", "members"))):
                key, body, members = (bucket.as_py(), key.as_py()), body.as_py(), members.as_py()
                if key != now:
                    done += close(now, chain)
                    now, chain = key, {}
                best = max(members, key=_rank)
                group, keep, size = chain.get(body, (best["row"], best, 0))
                chain[body] = group, max(keep, best, key=_rank), size + len(members)
                done.append({"group": group, "members": members})
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(list(close(now, chain)), schema)
    return link


def build_index(docs: DataFrame, bucket_entries: int = 4096, key_bits: int = 64) -> DataFrame:
    """The index of ``docs`` (row, id, text) as a table.

    Rows with ``members`` name the group of some documents (row, id). Rows
    with ``keep`` describe a group: bucket, key, place in the key's chain,
    the document that stays, group_size and the SHA-256 digest of the text.
    """
    kind = f"struct<row: long, id: {docs.schema['id'].dataType.simpleString()}>"
    buckets = build_directory(docs, bucket_entries, key_bits)
    entries = docs.select("row", "id", "text").mapInArrow(
        _collapse(buckets, key_bits), f"bucket long, key long, body binary, members array<{kind}>")
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "key")
    columns = (f"bucket long, key long, chain long, group long, members array<{kind}>, keep {kind}, group_size long, "
               "digest binary")
    empty = docs.sparkSession.createDataFrame([], columns)
    return stage(owned.mapInArrow(_chain(empty.toArrow().schema), columns), "copy-index")


def _find(docs: DataFrame, **options) -> DataFrame:
    """Each row (row, id) with its group's size and digest, and the row that is kept of it."""
    index = build_index(docs, **options)
    groups = index.where("keep is not null").select("group", "keep", "group_size", "digest")
    rows = index.where("members is not null").select("group", F.inline("members"))
    return rows.join(groups, "group").withColumn("kept", F.col("row") == F.col("keep.row"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_entries: int = 4096, key_bits: int = 64) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept, text_sha256.

    Of equal texts one row is kept, the one with the largest id; of several
    with that id, any one. A null id is kept only if the group has no other.
    A null text counts as empty, so null and empty texts are copies of each
    other. An empty table gives an empty result, and other columns of
    ``docs`` play no part, whatever their names.
    """
    rows = _find(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             F.col(text_col).alias("text")),
                 bucket_entries=bucket_entries, key_bits=key_bits)
    return rows.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size", "kept",
                       F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_entries: int = 4096, key_bits: int = 64) -> DataFrame:
    """``docs`` with one row for each distinct text."""
    rows, named = number_documents(docs, id_col, text_col)
    dropped = _find(named, bucket_entries=bucket_entries).where("not kept").select("row")
    return rows.join(dropped, "row", "left_anti").select("record.*")
