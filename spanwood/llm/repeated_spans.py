"""Passages that an earlier document already holds, cut out byte by byte.

A byte goes when a string of ``length`` bytes covers it that also starts in a
document with a smaller id. The search runs on sorted suffixes:

1. Every window of ``length`` bytes is led by its least 24-byte gram. Windows
   in a row with the same lead form a stretch, so equal windows always lie in
   stretches of the same lead.
2. Leads seen once are passed over. The other stretches are grouped by lead;
   equal ones of many texts collapse before the shuffle and again after it, so a
   passage that stands in a third of all documents is looked at once. A lead
   with very many different stretches, such as a common phrase amid different
   words, is busy: its windows are grouped by the hash of all their bytes, so
   equal ones still meet, but the lead spreads over many tasks.
3. A task sorts the suffixes of its stretches and derives their common
   prefixes by increasing length: an interval of suffixes that start with W
   gives, one character further back in the Burrows-Wheeler order, those that
   start with cW. It stops at ``length``; suffixes not parted by then share
   their window, and the smallest document id among them is the first holder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.llm.spots import SPOT_BITS, is_marked, mark_spots
from spanwood.llm.text_arrays import Texts, prefix_codes, substring_hashes, texts
from spanwood.session import stage

GRAM = 24
PORTION_BYTES = 1 << 20
RANGE_BYTES = 48 << 20  # of text for each range of leads
BUSY_STRETCHES, SAMPLED = 16_384, 64  # different stretches of a busy lead; one in 64 is counted


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _stretches(part: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first byte, number of windows, and lead of each stretch; and the prefix codes."""
    codes = prefix_codes(part.data)
    n = len(part.data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), codes
    at = np.arange(len(part.data) - GRAM + 1)
    lead = _slide(substring_hashes(codes, at, at + GRAM), length - GRAM + 1)
    owner = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))
    whole = owner[:n] == owner[length - 1:]  # the window ends in the text where it starts
    new = np.r_[True, (lead[1:] != lead[:-1]) | (owner[1:n] != owner[:n - 1]) | (whole[1:] != whole[:-1])]
    start = np.flatnonzero(new)
    windows = np.diff(np.r_[start, n])
    start, windows = start[whole[start]], windows[whole[start]]
    # more windows than a gram has around it share a lead only where text repeats itself
    start, windows, lead = _split(start, windows, lead[start], np.full(len(start), length - GRAM + 1))
    return owner[start], start, windows, lead, codes


def _split(start: np.ndarray, windows: np.ndarray, lead: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches cut into ones of at most ``most`` windows."""
    pieces = -(-windows // most)
    again = np.repeat(np.arange(len(start)), pieces)
    step = (np.arange(len(again)) - (np.cumsum(pieces) - pieces)[again]) * most[again]
    return start[again] + step, np.minimum(windows[again] - step, most[again]), lead[again]


def _leads(length: int, ranges: int):
    """The leads of each text, by range, and a sample of the different stretches of each lead."""
    def cut(lead: np.ndarray, values: np.ndarray) -> list[bytes]:
        bounds = np.searchsorted((lead >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
        return [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"], 1 << 20):
                owner, start, windows, lead, codes = _stretches(part, length)
                name = substring_hashes(codes, start, start + windows + length - 1)
                drawn = np.flatnonzero(name % np.uint64(SAMPLED) == 0)
                drawn = drawn[np.argsort(lead[drawn], kind="stable")]
                drawn_lead = lead[drawn]
                sample = (drawn_lead << np.uint64(32)) | (name[drawn] >> np.uint64(32))
                order = np.argsort(lead, kind="stable")
                lead, owner = lead[order], owner[order]
                lead = lead[np.r_[True, (lead[1:] != lead[:-1]) | (owner[1:] != owner[:-1])]] if len(lead) else lead
                lead = lead[np.r_[True, True, lead[2:] != lead[:-2]][:len(lead)]]  # two texts are several
                # the lower half and the range tell leads apart well enough
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(ranges), pa.int64()), pa.array(cut(lead, lead.astype(np.uint32)), pa.binary()),
                     pa.array(cut(drawn_lead, sample), pa.binary())],
                    names=["range", "leads", "sample"])
    return collect


def _repeated(busy_stretches: int):
    """Places of the leads that several texts have, and whether one is busy; leads that agree in their lower half count as one."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leads, sample = [np.zeros(0, np.uint32)], np.zeros(0, np.uint64)
        for batch in batches:
            leads += [np.frombuffer(blob.as_buffer(), np.uint32) for blob in batch["leads"]]
            sample = np.unique(np.concatenate([sample, *(np.frombuffer(blob.as_buffer(), np.uint64) for blob in batch["sample"])]))
        leads = np.sort(np.concatenate(leads))
        spots = np.unique(leads[1:][leads[1:] == leads[:-1]] % np.uint32(1 << SPOT_BITS)).astype(np.int64)
        lead, count = np.unique(sample >> np.uint64(32), return_counts=True)
        busy = np.isin(spots, (lead[count > busy_stretches // SAMPLED] % np.uint64(1 << SPOT_BITS)).astype(np.int64))
        for low in range(0, len(spots), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(spots[low:low + 100_000]), pa.array(busy[low:low + 100_000])],
                                             names=["spot", "busy"])
    return find


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The pieces of ``data`` as binary values."""
    ends = np.r_[0, np.cumsum(size)]
    flat = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])


def _shared_stretches(length: int, marked, busy, with_bytes: bool):
    """Stretches whose lead several texts may have; windows of busy leads one by one, led by their own hash."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch["text"], 1 << 20):
                owner, start, windows, lead, codes = _stretches(part, length)
                keep = is_marked(marked.value, lead % np.uint64(1 << SPOT_BITS))
                owner, start, windows, lead = owner[keep], start[keep], windows[keep], lead[keep]
                single = is_marked(busy.value, lead % np.uint64(1 << SPOT_BITS))
                pieces = np.where(single, windows, 1)
                start, windows, lead = _split(start, windows, lead, np.where(single, 1, windows))
                owner, single = np.repeat(owner, pieces), np.repeat(single, pieces)
                size = windows + length - 1
                name = substring_hashes(codes, start, start + size)
                lead = np.where(single, name >> np.uint64(32), lead).astype(np.uint32).view(np.int32)
                ids = batch["id"].to_numpy()[owner + part.first]
                if with_bytes and len(name):
                    order = np.argsort(name, kind="stable")
                    first = np.flatnonzero(np.r_[True, np.diff(name[order]) != 0])
                    one = order[first]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lead[one]), pa.array(np.minimum.reduceat(ids[order], first)),
                         pa.array(np.maximum.reduceat(ids[order], first)), _gather(part.data, start[one], size[one])],
                        names=["lead", "least", "most", "bytes"])
                elif not with_bytes:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lead), pa.array(name.view(np.int64)), pa.array(ids),
                         pa.array(start - part.offsets[owner])], names=["lead", "name", "id", "start"])
    return collect


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of their first ``depth`` symbols (0 to 256)."""
    padded = np.r_[data.astype(np.int64), np.zeros(7, np.int64)]
    key, width = np.zeros(len(data), np.int64), 7
    for i in range(7):
        key = (key << 9) | padded[i:i + len(data)]
    while True:
        order = np.argsort(key, kind="stable")
        if width >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.r_[1, ordered[1:] != ordered[:-1]])
        key = (rank << 32) | np.r_[rank[width:], np.zeros(min(width, len(rank)), np.int64)]
        width *= 2


def part_suffixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in order differs from the one before within ``length`` symbols.

    ``parted`` starts with the suffixes whose first symbols differ. In each
    round, two neighbours cX and cY are parted when X and Y already are, so
    common prefixes appear by increasing length.
    """
    place = np.empty(len(order) + 1, np.int64)
    place[order] = np.arange(len(order))
    place[-1] = 0
    after = place[order + 1]  # where each suffix stands without its first symbol
    first = data[order]
    parted = np.r_[True, first[1:] != first[:-1]]
    left = np.flatnonzero(~parted)
    for _ in range(length - 1):
        before = np.cumsum(parted, dtype=np.int32)
        new = before[after[left]] != before[after[left - 1]]
        parted[left[new]] = True
        left = left[~new]
    return parted


def first_holders(data: np.ndarray, size: np.ndarray, least: np.ndarray, length: int) -> np.ndarray:
    """For each byte, the smallest of ``least`` among the pieces that hold the ``length`` bytes from there.

    ``data`` holds pieces of the given sizes one after the other. The last
    ``length - 1`` values of each piece have no meaning.
    """
    spread = np.arange(len(data)) + np.repeat(np.arange(len(size)), size)  # leaves a gap after each piece
    symbols = np.zeros(len(data) + len(size), np.int16)
    symbols[spread] = data.astype(np.int16) + 1
    order = sort_suffixes(symbols, length)
    group = np.flatnonzero(part_suffixes(symbols, order, length))
    holder = np.repeat(least, size + 1)
    found = np.empty(len(symbols), np.int64)
    found[order] = np.repeat(np.minimum.reduceat(holder[order], group), np.diff(np.r_[group, len(symbols)]))
    return found[spread]


def _flat(pieces: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces, and where each piece starts and the last one ends."""
    pieces = pieces.cast(pa.large_binary()).combine_chunks()
    ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
    return np.frombuffer(pieces.buffers()[2], np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _different(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """One row for each different stretch of a lead, in the order of leads, and the names of the stretches."""
    lead, least, most = (rows[column].to_numpy() for column in ("lead", "least", "most"))
    data, ends = _flat(rows["bytes"])
    name = substring_hashes(prefix_codes(data), ends[:-1], ends[1:]).view(np.int64)
    order = np.lexsort((name, lead))
    lead, name = lead[order], name[order]
    first = np.flatnonzero(np.r_[True, (lead[1:] != lead[:-1]) | (name[1:] != name[:-1])])
    columns = [pa.array(lead[first]), pa.array(np.minimum.reduceat(least[order], first)),
               pa.array(np.maximum.reduceat(most[order], first)), rows["bytes"].take(pa.array(order[first]))]
    return pa.table(columns, names=["lead", "least", "most", "bytes"]), name[first]


def _answer(length: int):
    """Runs of windows with one first holder, for each different stretch that a later document repeats."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows, name = _different(rows)
        lead, least, most = (rows[column].to_numpy() for column in ("lead", "least", "most"))
        data, ends = _flat(rows["bytes"])
        size = np.diff(ends)
        new = np.r_[True, lead[1:] != lead[:-1]]
        several = ~(new & np.r_[new[1:], True])  # stretches that are not the only one with their lead
        holder, inside = np.repeat(least, size), np.repeat(several, size)
        if several.any():
            holder[inside] = first_holders(data[inside], size[several], least[several], length)
        owner = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(data)) - ends[:-1][owner]
        window = at <= size[owner] - length
        holder, owner, at = holder[window], owner[window], at[window]
        cut = np.flatnonzero(np.r_[True, (holder[1:] != holder[:-1]) | (owner[1:] != owner[:-1])])
        high = at[np.r_[cut[1:], len(at)] - 1] + length
        keep = holder[cut] < most[owner[cut]]
        cut, high = cut[keep], high[keep]
        asked, first = np.unique(owner[cut], return_index=True)
        runs = pa.StructArray.from_arrays([pa.array(at[cut]), pa.array(high), pa.array(holder[cut])], ["low", "high", "holder"])
        lists = pa.ListArray.from_arrays(np.r_[first, len(cut)].astype(np.int32), runs)
        return pa.RecordBatch.from_arrays([pa.array(lead[asked]), pa.array(name[asked]), lists],
                                          names=["lead", "name", "runs"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, enough = None, PORTION_BYTES
        for batch in batches:  # sorted by lead
            rows = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, rows]) if waiting else rows
            if waiting["bytes"].nbytes >= enough:
                lead = waiting["lead"].to_numpy()
                whole = int(np.searchsorted(lead, lead[-1]))  # the last lead may go on in the next batch
                if whole:
                    yield solve(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
                else:  # the same few stretches from many tasks
                    waiting, _ = _different(waiting)
                enough = max(PORTION_BYTES, 2 * waiting["bytes"].nbytes)
        if waiting:
            yield solve(waiting)
    return answer


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans: text if any is left out, sizes and the digest of the rest."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            data = (text.as_py() or "").encode()
            rest, at, removed, n_spans, end = [], 0, 0, 0, -1
            for span in sorted(spans or (), key=lambda s: (s["low"], s["high"])):
                low, high = span["low"], min(span["high"], len(data))
                if low > end:
                    n_spans += 1
                    rest.append(data[at:low])
                removed += max(0, high - max(low, end))
                at = end = max(end, high)
            rest = b"".join([*rest, data[at:]])
            rows.append((len(data), removed, n_spans, hashlib.sha256(rest).hexdigest(), rest))
        columns = zip(*rows) if rows else ((),) * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def find_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans``, the byte ranges (low, high) to remove, for each document that has any.

    Ranges may overlap. Null and short texts have none. Rows with a null id
    take no part; rows that share an id count as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    ranges = 1 + (docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // RANGE_BYTES
    leads = docs.select("text").mapInArrow(_leads(length, ranges), "range long, leads binary, sample binary")
    shared = stage(leads.repartitionById(ranges, F.col("range").cast("int")).mapInArrow(
        _repeated(BUSY_STRETCHES), "spot long, busy boolean"), "shared-leads")
    marked, busy = mark_spots(shared.select("spot")), mark_spots(shared.where("busy").select("spot"))
    pieces = docs.mapInArrow(_shared_stretches(length, marked, busy, True),
                             "lead int, least long, most long, bytes binary")
    grouped = pieces.repartition("lead").sortWithinPartitions("lead")
    answers = stage(grouped.mapInArrow(
        _answer(length), "lead int, name long, runs array<struct<low: long, high: long, holder: long>>"), "first-holders")
    places = docs.mapInArrow(_shared_stretches(length, marked, busy, False), "lead int, name long, id long, start long")
    found = places.join(answers, ["lead", "name"]).select("id", "start", F.inline("runs")).where("holder < id")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return found.groupBy("id").agg(F.collect_list(span).alias("spans"))


def cut_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept_sha256 and kept, the bytes that stay.

    Matches are judged on the texts as given and never cross documents. A
    null text counts as empty. An empty table gives an empty result.
    """
    spans = stage(find_repeats(docs, length, id_col, text_col), "repeated-spans")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = rows.join(spans, "id", "left").mapInArrow(
        _cut, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, "
              "kept_sha256 string, kept binary")
    return cut.withColumnRenamed("id", id_col)
