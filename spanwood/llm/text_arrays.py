"""Texts of an Arrow batch as flat byte arrays, so that numpy can work on many at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_TEXTS = 4096
_RANDOM = np.random.default_rng(20_011)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


class Texts(NamedTuple):
    """Consecutive texts: rows ``first`` on of the batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Runs of non-space bytes in order; the words of text i are ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def texts(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``max_bytes``; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), at + MAX_TEXTS, len(column))
        yield Texts(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words are runs without ASCII white space; none crosses into the next text."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    change = np.diff(inside)
    start, end = change[:-1] == 1, change[1:] == -1
    joint = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    joint = joint[(inside[joint] == 1) & (inside[joint + 1] == 1)]  # a word that would run on into the next text
    start[joint], end[joint - 1] = True, True
    start = np.flatnonzero(start)
    return Words(start, np.flatnonzero(end) + 1, np.searchsorted(start, offsets))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if len(_POWERS[base]) < n:
        grown = np.full(max(n, 2 * len(_POWERS[base])), base, np.uint64)
        grown[0] = 1
        _POWERS[base] = np.multiply.accumulate(grown)
    return _POWERS[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: equal substrings give equal values of ``substring_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings from ``start`` to ``end``, from ``prefix_codes`` of their text."""
    inverse = pow(_BASE, -1, 2**64)
    return mix((sums[end] - sums[start]) * powers(inverse, len(sums))[start])


def shingles(part: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every run of ``width`` words, lower-cased in A-Z.

    A text with fewer words gives its whole sequence as one; one without words gives nothing.
    """
    words = split_words(part.data, part.offsets)
    codes = substring_hashes(prefix_codes(LOWER[part.data]), words.start, words.end)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(len(count)), count)
    length = np.minimum(count, width)[owner]
    place = np.arange(len(owner)) - words.first[:-1][owner]
    starts = np.flatnonzero(place + length <= count[owner])
    joined = np.zeros(len(starts), np.uint64)
    for i in range(width):
        there = length[starts] > i
        joined[there] = mix(joined[there] + codes[starts[there] + i] + np.uint64(i + 1))
    return owner[starts], joined
