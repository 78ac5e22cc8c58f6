"""Word shingles of many texts at once, hashed with NumPy over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes of text hashed at once; bounds the working memory, except that one text is never split.
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, back): (sums[b] - sums[a]) * back[a] hashes values[a:b] wherever they stand, modulo 2**64."""
    n = len(values)
    room = max(CHUNK_BYTES * 2, 1 << n.bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(room, _BASE)[:n], out=sums[1:])
    return sums, _powers(room, pow(_BASE, -1, 1 << 64))[: n + 1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return (raw[ends[0] : ends[-1]], ends - ends[0]) if len(ends) else (raw[:0], np.zeros(1, np.int64))


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each, or one longer text."""
    _, ends = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words of each text).

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(ends) - 1, np.int64)
    lower = raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < n)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    sums, back = prefix_hashes(lower)
    found = (sums[last + 1] - sums[first]) * back[first]
    counts = np.diff(np.searchsorted(first, ends))
    return mix(found ^ (last - first).astype(np.uint64)), counts


def shingle_sets(raw: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of each text in turn, set size of each text).

    A text with fewer words than ``size`` has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, counts = word_hashes(raw, ends)
    if not len(words):
        return words, counts
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - starts[owner]
    full = place <= counts[owner] - size
    at = np.flatnonzero(full | ((place == 0) & (counts[owner] < size)))
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = place[at] + k < counts[owner[at]]
        step = np.where(there, words[np.minimum(at + k, len(words) - 1)], np.uint64(k + 1))
        value = mix(value * np.uint64(_BASE) + step)
    who = owner[at]
    order = np.lexsort((value, who))
    value, who = value[order], who[order]
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (who[1:] != who[:-1])
    return value[keep], np.bincount(who[keep], minlength=len(counts))
