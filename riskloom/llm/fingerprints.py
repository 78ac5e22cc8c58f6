"""Document fingerprints from locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases at places that depend on the few characters
around them alone. The phrases' names are parsed in the same way, level upon level, so a passage gets
the same names wherever it stands, but for those at its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.shingles import chunks, mix, text_bytes

#: Levels of phrases, and the first whose names count. Its phrases span 6 bytes on average, the next one's 15.
LEVELS, FROM = 3, 2
#: Symbols parsed at once, and phrase symbols read on either side of them; no cut depends on more.
BLOCK, CONTEXT = 4 << 20, 32
#: Names kept in a fingerprint: those with the smallest hashes.
NAMES = 64


def _coins(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label below 6 for every symbol, different from both neighbours' where their symbols differ.

    In each round a symbol is named after the lowest bit in which it differs from the one before it: where
    that bit is, and whether it is set. ``first`` marks symbols without one before them.
    """
    labels = symbols
    for _ in range(4 if symbols.dtype == np.uint64 else 3):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differ = labels ^ before
        place = np.bitwise_count((differ & (~differ + labels.dtype.type(1))) - labels.dtype.type(1))
        labels = (2 * place + ((labels >> place.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    return labels


def _beyond(new: np.ndarray, at: int, step: int) -> int:
    """Place of the CONTEXTth run of symbols before (-1) or after (1) a place, or the end there."""
    width = 4 * CONTEXT
    while True:
        low, high = (max(0, at - width), at) if step < 0 else (at, min(len(new), at + width))
        found = np.flatnonzero(new[low:high])
        if len(found) > CONTEXT:
            return low + int(found[-CONTEXT if step < 0 else CONTEXT])
        if (low, high)[step > 0] == (0, len(new))[step > 0]:
            return (low, high)[step > 0]
        width *= 4


def _parse(symbols: np.ndarray, first: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, name) of each phrase. Equal symbols in a row count as one with their number."""
    runs = np.flatnonzero(new)
    length = np.diff(runs, append=len(symbols))
    symbols, first = symbols[runs], first[runs]
    labels = _coins(symbols, first)
    # A phrase begins at a text's start and at labels greater than both neighbours', which the second and
    # the last symbol of a text don't have.
    peak = first.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[:-2] & ~first[2:]
    starts = np.flatnonzero(peak)
    sizes = np.diff(starts, append=len(symbols))
    values = mix(symbols + length.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    names = np.zeros(len(starts), np.uint64)
    left, step = np.arange(len(starts)), 0
    while len(left):
        names[left] = (names[left] ^ values[starts[left] + step]) * np.uint64(0x9E3779B97F4A7C15)
        step += 1
        left = left[sizes[left] > step]
    return runs[starts], mix(names)


def phrases(symbols: np.ndarray, texts: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several texts in turn, and the texts' bounds among them.

    ``texts`` holds the texts' bounds among the symbols. Long ones are parsed in blocks, which changes nothing.
    """
    first = np.zeros(len(symbols), bool)
    first[texts[:-1][np.diff(texts) > 0]] = True
    new = first.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    starts, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at in range(0, len(symbols), block):
        low, high = _beyond(new, at, -1), _beyond(new, min(at + block, len(symbols)), 1)
        start, name = _parse(symbols[low:high], first[low:high], new[low:high])
        inside = (start + low >= at) & (start + low < at + block)
        starts.append(start[inside] + low)
        names.append(name[inside])
    return np.concatenate(names), np.searchsorted(np.concatenate(starts), texts)


def sketch(symbols: np.ndarray, texts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` smallest distinct 32-bit hashes of each text's phrase names, and how many each text has."""
    parts = []
    for level in range(1, LEVELS + 1):
        symbols, texts = phrases(symbols, texts)
        if level >= FROM:
            owner = np.repeat(np.arange(len(texts) - 1, dtype=np.int64), np.diff(texts))
            parts.append((owner << 32) | (mix(symbols + np.uint64(level)) >> np.uint64(32)).astype(np.int64))
    keys = np.sort(np.concatenate(parts))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    owner = keys >> 32
    before = np.searchsorted(owner, np.arange(len(texts)))
    keep = np.arange(len(keys)) - before[owner] < count
    return keys[keep] & 0xFFFFFFFF, np.minimum(np.diff(before), count)


def fingerprints(df: DataFrame, texts: dict[str, str], names: int = NAMES) -> DataFrame:
    """Put fingerprints in the place of text columns; ``texts`` says what each column's fingerprint is called.

    A fingerprint holds the hashes of up to ``names`` phrases of the whole text in rising order (array of
    long). Equal texts have equal fingerprints. A null or empty text has an empty one, any other at least
    one hash.
    """
    kept = [name for name in df.columns if name not in texts]
    schema = df.select(*kept, *(F.array(F.lit(0).cast("long")).alias(out) for out in texts.values())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in kept]
            for text in texts:
                lists = []
                for part in chunks(batch.select([text]), text):
                    found, sizes = sketch(*text_bytes(part.column(text)), names)
                    lists.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(found)))
                columns.append(pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.mapInArrow(run, schema)


def likeness(a: str, b: str, names: int = NAMES) -> Column:
    """Share of the phrases of two texts that both have, estimated from their fingerprints (0 to 1).

    Of the smallest hashes of both together, those in both fingerprints count. Two empty ones are alike.
    """
    joined = F.slice(F.array_sort(F.array_union(a, b)), 1, names)
    common = F.size(F.array_intersect(F.array_intersect(a, b), joined))
    return F.when(F.size(joined) == 0, F.lit(1.0)).otherwise(common / F.size(joined))


def as_text(fingerprint: str) -> Column:
    """A fingerprint's hashes as eight hexadecimal digits each."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")
