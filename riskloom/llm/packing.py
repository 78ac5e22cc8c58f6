"""Cut documents into token pieces and pack them into as few training sequences as possible."""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bpe import BYTE_LETTERS
from riskloom.llm.numbering import numbered

#: How byte-level vocabularies without a stated pattern split text into words. Quantifiers that never give
#: back what they took keep the matcher's stack small on long runs.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"""
#: A long run of white space before something else, and the shortest text that is searched for one.
GAP, LONG = re.compile("(?<![^\\S\x1c-\x1f])[^\\S\x1c-\x1f]{50000,}+(?=[\\S\x1c-\x1f])"), 50_000


@lru_cache(maxsize=2)
def _byte_encoding(path: str) -> tiktoken.Encoding:
    """Encoding with the vocabulary of a byte-level BPE file, whose ids follow the order of merging."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    letters = {chr(BYTE_LETTERS.get(byte, byte)): byte for byte in range(256)}
    special = {token["content"]: token["id"] for token in stated["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in stated["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def _encoded(encoding: tiktoken.Encoding, text: str) -> list[np.ndarray]:
    """Ids of a text in parts. The last character of a run of white space goes with the word after it.

    So a text may be cut before it, and no long run is then matched with something behind it.
    """
    cuts = [0, *(m.end() - 1 for m in GAP.finditer(text)), len(text)] if len(text) > LONG else [0, len(text)]
    return [encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:])]


def token_pieces(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = 1024, end: int = 2) -> DataFrame:
    """Pieces of each whole text's ids, ended by the id ``end``: key, piece, start, length, tokens.

    Only a document of more than ``capacity`` tokens is cut; its first piece takes what does not fill
    a whole one. ``tokens`` holds the ids as little-endian unsigned 32-bit integers. A null or empty
    text is a piece with the end id alone.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _byte_encoding(vocabulary)
        last = np.array([end], "<u4")
        for batch in batches:
            rows, pieces, starts, sizes, tokens = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                ids = np.concatenate([*_encoded(encoding, value.as_py() or ""), last])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    sizes.append(b - a)
                    tokens.append(ids[a:b].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary())],
                [key, "piece", "start", "length", "tokens"],
            )

    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, tokens binary")


class OpenBins:
    """Open bins by remaining capacity, with a segment tree that finds the tightest fit.

    Bins with equal room are kept as runs (first bin, number of bins), so any number of them takes
    little memory.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.runs: dict[int, deque[tuple[int, int]]] = {}

    def _mark(self, room: int, used: bool) -> None:
        node = room + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, bins: int) -> None:
        if room and bins:
            self.runs.setdefault(room, deque()).append((first, bins))
            self._mark(room, True)

    def take(self, size: int) -> tuple[int, int, int] | None:
        """Remove the run with the least room of at least ``size``: (room, first bin, bins)."""
        node = size + self.leaves
        if not self.used[node]:
            while node > 1 and (node % 2 or not self.used[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        run = self.runs[room].popleft()
        if not self.runs[room]:
            self._mark(room, False)
        return room, *run


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns runs (length, first piece, pieces per bin, first bin, offset in the bin): pieces of one
    length, in their numbers' order, fill consecutive bins. There are as many runs as lengths times
    capacities at most, however many pieces there are.
    """
    open_bins, bins, plan = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        piece, left = 0, counts[length]
        while left:
            found = open_bins.take(length)
            if not found:
                fresh = -(-left // (capacity // length))
                found = (capacity, bins, fresh)
                bins += fresh
            room, first, there = found
            each = room // length
            full = min(there, left // each)
            plan.append((length, piece, each, first, capacity - room))
            open_bins.add(room - each * length, first, full)
            piece, left = piece + full * each, left - full * each
            if full < there and left < each:
                if left:
                    open_bins.add(room - left * length, first + full, 1)
                    open_bins.add(room, first + full + 1, there - full - 1)
                    piece, left = piece + left, 0
                else:
                    open_bins.add(room, first + full, there - full)
    return plan


def pack(pieces: DataFrame, capacity: int = 1024, spread: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The driver plans with the number of pieces of each length alone; every piece then finds its
    place by its number among those of its length. ``pieces`` is read three times, so pass a stored
    table. An empty table stays empty.
    """
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError("every piece needs a length from 1 to the capacity")
    plan = np.array(best_fit_plan(counts, capacity) or [(0, 0, 1, 0, 0)], np.int64)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shift = max(1, max(counts.values(), default=0)).bit_length()
    starts = (plan[:, 0] << shift) + plan[:, 1]
    ranked = numbered(pieces, "length", list(spread), "_rank", sum(counts.values()))
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("length", "_rank"))
            row = plan[np.searchsorted(starts, (length << shift) + rank, "right") - 1]
            ahead = rank - row[:, 1]
            new = {"sequence_id": row[:, 3] + ahead // row[:, 2], "offset": row[:, 4] + ahead % row[:, 2] * length}
            yield pa.RecordBatch.from_arrays([pa.array(new[n]) if n in new else batch.column(n) for n in names], names)

    return ranked.mapInArrow(run, schema)
