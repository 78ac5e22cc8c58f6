"""Alignment of two tokenizers' tokens over the same bytes, and how often their tokens meet in a corpus."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.bpe import BYTE_LETTERS
from riskloom.llm.shingles import chunks, text_bytes
from riskloom.llm.storage import stored

#: How the piece tokenizer writes a space.
MARK = "▁"
#: Memory that one worker gives to known fragments, and fragments that it handles at once.
REMEMBERED, FRAGMENTS = 64 << 20, 100_000
#: Bits that a token id takes; vocabularies may not be larger.
ID_BITS = 16
#: Pairs, the most frequent ones, whose counts every task receives. Those of other pairs are joined.
FREQUENT = 1 << 20
SPANS = {"ids": "<u2", "bytes": "u1"}


def fragment_starts(raw: np.ndarray) -> np.ndarray:
    """Places of the spaces that follow a character other than white space; no token reaches over one.

    Where the bytes before a space may be white space beyond ASCII, there is no cut.
    """
    solid = ~np.isin(raw, np.frombuffer(b"\t\n\v\f\r\x1c\x1d\x1e\x1f ", np.uint8))
    solid[1:] &= (raw[1:] < 0x80) | ~np.isin(raw[:-1], np.frombuffer(b"\xc2\x80\x81\x9a", np.uint8))
    return np.flatnonzero((raw[1:] == 32) & solid[:-1]) + 1


class TokenSpans:
    """Encodes texts with a byte-level and with a piece tokenizer, and tells how many bytes each token covers.

    Texts are cut into fragments that no token crosses. Distinct fragments are encoded once, many at a
    time, and remembered.
    """

    def __init__(self, bytes_path: str, pieces_path: str):
        with open(bytes_path, encoding="utf-8") as file:
            known = json.load(file)["model"]["vocab"]
        if not all(chr(letter) in known for letter in BYTE_LETTERS.values()):
            raise ValueError("the first vocabulary must be a byte-level one")
        self.a = Tokenizer.from_file(bytes_path)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        self.b = SentencePieceProcessor(model_file=pieces_path)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("pieces may have spaces only at their start")
        lengths_a = np.zeros(max(known.values()) + 1, np.int64)
        lengths_a[list(known.values())] = [len(token) for token in known]
        self.lengths = lengths_a, np.array([1 if self.b.is_byte(k) else len(p.replace(MARK, " ").encode()) for k, p in enumerate(pieces)])
        if max(map(len, self.lengths)) > 1 << ID_BITS or max(n.max() for n in self.lengths) > 255:
            raise ValueError(f"vocabularies may have {1 << ID_BITS} tokens of 255 bytes at most")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.held = 0
        self.tokens = [np.zeros((0, 2), np.int32) for _ in "ab"]
        self.stops = [np.zeros(1, np.int64) for _ in "ab"]

    def _ends(self, data: bytes) -> list[np.ndarray]:
        """(id, end in bytes) of each token, per tokenizer; none where the tokens don't restore the text."""
        text = data.decode()
        found = self.a.encode(text, add_special_tokens=False)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        places = np.concatenate([[0], np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))])
        # The piece tokenizer adds the first space itself, but not before nothing.
        pieces = self.b.encode(data[1:], return_type="offset_mapping") if data[1:] else {"ids": [self.b.piece_to_id(MARK)], "offsets": [(-1, 0)]}
        spans = places[np.array(found.offsets, np.int64).reshape(-1, 2)], np.array(pieces["offsets"], np.int64).reshape(-1, 2) + 1
        return [self._refined(np.array(ids, np.int64), span, lengths) for ids, span, lengths in zip((found.ids, pieces["ids"]), spans, self.lengths)]

    @staticmethod
    def _refined(ids: np.ndarray, spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A span's end is a certain cut, unless it is empty or the next token begins before it or ends with it.

        Such tokens share a character, and the bytes that they decode to tell where each of them ends.
        """
        ends = spans[:, 1]
        shared = spans[:, 0] == ends
        shared[:-1] |= (spans[1:, 0] < ends[:-1]) | (spans[1:, 1] == ends[:-1])
        decoded = np.cumsum(lengths[ids])
        ends = np.where(shared, decoded, ends)
        return np.stack([ids, ends], 1)[: len(ids) if (ends == decoded).all() else 0]

    def _learn(self, fragments: list[bytes]) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """Per tokenizer, tokens of the fragments and the number that each has, in parts.

        They are encoded as one text, which is right unless one that isn't the last ends with white space.
        """
        data = b"".join(fragments)
        found = self._ends(data)
        if not all(len(tokens) and tokens[-1, 1] == len(data) for tokens in found):
            if len(fragments) > 1:
                half = len(fragments) // 2
                return [a + b for a, b in zip(self._learn(fragments[:half]), self._learn(fragments[half:]))]
            found = [tokens[:0] for tokens in found]
        cuts = np.cumsum([len(f) for f in fragments])
        self.numbers.update(zip(fragments, range(len(self.numbers), len(self.numbers) + len(fragments))))
        self.held += len(data) + 250 * len(fragments)
        return [[(np.diff(np.searchsorted(t[:, 1], cuts, "right"), prepend=0), np.stack([t[:, 0], np.diff(t[:, 1], prepend=0)], 1).astype(np.int32))] for t in found]

    def _block(self, fragments: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        if self.held > REMEMBERED:
            self.forget()
        new = [f for f in dict.fromkeys(fragments) if f not in self.numbers]
        alone = {f for f in new if f.decode()[-1].isspace() or MARK.encode() in f}
        parts = [self._learn(group) for group in [[f for f in new if f not in alone], *([f] for f in alone)] if group]
        for side in (0, 1) if parts else ():
            self.tokens[side] = np.concatenate([self.tokens[side], *(tokens for part in parts for _, tokens in part[side])])
            sizes = np.concatenate([n for part in parts for n, _ in part[side]])
            self.stops[side] = np.concatenate([self.stops[side], self.stops[side][-1] + np.cumsum(sizes)])
        numbers = np.fromiter(map(self.numbers.__getitem__, fragments), np.int64, len(fragments))
        out = []
        for stops, tokens in zip(self.stops, self.tokens):
            sizes = stops[numbers + 1] - stops[numbers]
            places = np.repeat(stops[numbers + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            out.append((sizes, tokens[places]))
        return out

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer, the number of tokens of each text and (id, bytes) of all tokens in turn.

        Every text begins with the added space. One that the tokens of either tokenizer don't restore has none.
        """
        raw = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        marks = np.zeros(len(raw) + 1, bool)
        marks[fragment_starts(raw)] = marks[bounds] = True
        cuts = np.flatnonzero(marks)
        blocks = []
        for at in range(0, len(cuts) - 1, FRAGMENTS):
            some = cuts[at : at + FRAGMENTS + 1]
            blocks.append(self._block(np.insert(raw[some[0] : some[-1]], some[1:-1] - some[0], 0xFF).tobytes().split(b"\xff")))
        first = np.searchsorted(cuts, bounds[:-1])
        sizes, tokens = zip(*((np.concatenate([b[side][0] for b in blocks]), np.concatenate([b[side][1] for b in blocks])) for side in (0, 1)))
        whole = np.minimum.reduceat(np.minimum(*sizes), first) > 0
        counts = [np.add.reduceat(n, first) for n in sizes]
        return [(n * whole, t if whole.all() else t[np.repeat(whole, n)]) for n, t in zip(counts, tokens)]


@lru_cache(maxsize=1)
def _spans(bytes_path: str, pieces_path: str) -> TokenSpans:
    return TokenSpans(bytes_path, pieces_path)


def token_spans(df: DataFrame, bytes_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each whole text's tokens under both tokenizers: key, ids_a, bytes_a, ids_b, bytes_b.

    Both see the text after one added space. The ids are packed as little-endian unsigned 16-bit integers,
    and ``bytes_a`` and ``bytes_b`` say in one byte each how many bytes of the text a token covers. Strings of special tokens are plain text. Null and empty texts have no tokens, nor has
    a text that the tokens of either tokenizer don't restore. A run without spaces is encoded in one piece.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = _spans(bytes_path, pieces_path)
        for batch in (part for whole in batches for part in chunks(whole, "_text")):
            texts = [value.encode() if value else b"" for value in batch.column("_text").to_pylist()]
            full = np.array([len(t) > 0 for t in texts])
            columns = [batch.column("_key")]
            for sizes, tokens in spans.encode([b" " + t for t in texts if t]) if full.any() else [(0, np.zeros((0, 2), np.int32))] * 2:
                ends = np.zeros(len(texts) + 1, np.int64)
                ends[1:][full] = sizes
                ends = np.cumsum(ends)
                for k, kind in enumerate(SPANS.values()):
                    packed = tokens[:, k].astype(kind)
                    buffers = [None, pa.py_buffer((ends * packed.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(packed))]
                    columns.append(pa.Array.from_buffers(pa.binary(), len(texts), buffers))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [key, *(f"{name}_{side}" for side in "ab" for name in SPANS)]
    return df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, f"`{key}` {kind}, " + ", ".join(f"{name} binary" for name in names[1:]))


class Met:
    """Where the tokens of both sides meet, for a batch of token spans.

    The ends of all tokens cut the bytes into stretches, each in one token of either side. So every
    stretch is one link, and an end of both sides closes a group.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.ids, ends, self.rows = [], [], []
        for side in "ab":
            ids, sizes = (np.frombuffer(b"".join(batch.column(f"{name}_{side}").to_pylist()), kind) for name, kind in SPANS.items())
            self.ids.append(ids.astype(np.int64))
            ends.append(np.cumsum(sizes, dtype=np.int64) - 1)
            self.rows.append(np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(f"bytes_{side}")).to_numpy(zero_copy_only=False))]).astype(np.int64))
        marks = np.zeros((2, ends[0][-1] + 1 if len(ends[0]) else 0), bool)
        marks[0, ends[0]] = marks[1, ends[1]] = True
        self.cuts = np.flatnonzero(marks[0] | marks[1])
        self.closes = marks[:, self.cuts]
        self.at = [np.cumsum(c) - c for c in self.closes]
        #: Stretches and groups before each row's first token.
        text_ends = np.concatenate([[-1], ends[0]])[self.rows[0]]
        self.links = np.searchsorted(self.cuts, text_ends, "right")
        self.both = self.closes[0] & self.closes[1]
        self.groups = np.concatenate([[0], np.cumsum(self.both)])[self.links]

    def pairs(self) -> np.ndarray:
        """One number for the two ids of every link."""
        return (self.ids[0][self.at[0]] << ID_BITS) | self.ids[1][self.at[1]]

    def group_texts(self, words: pa.Array) -> pa.Array:
        """The groups of each row, as ``a1,a2|b1;a3|b2,b3``; ``words`` are from :func:`_id_words`."""
        width = len(words) // 4
        ends = np.flatnonzero(self.both)
        upto = [np.concatenate([[0], a[ends] + 1]) for a in self.at]
        total = [len(i) for i in self.ids]
        order = np.zeros(sum(total), np.int64)
        for side, mark in enumerate((1, 2)):
            tokens = np.diff(upto[side])
            others = upto[0][1:] if side else upto[1][:-1]
            value = self.ids[side].copy()
            value[upto[side][1:] - 1] += mark * width
            if side:
                last = self.rows[1][1:][np.diff(self.rows[1]) > 0] - 1
                value[last] += width
            order[np.arange(total[side]) + np.repeat(others, tokens)] = value
        return pc.binary_join(pa.ListArray.from_arrays(pa.array((self.rows[0] + self.rows[1]).astype(np.int32)), words.take(pa.array(order))), "")


@lru_cache(maxsize=1)
def _id_words() -> pa.Array:
    """Every id in decimal digits before a comma, a bar, a semicolon and nothing."""
    return pa.array([f"{k}{end}" for end in (",", "|", ";", "") for k in range(1 << ID_BITS)])


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 300) -> Iterator[pa.RecordBatch]:
    # A worker that encoded texts before doesn't need its fragments any more.
    _spans.cache_clear()
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def token_groups(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Groups of tokens between the places where tokens of both sides end.

    Returns key, n_a, n_b, n_groups, n_links and ``groups``: the ids of each group as ``a1,a2|b1;a3|b2,b3``,
    empty without tokens. A link is a pair of tokens that share bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            met = Met(batch)
            counts = [pa.array(np.diff(n).astype(np.int64)) for n in (*met.rows, met.groups, met.links)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *counts, met.group_texts(_id_words())], [key, "n_a", "n_b", "n_groups", "n_links", "groups"])

    return spans.mapInArrow(run, f"`{key}` {spans.schema[key].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups string")


def pair_counts(spans: DataFrame) -> DataFrame:
    """(pair, n, best): the number of texts that link two ids, and whether no pair of the same first id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            met = Met(batch)
            row = np.repeat(np.arange(len(batch)), np.diff(met.links))
            seen = np.sort((row << 2 * ID_BITS) | met.pairs())
            seen = seen[np.diff(seen, prepend=-1) > 0]
            pairs, n = np.unique(seen & ((1 << 2 * ID_BITS) - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = stored(spans.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("_a")).agg(F.max("n").alias("_most"))
    # One row for each id of the first vocabulary, at most.
    return counts.join(F.broadcast(most), first == F.col("_a")).select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def link_counts(spans: DataFrame, counts: DataFrame, key: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """(key, n_best, count_sum) over each text's links, with the corpus-wide ``counts`` of their pairs.

    ``n_best`` counts links with a ``best`` pair. The counts of the ``frequent`` most frequent pairs go to
    every task, 17 bytes each; links of other pairs are joined with theirs. Texts without links are missing.
    """
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).orderBy("pair").toArrow()
    pairs, n, best = (top[name].to_numpy() for name in ("pair", "n", "best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            met = Met(batch)
            wanted = met.pairs()
            place = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            known = pairs[place] == wanted if len(pairs) else np.zeros(len(wanted), bool)
            sums = [np.concatenate([[0], np.cumsum(v)])[met.links] for v in (known * best[place], known * n[place], ~known)] if len(pairs) else [met.links * 0, met.links * 0, met.links]
            rest = pa.ListArray.from_arrays(pa.array(sums[2].astype(np.int32)), pa.array(wanted[~known]))
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(np.diff(s).astype(np.int64)) for s in sums[:2]), rest], [key, "n_best", "count_sum", "rest"])

    kind = spans.schema[key].dataType.simpleString()
    found = stored(spans.mapInArrow(run, f"`{key}` {kind}, n_best long, count_sum long, rest array<long>"))
    rest = found.select(key, F.explode("rest").alias("pair")).join(counts, "pair").select(key, F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum"))
    return found.drop("rest").unionByName(rest).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
