"""Byte-pair encoding and decoding with vocabularies stored in the JSON form of the tokenizers library."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from riskloom.llm.shingles import chunks

#: Encoded white-space-free pieces that one worker remembers; beyond that it starts afresh.
REMEMBERED = 200_000
#: What regular expressions over Unicode text call white space. str.split() also cuts at U+001C to U+001F.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Byte-level vocabularies write visible Latin-1 characters as they are and other bytes from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + k for k, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class FragmentEncoder(dict):
    """Piece of text without white space -> its token ids as little-endian 32-bit bytes.

    Within a word, two neighbouring symbols that stand side by side in no token of the vocabulary can
    never be merged, so every such pair marks a certain cut. The fragments between the cuts are
    encoded on their own and their ids joined. Only vocabularies that drop white space and mark word
    ends are supported.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        self.end = model["end_of_word_suffix"]
        if not self.end:
            raise ValueError("the vocabulary must mark the ends of words")
        self.rules = Tokenizer.from_file(path)
        self.ids = model["vocab"] | {token["content"]: token["id"] for token in stated["added_tokens"]}
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in stated["added_tokens"]) + ")")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.last = self.rules.model
        self.inner = models.BPE(vocab=model["vocab"], merges=[m for m in merges if not m[1].endswith(self.end)])
        self.joined = {t[k : k + 2] for t in (t.removesuffix(self.end) for t in model["vocab"]) for k in range(len(t) - 1)}
        self.fragments: dict[str, bytes] = {}
        self.plain = self._plain_words(stated)

    @staticmethod
    def _plain_words(stated: dict) -> regex.Pattern | None:
        """The word pattern, if the file's rules are: compose, squeeze white space, lower-case, match words."""
        steps = [step["type"] for step in stated["normalizer"].get("normalizers", [])]
        first = stated["pre_tokenizer"].get("pretokenizers", [{}])[0]
        if steps == ["NFC", "Replace", "Lowercase"] and (first.get("behavior"), first.get("invert")) == ("Removed", True):
            return regex.compile(first["pattern"]["Regex"])
        return None

    def words(self, text: str) -> list[str]:
        """Words of a text without white space, written with one letter per byte."""
        if self.plain is None or "\u03a3" in text:  # Python lower-cases a final sigma in its own way
            return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]
        if text.isascii() and text.isprintable():
            return self.plain.findall(text.lower())
        found = self.plain.findall(normalize("NFC", text).lower())
        return [word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(BYTE_LETTERS) for word in found]

    def fragment(self, text: str, last: bool) -> bytes:
        key = text + self.end if last else text
        found = self.fragments.get(key)
        if found is None:
            if len(self.fragments) >= REMEMBERED:
                self.fragments.clear()
            tokens = (self.last if last else self.inner).tokenize(text)
            found = self.fragments[key] = array("i", [t.id for t in tokens]).tobytes()
        return found

    def word(self, word: str) -> bytes:
        joined = self.joined
        cuts = [k for k, pair in enumerate(map(str.__add__, word, word[1:]), 1) if pair not in joined]
        if not cuts:
            return self.fragment(word, True)
        inner = [self.fragment(word[a:b], False) for a, b in zip([0, *cuts], cuts)]
        return b"".join(inner) + self.fragment(word[cuts[-1] :], True)

    def __missing__(self, piece: str) -> bytes:
        if self.special.search(piece):
            parts = [part for part in self.special.split(piece) if part]
            found = [array("i", [self.ids[p]]).tobytes() if self.special.fullmatch(p) else self[p] for p in parts]
        else:
            found = [self.word(word) for word in self.words(piece)]
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = b"".join(found)
        return self[piece]

    def encode(self, text: str) -> bytes:
        pieces = SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=2)
def _encoder(path: str) -> FragmentEncoder:
    return FragmentEncoder(path)


@lru_cache(maxsize=2)
def _tokens(path: str) -> pa.Array:
    """Token strings by id."""
    rules = Tokenizer.from_file(path)
    return pa.array([rules.id_to_token(k) for k in range(rules.get_vocab_size(with_added_tokens=True))], pa.string())


def encode(df: DataFrame, vocabulary: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``, the token ids of each whole text (array of int); a null text has none."""
    schema = df.drop(out).withColumn(out, F.array(F.lit(0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in (part for whole in batches for part in chunks(whole, text)):
            ids = [encoder.encode(value or "") for value in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            kept = [name for name in batch.schema.names if name != out]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.ListArray.from_arrays(pa.array(ends), values)], [*kept, out])

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that the ids stand for, special tokens included.

    A vocabulary without a decoder of its own gives its token strings joined by spaces. Null ids
    give an empty text.
    """
    if Tokenizer.from_file(vocabulary).decoder is not None:
        raise ValueError("only vocabularies without a decoder are supported")
    schema = df.drop(out).withColumn(out, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(vocabulary)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            lists = batch.column(ids)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
            words = tokens.take(pc.list_flatten(lists))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words), " ")
            kept = [name for name in batch.schema.names if name != out]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), joined], [*kept, out])

    return df.mapInArrow(run, schema)
