"""Alignment of two tokenizers against a comparison token by token."""

import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import alignment
from riskloom.llm.bpe import BYTE_LETTERS
from riskloom.llm.storage import stored

LETTERS = {chr(BYTE_LETTERS.get(byte, byte)): byte for byte in range(256)}

# Made up for the test: white space of all kinds, characters of several bytes, byte fallback, special tokens' strings.
TEXTS = [
    None, "", " ", "  ", "a", "a ", "a  \n", "   x", "hello  wörld 漢𝄞x <0x41> <s> a\nb <|endoftext|>", "a▁b c", "x▁ y",
    "　 y　 z  ", "é é é", "\x1c a\x00b \x85 c", "12,5 it's  don't\n\n\n x\t y ", "\U0001f600 \U0001f600\U0001f469‍", "á b",
    "the same words", "the same words", "the same  words", "x" * 3000, " " * 3000 + "x", "漢字" * 500,
]


def tokens(text, a, b):
    """Per tokenizer, (id, first byte, end) of each token; none where they don't restore the text."""
    if not text:
        return [], []
    found = a.encode(" " + text, add_special_tokens=False)
    plain = [(i, bytes(LETTERS[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    pieces = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    out = []
    for side in (plain, pieces):
        if b"".join(x for _, x in side) != (" " + text).encode():
            return [], []
        at, spans = 0, []
        for i, data in side:
            spans.append((i, at, at + len(data)))
            at += len(data)
        out.append(spans)
    return out


def expected(texts):
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    every = [tokens(text, a, b) for text in texts]
    links = [[(i, j) for i, s, e in x for j, t, f in y if s < f and t < e] for x, y in every]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    rows = []
    for (x, y), pairs in zip(every, links):
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        groups = [tuple(",".join(str(i) for i, _, e in side if low < e <= cut) for side in (x, y)) for low, cut in zip([0, *cuts], cuts)]
        best = sum(counts[p] == most[p[0]] for p in pairs)
        rows.append((len(x), len(y), len(cuts), len(pairs), best, sum(counts[p] for p in pairs), ";".join("|".join(g) for g in groups)))
    return rows


def test_alignment_equals_comparing_all_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumnRenamed("doc_id", "_key")
    folder = os.environ["TOKENIZER_DIR"]
    spans = stored(alignment.token_spans(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", key="_key"))
    counts = stored(alignment.pair_counts(spans))
    groups = {r["_key"]: r for r in alignment.token_groups(spans, "_key").collect()}
    want = expected(TEXTS)
    # With all counts at hand, with some joined, and with all joined.
    for frequent in (1 << 20, 20, 0):
        sums = {r["_key"]: r for r in alignment.link_counts(spans, counts, "_key", frequent).collect()}
        found = []
        for k in range(len(TEXTS)):
            g, s = groups[k], sums[k]
            found.append((g["n_a"], g["n_b"], g["n_groups"], g["n_links"], s["n_best"], s["count_sum"], g["groups"]))
        assert found == want


def test_no_rows_give_none(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    spans = stored(alignment.token_spans(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    assert alignment.token_groups(spans).count() == 0
    assert alignment.link_counts(spans, alignment.pair_counts(spans)).count() == 0
