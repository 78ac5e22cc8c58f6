"""Fingerprints: equal passages keep their phrases, and long texts are parsed like short ones."""

import random

import numpy as np

from riskloom.llm import fingerprints as fp


def prose(words, seed):
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(2, 9))) for _ in range(words))


def parsed(text, block=fp.BLOCK):
    data = np.frombuffer(text.encode(), np.uint8)
    return fp.phrases(data, np.array([0, len(data)]), block)[0].tolist()


def test_a_passage_has_the_same_phrases_wherever_it_stands():
    passage = prose(300, 1)
    alone, moved = parsed(passage), parsed(prose(7, 2) + "  " + passage + prose(9, 3))
    inner = alone[4:-4]
    assert any(moved[k : k + len(inner)] == inner for k in range(len(moved)))


def test_blocks_change_nothing():
    text = prose(500, 4) + "a" * 3000 + "b" * 2000 + "cd" * 1000 + prose(500, 5)
    assert all(parsed(text, block) == parsed(text) for block in (64, 1000, 4097))


def test_likeness(spark):
    long = prose(3000, 6)
    texts = [None, "", "a", "word", long, long, prose(3000, 7), long[: len(long) // 2] + prose(1500, 8), " " * 10_000, "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "fingerprint long, text string").withColumnRenamed("fingerprint", "key")
    found = fp.fingerprints(docs, {"text": "print"}).collect()
    prints = [r["print"] for r in sorted(found, key=lambda r: r["key"])]
    assert prints[0] == prints[1] == [] and all(len(p) for p in prints[2:]) and prints[4] == prints[5]
    pairs = [(0, 1), (0, 2), (4, 5), (4, 6), (4, 7), (8, 9)]
    rows = spark.createDataFrame([(k, prints[a], prints[b]) for k, (a, b) in enumerate(pairs)], "k int, a array<long>, b array<long>")
    near = [r[0] for r in rows.orderBy("k").select(fp.likeness("a", "b")).collect()]
    assert near[:3] == [1, 0, 1] and near[3] < 0.1 and 0.15 < near[4] < 0.55 and near[5] == 0


def test_no_rows(spark):
    assert fp.fingerprints(spark.createDataFrame([], "text string"), {"text": "print"}).count() == 0
