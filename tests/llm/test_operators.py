"""Every corpus operator against a brute-force version, on small made-up rows with odd ones among them."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import bpe, language, linedups, neardups, neighbours, packing, passages, quality, sharding, vectordups
from riskloom.llm.components import components

random.seed(5)
WORDS = [random.choice("bdfgklmnprst") + random.choice("aeiou") + random.choice("lmnrst") + random.choice(["", "a", "e", "on"]) for _ in range(400)]


def prose(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def roots(nodes, links):
    """Smallest node reachable from each node."""
    lead = {n: n for n in nodes}
    for _ in nodes:
        moved = False
        for a, b in links:
            least = min(lead[a], lead[b])
            moved |= lead[a] != least or lead[b] != least
            lead[a] = lead[b] = least
        if not moved:
            return lead
    return lead


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(120), prose(40)
    near = [" ".join(w if random.random() > 0.02 else "zzz" for w in base.split()) for _ in range(12)]
    odd = [None, "", "  \n ", "one", "One", "😀 é x", "12 !?", "same " * 400, prose(4000)]
    return odd + [base, base] + near + [f"{prose(30)}\n{shared}\n{prose(9)}" for _ in range(8)] + [prose(50) for _ in range(15)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with an extra column whose name operators use for results."""
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(60, 12)).tolist()
    rows += [rows[0], [2 * x for x in rows[0]], [x + 0.05 for x in rows[1]], [x + 0.05 for x in rows[1]]]
    rows += [None, [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [1.0, 2.0]]
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")


def unit(rows):
    good = {k: np.array(r) for k, r in enumerate(rows) if r and len(r) == 12 and None not in r and np.isfinite(r).all() and np.any(r)}
    return {k: v / np.linalg.norm(v) for k, v in good.items()}


def test_components(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == roots({n for link in links for n in link}, links)


def test_nearest_returns_all_rows_of_a_small_table_in_order(vectors):
    rows, df = vectors
    x = unit(rows)
    found = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, "vec_id", "embedding", count=5, tables=8, probes=24).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["id"])
    best = {q: sorted((k for k in x if k != q), key=lambda k: (-round(float(x[q] @ x[k]), 12), k))[:5] for q in x if q % 20 == 0}
    assert found == best


def test_linked_vectors(vectors):
    rows, df = vectors
    x = unit(rows)
    links = [(a, b) for a in x for b in x if a < b and x[a] @ x[b] >= 0.95]
    lead = roots(range(len(rows)), links)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectordups.linked_vectors(df, "vec_id", "embedding").collect()}
    assert found == {k: (sum(k in link for link in links), lead[k], lead[k] == k) for k in range(len(rows))}


def test_vectors_are_sent_once_for_each_stretch(spark):
    """Where all 64 blocks are close to each other, a block goes to eight groups, not to 64 pairs."""
    pairs = spark.range(64).select(F.col("id").alias("i")).join(spark.range(64).select(F.col("id").alias("j")), F.expr("i <= j"))
    dealt = vectordups.stretches(pairs, 8)
    assert dealt.count() == 64 * 8
    assert dealt.select("low_stretch", "high_stretch").distinct().count() == 36


def test_linked_vectors_in_many_blocks(vectors, monkeypatch):
    expected = sorted(vectordups.linked_vectors(vectors[1], "vec_id", "embedding").collect())
    monkeypatch.setattr(vectordups, "BLOCK", 16)
    assert sorted(vectordups.linked_vectors(vectors[1], "vec_id", "embedding").collect()) == expected


def test_encoding_agrees_with_the_library_and_decodes(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rules = Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = rules.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"]) == (ids, rules.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("text", ["a\x1cb c", "Σας ΟΔΟΣ", "<|endoftext|>hi<|END", "don't 12½", "\x00 a", "é ﬁ İ"])
def test_encoding_odd_characters(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = np.frombuffer(bpe.FragmentEncoder(path).encode(text), "<i4").tolist()
    assert found == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    lead = roots(range(len(sets)), pairs)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardups.near_duplicates(docs, "doc_id").collect()}
    assert found == {k: (len(s), lead[k]) for k, s in enumerate(sets)}


def test_near_duplicates_are_not_sent_whole_through_the_driver(docs):
    found = neardups.near_duplicates(docs, "doc_id")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("copies", [passages.COPIES, 2])
def test_repeated_passages(docs, texts, monkeypatch, copies):
    monkeypatch.setattr(passages, "COPIES", copies)
    seen, kept = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept[k] = bytes(c for c, g in zip(data, gone) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in passages.remove_repeats(docs, "doc_id").collect()} == kept


def test_replacement_characters_of_the_text_stay(spark):
    """The damaged characters are made up for the test."""
    shared = prose(60)
    rows = [(0, f"caf\ufffd é {shared}"), (1, f"na\ufffdve è{shared}"), (2, "one \ufffd")]
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()}
    assert found == {0: rows[0][1], 1: "na\ufffdve è", 2: rows[2][1]}


def test_repeated_lines_go_and_others_stay(spark):
    line = prose(60)
    similar = line.replace(line.split()[30], "zzz", 1)
    rows = [(0, f"{line}\n\nunique a"), (1, f"intro\n{similar}\n\nunique b\nintro"), (2, line), (3, None), (4, ""), (5, prose(50))]
    found = {r["doc_id"]: r["text"] for r in linedups.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    assert found == {0: rows[0][1], 1: "intro\n\nunique b", 2: "", 3: None, 4: "", 5: rows[5][1]}


def shingles(line):
    data = line.encode()
    return {data[k : k + linedups.SHINGLE] for k in range(max(1, len(data) - linedups.SHINGLE + 1))}


def test_similar_lines_of_a_template_are_joined(spark):
    """Most lines of the family differ too much, so a few comparisons with one line don't find the similar ones."""
    draw = random.Random(8)
    template, lines = prose(32), []
    for _ in range(300):
        field = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=24))
        lines += [f"{template} {field}", f"{template} {field[:-2]}{draw.randrange(10, 100)}"]
    sets = [shingles(line) for line in lines]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.85 * len(sets[a] | sets[b])]
    assert 290 < len(links) < 1000
    lead = roots(range(len(lines)), links)
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r["doc_id"] for r in linedups.drop_repeated_lines(rows, "doc_id", least=0.85).where("n_removed = 0").collect()}
    assert kept == {k for k in lead if lead[k] == k}


def test_lines_of_small_and_large_buckets_are_joined_alike(spark, monkeypatch):
    """Only large buckets need the rare shingles, whose table is many times as large as the lines' texts."""
    draw, template = random.Random(3), prose(32)
    fields = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(12)]
    lines = [f"{template} {field}{end}" for field in fields for end in ("", "x")]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    rare, asked = linedups._rare_pairs, []
    monkeypatch.setattr(linedups, "_rare_pairs", lambda *args: asked.append(1) or rare(*args))
    for large in (linedups.LARGE, 2):
        monkeypatch.setattr(linedups, "LARGE", large)
        found = linedups.drop_repeated_lines(rows, "doc_id", least=0.9).where("n_removed = 0")
        assert {r["doc_id"] for r in found.collect()} == set(range(0, len(lines), 2))
        assert len(asked) == (large == 2)


def test_tables_grow_with_the_lines_of_a_family_not_with_its_pairs(spark, monkeypatch):
    """Lines made up from one template; nearly all pairs share a bucket, and only each line and its copy with one letter more are similar."""
    draw = random.Random(11)
    template = prose(32)
    fields = ["".join(draw.choices("abcdefghij", k=50)) for _ in range(150)]
    lines = [f"{template} {field}{end}" for field in fields for end in ("", "x")]
    keep, sizes = linedups.stored, []

    def counted(df):
        out = keep(df)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(linedups, "stored", counted)
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = linedups.drop_repeated_lines(rows, "doc_id", least=0.9).where("n_removed = 0")
    assert {r["doc_id"] for r in found.collect()} == set(range(0, len(lines), 2))
    bands = 2 * (linedups.PARTS // 2) * (linedups.PARTS // 2 - 1) // 2
    assert max(sizes) <= bands * len(lines)


def test_short_lines_that_differ_in_a_letter_or_a_word(spark):
    """Of the pairs whose whole shingle sets are similar, nearly all are found, and no other."""
    draw, rows, similar = random.Random(11), [], []
    for k in range(400):
        size, changed = draw.choice([(50, 1), (73, 1), (100, 1), (130, 1), (90, 5), (110, 5), (130, 5)])
        line = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz  ", k=size))
        at = size // 2
        pair = line, line[:at] + "#" * changed + line[at + changed :]
        a, b = map(shingles, pair)
        similar.append(len(a & b) >= 0.8 * len(a | b))
        rows += [(2 * k, pair[0]), (2 * k + 1, pair[1])]
    found = linedups.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id")
    gone = {r["doc_id"] for r in found.where("n_removed > 0").collect()}
    want = {2 * k + 1 for k, s in enumerate(similar) if s}
    assert len(want) > 150 and gone <= want and len(gone) >= 0.95 * len(want)


@pytest.mark.parametrize("text", ["a" + " " * 3_000_000 + "b", "a" + "\n" * 1_000_000, " " * 1_000_000 + "\n b" + " " * 70_000 + "\x1c\x1cx"])
def test_long_white_space(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = np.concatenate(packing._encoded(packing._byte_encoding(path), text)).tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rules = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, capacity=256)
    ids = defaultdict(list)
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] <= 256
        ids[r["doc_id"]] += np.frombuffer(r["tokens"], "<u4").tolist()
    assert ids == {k: rules.encode(t or "", add_special_tokens=False).ids + [2] for k, t in enumerate(texts)}
    bins = defaultdict(list)
    for r in packing.pack(pieces.drop("tokens"), 256).collect():
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in bins.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 256
    open_bins = []
    for size in sorted((n for parts in bins.values() for _, n in parts), reverse=True):
        fits = [k for k, room in enumerate(open_bins) if room >= size]
        if fits:
            open_bins[min(fits, key=open_bins.__getitem__)] -= size
        else:
            open_bins.append(256 - size)
    assert len(bins) == len(open_bins)


def test_ring_balances_and_moves_little(spark):
    df = spark.range(1003).withColumnRenamed("id", "key")
    before = {r["key"]: r for r in sharding.ring_shards(df, "key", shards=10).collect()}
    slots = defaultdict(list)
    for r in before.values():
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    after = {r["key"]: r["shard"] for r in sharding.ring_shards(df, "key", shards=11).collect()}
    assert sum(after[k] != before[k]["shard"] for k in after) < 500


def test_language_and_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality"), "doc_id", "left")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).where("lang is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found > 0.98
    good = quality.fit_quality(docs, docs.where(~held_out), "quality")
    scored = quality.score_quality(docs.where(held_out & F.col("quality").isNotNull()), good).toPandas()
    assert ((scored["score"] >= 0.5) == scored["quality"]).mean() > 0.95


def test_documents_without_known_languages_stay(spark, docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_identified(spark, unlabelled, "").collect()}
    assert kept == {k for k, text in enumerate(texts) if any(map(str.isalpha, text or ""))}


def test_texts_without_letters_have_no_language(docs):
    model = language.fit_languages(docs.withColumn("lang", F.lit("xx")))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert [found[k] for k in range(7)] == ["und", "und", "und", "xx", "xx", "xx", "und"]


def test_empty_tables(spark, docs, vectors):
    none, path = docs.where("doc_id < 0"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for found in (
        neardups.near_duplicates(none, "doc_id"), passages.remove_repeats(none, "doc_id"), linedups.drop_repeated_lines(none, "doc_id"),
        packing.pack(packing.token_pieces(none, path)), sharding.ring_shards(none, "doc_id"), vectordups.linked_vectors(vectors[1].where("vec_id < 0"), "vec_id", "embedding"),
        neighbours.nearest(vectors[1].where("vec_id < 0"), F.lit(True), "vec_id", "embedding"), language.identify(none, language.fit_languages(none.withColumn("lang", F.lit("xx")))),
        quality.score_quality(none, quality.fit_quality(none, none.withColumn("q", F.lit(1)), "q")),
    ):
        assert found.count() == 0


def test_extra_columns_come_through_the_pipeline_stages(spark):
    """Also those named like columns that the operators add."""
    extra = ["score", "n_removed", "spans", "_gone", "kept", "lang_pred", "a.b"]
    rows = [(k, prose(60), None if k == 5 else "en", *range(k, k + len(extra))) for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"`{c}` long" for c in extra))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        filled = stage is corpus_pipeline.keep_identified
        assert sorted(tuple(r) for r in found.collect()) == [(*r[:2], "en", *r[3:]) for r in rows] if filled else sorted(map(repr, found.collect())) == sorted(map(repr, docs.collect()))
