"""Fuzzy duplicates among the lines of a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.shingles import chunks, text_bytes
from riskloom.llm.storage import stored

#: Bytes in a shingle. Shorter lines are compared as a whole.
SHINGLE = 5
#: Parts of a line's sketch and minhashes in each. Every two parts of the same half make a band, so a band has
#: six minhashes and lines rarely share one by chance; at a similarity of 0.8, 97 % of pairs share one of 20 bands.
PARTS, ROWS = 10, 3
#: Of the two bits kept of each minhash, similar lines share at least so many pairs, and most others fewer.
ALIKE = 18
#: Rare shingles that lines must share to be compared in full, where they have that many.
SHARED = 8
#: Lines in a bucket up to which each is compared with each. In larger ones that work would grow with their square.
#: They need a table of all their shingles instead, which is many times as large as their texts.
LARGE = 2048
#: Text and lines of one family that a task compares at once; a single longer line is never split.
CELL_BYTES, CELL_LINES = 1 << 20, 2048
#: Lines of a bucket that are compared with its others in one step.
ROWS_AT_ONCE = 256


def _lines(df: DataFrame) -> DataFrame:
    """(id, place, text, line) of every line that isn't blank; ``line`` is a hash of its text."""
    split = df.select("id", F.posexplode(F.split("text", "\n")).alias("place", "text"))
    return split.where(F.trim("text") != "").withColumn("line", F.xxhash64("text"))


def _shingle_values(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(shingles of each text in turn, number of each text's): numbers that hold a shingle's bytes and, above them, its length."""
    raw, ends = text_bytes(texts)
    sizes = np.diff(ends)
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    at = np.arange(counts.sum()) + np.repeat(ends[:-1] - np.cumsum(counts) + counts, counts)
    padded = np.append(raw, np.zeros(SHINGLE, np.uint8)).astype(np.uint64)
    every = np.full(len(raw), SHINGLE << 8 * SHINGLE, np.uint64)
    for k in range(SHINGLE):
        every |= padded[k : k + len(raw)] << np.uint64(8 * k)
    values = every[at]
    for k in np.flatnonzero(sizes < SHINGLE):
        n = int(sizes[k])
        values[counts[:k].sum()] = int.from_bytes(raw[ends[k] : ends[k + 1]].tobytes(), "little") | n << 8 * SHINGLE
    return values, counts


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _hashed(values: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The hashes of shingles of one size, equal to those of the SQL function ``xxhash64``. Shorter ones are hashed by their own size."""
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    out = np.full(len(values), (0x27D4EB2F165667C5 + 42 + size) % (1 << 64), np.uint64)
    if size >= 4:
        out = _turned(out ^ (values & np.uint64(0xFFFFFFFF)) * p1, 23) * p2 + p3
    for k in range(4 if size >= 4 else 0, size):
        out = _turned(out ^ ((values >> np.uint64(8 * k)) & np.uint64(255)) * p5, 11) * p1
    out = (out ^ (out >> np.uint64(33))) * p2
    out = (out ^ (out >> np.uint64(29))) * p3
    out ^= out >> np.uint64(32)
    short = np.flatnonzero(values < np.uint64(size << 8 * SHINGLE))
    if len(short):
        out[short] = _hashed(values[short], size - 1)
    return out


def _least_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, m0, m1, ...): each line's minhashes, of 32 bits. Copies within a batch are hashed once."""
    # Only the high half of a hash is kept.
    turns = np.array([(k * 0x9E3779B97F4A7C15 % (1 << 64) >> 32) - (1 << 31) for k in range(1, PARTS * ROWS + 1)], np.int32)[:, None]
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch.column("line").to_numpy(), return_index=True)[1]))
        for part in chunks(batch, limit=1 << 16):
            values, counts = _shingle_values(part.column("text"))
            high = (_hashed(values) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            least = np.full((len(part), PARTS * ROWS), np.iinfo(np.int32).max, np.int32)
            for k, stop in enumerate(np.cumsum(counts)):
                for at in range(stop - counts[k], stop, 1 << 16):
                    np.minimum(least[k], (high[at : min(at + (1 << 16), stop)] ^ turns).min(1), out=least[k])
            yield pa.RecordBatch.from_arrays([part.column("line"), *map(pa.array, least.T.copy())], ["line", *(f"m{k}" for k in range(PARTS * ROWS))])


def _sketches(lines: DataFrame) -> DataFrame:
    """(line, parts, bits) of every distinct line: a hash of each part, and two bits of each minhash."""
    least = lines.select("line", "text").mapInArrow(_least_hashes, ", ".join(["line long", *(f"m{k} int" for k in range(PARTS * ROWS))]))
    parts = [F.xxhash64(F.lit(p), *(f"m{p * ROWS + k}" for k in range(ROWS))).alias(f"p{p}") for p in range(PARTS)]
    bits = " | ".join(f"shiftleft(m{k} & 3L, {2 * k})" for k in range(PARTS * ROWS))
    found = least.select("line", *parts, F.expr(bits).alias("bits"))
    once = found.groupBy("line").agg(*(F.first(c).alias(c) for c in found.columns[1:]))
    return once.select("line", F.array(*(f"p{p}" for p in range(PARTS))).alias("parts"), "bits")


def _alike(a: str, b: str) -> Column:
    """Whether two lines may be similar, by the bits of their minhashes."""
    return F.expr(f"bit_count(((({a} ^ {b}) | shiftrightunsigned({a} ^ {b}, 1)) & {0x5555555555555555 >> (64 - 2 * PARTS * ROWS)}L)) <= {PARTS * ROWS - ALIKE}")


def _shingles(text: str) -> Column:
    """Distinct shingles of a text column, hashed. The bytes are bound once, not for every shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(text) - SHINGLE + 1, F.lit(1)))
    every = F.transform(F.array(F.col(text).cast("binary")), lambda data: F.transform(starts, lambda at: F.xxhash64(F.substring(data, at, F.lit(SHINGLE)))))
    return F.array_distinct(every[0])


def _perhaps_in(df: DataFrame, wanted: DataFrame, column: str, bits: int = 22) -> DataFrame:
    """Rows of ``df`` less most of those whose value of a hashed ``column`` isn't in ``wanted``.

    What is broadcast is a bit map of fixed size, so a join still has to decide; it then shuffles
    little when few values are wanted.
    """
    place = F.pmod(F.col(column), F.lit(1 << bits))
    bit = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    marks = wanted.select(place.alias("_place")).select(F.shiftright("_place", 6).alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = df.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(F.broadcast(marks), "_word")
    return found.where(F.col("_bits").bitwiseAND(bit) != 0).select(df.columns)


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted lines, once each, with their text."""
    return stored(_perhaps_in(lines.select("line", "text"), wanted, "line").join(wanted, "line").groupBy(*wanted.columns).agg(F.first("text").alias("text")))


def _similar(texts: pa.Table, pairs: pa.Table, least: float) -> pa.Table:
    """Those of the pairs (a, b) whose whole shingle sets have a similarity of ``least`` or more."""
    texts = texts.sort_by("line")
    values, counts = _shingle_values(texts["text"])
    sets = [np.unique(part) for part in np.split(values, np.cumsum(counts)[:-1])]
    sizes = np.array([len(s) for s in sets])
    i, j = (np.searchsorted(texts["line"].to_numpy(), pairs[side].to_numpy()) for side in "ab")
    # Sets whose sizes differ too much can't be similar.
    able = np.flatnonzero(np.minimum(sizes[i], sizes[j]) >= least * np.maximum(sizes[i], sizes[j]))
    common = np.zeros(len(able), np.int64)
    for k, (one, two) in enumerate(zip(i[able], j[able])):
        both = np.sort(np.concatenate((sets[one], sets[two])))
        common[k] = np.count_nonzero(both[1:] == both[:-1])
    return pairs.select(["a", "b"]).take(able[common >= least * (sizes[i[able]] + sizes[j[able]] - common)])


def _confirmed(lines: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets have a similarity of ``least`` or more.

    Pairs are dealt to cells by the least line that their first one is paired with, which most lines of a family
    have in common. So a text is sent once to each of a few cells, not once for each of its pairs. Families too
    large for a cell are parted by both lines of a pair.
    """
    ends = (pairs.groupBy(F.col(x).alias("line")).agg(F.min(F.least("a", "b")).alias("home")) for x in "ab")
    homes = stored(reduce(DataFrame.unionByName, ends).groupBy("line").agg(F.min("home").alias("home")))
    texts = _texts(lines, homes)
    size = F.sum(F.octet_length("text"))
    parts = F.ceil(F.greatest(size / CELL_BYTES, F.count(F.lit(1)) / CELL_LINES))
    sizes = stored(texts.groupBy("home").agg(size.alias("size"), parts.alias("parts")))
    cells = int((sizes.agg(F.sum(F.col("size") * F.col("parts"))).first()[0] or 0) // CELL_BYTES + 1)
    parted = homes.join(sizes.where("parts > 1"), "home", "left").select(F.col("line").alias("a"), "home", F.coalesce("parts", F.lit(1)).alias("parts"))
    turns = (F.pmod(F.xxhash64(x), F.col("parts")) for x in "ab")
    dealt = stored(pairs.join(parted, "a").select("a", "b", F.pmod(F.xxhash64("home", *turns), F.lit(cells)).alias("cell")))
    needed = reduce(DataFrame.unionByName, (dealt.select("cell", F.col(x).alias("line")).distinct() for x in "ab")).distinct()
    sent = needed.withColumnRenamed("cell", "_cell").join(texts.select("line", "text"), "line")

    def compare(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        return _similar(texts, pairs, least)

    return stored(sent.groupBy("_cell").cogroup(dealt.groupBy("cell")).applyInArrow(compare, "a long, b long"))


def _met(members: pa.Table) -> pa.Table:
    """Pairs (a, b) of lines of one bucket but of different groups that may be similar."""
    members = members.sort_by([("piece", "ascending"), ("band", "ascending")])
    piece, band, line, bits, group, turn, across = (members[c].to_numpy() for c in ("piece", "band", "line", "bits", "group", "turn", "across"))
    edges = np.flatnonzero((piece[1:] != piece[:-1]) | (band[1:] != band[:-1])) + 1
    names, line = np.unique(line, return_inverse=True)
    found = [np.zeros(0, np.int64)]
    for start, stop in zip([0, *edges], [*edges, len(line)]):
        for at in range(start, stop - 1, ROWS_AT_ONCE):
            some, rest = slice(at, min(at + ROWS_AT_ONCE, stop)), slice(at, stop)
            apart = bits[some, None] ^ bits[None, rest]
            alike = np.bitwise_count((apart | (apart >> 1)) & (0x5555555555555555 >> (64 - 2 * PARTS * ROWS))) <= PARTS * ROWS - ALIKE
            near = alike & (group[some, None] != group[None, rest]) & ((turn[some, None] != turn[None, rest]) == across[at])
            i, j = np.nonzero(near)
            i, j = line[i + at], line[j + at]
            found.append(np.unique(np.minimum(i, j) * len(names) + np.maximum(i, j)))
    pairs = np.unique(np.concatenate(found))
    return pa.table({"a": names[pairs // len(names)], "b": names[pairs % len(names)]})


def _bucket_links(lines: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Similar lines (a, b) among ``members`` (band, line, bits, group) of one bucket but of different groups; some come twice.

    Buckets whose first lines belong together go to the same task, each line's text once with them, and lines
    are paired there. So what is sent grows with the lines, not with their pairs. Where such a family is too large
    for a task, its lines are parted, and every two parts meet in a task of their own.
    """
    leads = stored(members.groupBy("band").agg(F.min("line").alias("lead")))
    homes = members.join(leads, "band").groupBy(F.col("line").alias("lead")).agg(F.min("lead").alias("home"))
    placed = stored(members.join(leads.join(homes, "lead").select("band", "home"), "band"))
    texts = _texts(lines, placed.select("line").distinct())
    size = F.sum(F.octet_length("text"))
    parts = F.ceil(F.greatest(size / CELL_BYTES, F.count(F.lit(1)) / CELL_LINES))
    sizes = stored(placed.select("home", "line").distinct().join(texts, "line").groupBy("home").agg(size.alias("size"), parts.cast("int").alias("parts")))
    cells = int((sizes.agg(F.sum(F.col("size") * F.col("parts"))).first()[0] or 0) // CELL_BYTES + 1)
    turn = F.pmod(F.xxhash64("line"), F.col("parts")).cast("int")
    met = placed.join(sizes, "home").withColumn("turn", turn).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    piece = F.xxhash64("home", F.least("turn", "other"), F.greatest("turn", "other"))
    dealt = stored(met.select("band", "line", "bits", "group", "turn", (F.col("turn") != F.col("other")).alias("across"), piece.alias("piece")).withColumn("cell", F.pmod("piece", F.lit(cells))))
    sent = dealt.select(F.col("cell").alias("_cell"), "line").distinct().join(texts, "line")

    def compare(texts: pa.Table, members: pa.Table) -> pa.Table:
        return _similar(texts, _met(members), least)

    return stored(sent.groupBy("_cell").cogroup(dealt.toDF(*dealt.columns).groupBy("cell")).applyInArrow(compare, "a long, b long"))


def _rare_pairs(lines: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of ``members`` (line, bits, group) of different groups that share several of their rarest shingles.

    With all shingles in one order, the first ones that two similar lines have in common stand near the front of
    both: no more than the shingles in which they differ can come before. Rare ones come first: in lines made from
    a template, those of the fields, which few lines share. The order needs no exact counts, so they are kept for
    a fixed number of cells, and a shingle's place is one number, its rarity above its hash.
    """
    marks = _texts(lines, members.select("line")).select("line", F.explode(_shingles("text")).alias("h")).withColumn("cell", F.pmod("h", F.lit(1 << 18)))
    counts = marks.groupBy("cell").agg(F.least(F.floor(8 * F.log2(F.count(F.lit(1)))), F.lit(255)).alias("common"))
    place = F.shiftleft("common", 55).bitwiseOR(F.shiftrightunsigned("h", 9))
    ranked = marks.join(F.broadcast(counts), "cell").groupBy("line").agg(F.sort_array(F.collect_list(place)).alias("all"))
    alike = F.floor(F.size("all") * F.lit(least))
    ranked = ranked.withColumn("shared", F.least(F.lit(SHARED), F.greatest(alike, F.lit(1))).cast("int"))
    first = F.slice("all", F.lit(1), (F.size("all") - alike + F.col("shared")).cast("int"))
    keyed = stored(ranked.select("line", "shared", F.explode(first).alias("h")).join(members, "line"))
    # Lines of one group need no comparison, so those of a large group are only met by the lines outside it.
    main = keyed.groupBy("h").agg(F.min(F.struct("line", "group"))["group"].alias("main"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    others = keyed.join(main, "h").where("group <> main").select("h", "main", *(F.col(c).alias(f"{c}_a") for c in ("line", "bits", "group", "shared")))
    # Two lines outside it meet once for each shingle, too.
    once = (F.col("group") == F.col("main")) | (F.col("line") < F.col("line_a"))
    met = others.join(keyed, "h").where((F.col("group") != F.col("group_a")) & once & _alike("bits", "bits_a"))
    pairs = met.groupBy(F.least("line", "line_a").alias("a"), F.greatest("line", "line_a").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.least("shared", "shared_a")).alias("shared"))
    return stored(pairs.where("n >= shared").select("a", "b"))


def similar_lines(lines: DataFrame, least: float) -> DataFrame:
    """(a, b) hashes of different lines with a shingle similarity of ``least`` or more; they join all such lines.

    Within a band's bucket, every line is compared with the bucket's first one. Where all are similar to
    it, the bucket is settled, whatever its size. In the other buckets, lines that aren't joined yet are
    compared with each other; in large ones, with those that share a rare shingle.
    """
    sketches = stored(_sketches(lines))
    bands = F.array(*(F.xxhash64(F.col("parts")[i], F.col("parts")[j], F.lit(i * PARTS + j)) for j in range(PARTS) for i in range(j) if 2 * i // PARTS == 2 * j // PARTS))
    banded = sketches.select("line", "bits", F.explode(bands).alias("band")).withColumn("short", F.shiftright("band", 32).cast("int"))
    again = stored(banded.groupBy("short").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("short"))
    # Twice, by different bits, because one map of this size lets many others through.
    banded = _perhaps_in(banded, again, "short", 24).withColumn("high", F.shiftright("short", 8))
    banded = stored(_perhaps_in(banded, again.select(F.shiftright("short", 8).alias("high")), "high", 24).select("line", "bits", "band"))
    leaders = banded.groupBy("band").agg(F.min(F.struct("line", "bits")).alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(banded.join(leaders.select("band", F.col("lead.line").alias("b"), F.col("lead.bits").alias("bits_b"), "n"), "band").withColumnRenamed("line", "a"))
    links = _confirmed(lines, stored(met.where((F.col("a") != F.col("b")) & _alike("bits", "bits_b")).select("a", "b").distinct()), least)
    unsettled = met.where("n > 2 and a <> b").join(links, ["a", "b"], "left_anti").select("band").distinct()
    members = stored(met.join(unsettled, "band", "left_semi").select("band", F.col("a").alias("line"), "bits", "n"))
    if members.isEmpty():
        return links
    groups = components(links).withColumnRenamed("id", "line")
    members = stored(members.join(groups, "line", "left").withColumn("group", F.coalesce("component", "line")).drop("component"))
    links = links.unionByName(_bucket_links(lines, members.where(F.col("n") <= LARGE).drop("n"), least))
    large = stored(members.where(F.col("n") > LARGE).select("line", "bits", "group").distinct())
    return links if large.isEmpty() else links.unionByName(_confirmed(lines, _rare_pairs(lines, large, least), least))


def drop_repeated_lines(df: DataFrame, key: str, text: str = "text", least: float = 0.8) -> DataFrame:
    """Keep one line of each group of equal or similar lines: the first by key and place.

    Adds ``n_lines`` and ``n_removed`` and replaces the text by the lines left. Lines are similar when
    the Jaccard similarity of their byte shingles is ``least`` or more; groups are joined along such
    links. Blank lines always stay. A null text stays null and has no lines. Keys must be unique.
    """
    lines = _lines(df.select(F.col(key).alias("id"), F.col(text).alias("text")))
    groups = components(similar_lines(lines, least)).withColumnRenamed("id", "line")
    places = lines.select("id", "place", "line")
    firsts = places.groupBy("line").agg(F.min(F.struct("id", "place")).alias("at"))
    group = F.coalesce("component", "line").alias("group")
    kept = firsts.join(groups, "line", "left").groupBy(group).agg(F.min("at").alias("at")).select("at.*")
    removed = places.join(kept, ["id", "place"], "left_anti").groupBy("id").agg(F.sort_array(F.collect_list("place")).alias("_gone"))
    joined = df.join(removed.withColumnRenamed("id", "_id"), F.col(key) == F.col("_id"), "left").drop("_id")
    lines_of = F.split(text, "\n")
    # The lines between two removed ones are a slice, so the work grows with the lines, not with their square.
    bounds = F.concat(F.array(F.lit(-1)), "_gone", F.array(F.size(lines_of)))
    between = F.transform(F.array(lines_of), lambda every: F.flatten(F.zip_with(F.slice(bounds, 1, F.size(bounds) - 1), F.slice(bounds, 2, F.size(bounds) - 1), lambda a, b: F.slice(every, a + 2, b - a - 1))))
    return (
        joined.withColumn("n_lines", F.coalesce(F.when(F.col(text).isNotNull(), F.size(lines_of)), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.when(F.col("_gone").isNotNull(), F.size("_gone")), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col("_gone").isNotNull(), F.array_join(between[0], "\n")).otherwise(F.col(text)))
        .drop("_gone")
    )
