"""Near-duplicate documents by MinHash with tensored banding and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.idfilter import id_filter, may_hold
from riskloom.llm.shingles import chunks, mix, shingle_sets, text_bytes
from riskloom.llm.storage import stored

#: Each of the two collections has this many parts of two minhashes each; every pair of parts is a table key.
PARTS = 6
#: Documents that one task compares at once.
BLOCK = 512
#: Shingles looked at together while documents are compared.
COLUMNS = 8192


def _table_keys(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """PARTS * PARTS table keys for each set; sets are concatenated and none is empty.

    Two sets share a key when a part of the first collection and one of the second agree. So
    4 * PARTS minhashes give PARTS ** 2 keys of four minhashes each.
    """
    starts = np.cumsum(sizes) - sizes
    least = [np.minimum.reduceat(mix(sets ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % (1 << 64))), starts) for k in range(4 * PARTS)]
    part = [mix(a * np.uint64(31) + mix(b + np.uint64(k))) for k, (a, b) in enumerate(zip(least[::2], least[1::2]))]
    return np.stack([mix(a * np.uint64(33) + b) for a in part[:PARTS] for b in part[PARTS:]], 1)


def sketches(df: DataFrame, size: int) -> DataFrame:
    """id, n_shingles, two hashes of the whole set and the table keys (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets, sizes = shingle_sets(*text_bytes(part.column("text")), size)
                full = np.flatnonzero(sizes)
                keys = _table_keys(sets, sizes[full]) if len(full) else np.zeros((0, PARTS**2), np.uint64)
                whole = np.zeros((2, len(part)), np.uint64)
                if len(full):
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    whole[0, full] = np.add.reduceat(mix(sets), starts)
                    whole[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * PARTS**2)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes.astype(np.int64)), *(pa.array(w.view(np.int64)) for w in whole), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    ["id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return df.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, keys array<long>")


def _whole_sets(df: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """(id, shingles) of the documents that the filter may hold, as packed 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted, batch.column("id").to_numpy())))
            for part in chunks(batch):
                sets, sizes = shingle_sets(*text_bytes(part.column("text")), size)
                ends = np.cumsum(sizes)
                packed = [sets[b - n : b].tobytes() for b, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(packed, pa.binary())], ["id", "shingles"])

    return df.mapInArrow(run, "id long, shingles binary")


def _confirmed(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) with 100 * intersection >= percent * union, counted on whole sets."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    owners = [np.repeat(np.arange(len(n)), n) for n in sizes]
    values = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(np.unique(values[0]), np.unique(values[1]), True)
    both = np.zeros((len(left), len(right)), np.float32)
    order = [np.argsort(v, kind="stable") for v in values]
    values, owners = [v[o] for v, o in zip(values, order)], [w[o] for w, o in zip(owners, order)]
    for at in range(0, len(common), COLUMNS):
        some = common[at : at + COLUMNS]
        marks = []
        for value, owner, side in zip(values, owners, (left, right)):
            a, b = np.searchsorted(value, some[0]), np.searchsorted(value, some[-1], "right")
            column = np.minimum(np.searchsorted(some, value[a:b]), len(some) - 1)
            hit = some[column] == value[a:b]
            mark = np.zeros((len(side), len(some)), np.float32)
            mark[owner[a:b][hit], column[hit]] = 1
            marks.append(mark)
        both += marks[0] @ marks[1].T
    union = sizes[0][:, None] + sizes[1][None] - both
    return np.nonzero(100 * both.astype(float) >= percent * union.astype(float))


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Links within a block, or between the two blocks it holds: at most one per document and local component."""
    table = table.sort_by("id")
    ids, turn = table["id"].to_numpy(), table["turn"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    one = np.flatnonzero(turn == turn.min())
    two = np.flatnonzero(turn != turn.min()) if turn.min() != turn.max() else one
    i, j = _confirmed([sets[k] for k in one], [sets[k] for k in two], percent)
    i, j = one[i], two[j]
    lead = np.arange(len(ids))
    while True:
        before = lead.copy()
        np.minimum.at(lead, i, lead[j])
        np.minimum.at(lead, j, lead[i])
        if (before == lead).all():
            break
    moved = np.flatnonzero(lead != np.arange(len(ids)))
    return pa.table({"a": ids[moved], "b": ids[lead[moved]]})


def near_duplicates(df: DataFrame, key: str, text: str = "text", size: int = 3, percent: int = 85) -> DataFrame:
    """One row per document: key, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their sets of ``size``-word shingles is at
    least ``percent`` hundredths. ``component_id`` is the smallest key reachable by links; ``kept``
    marks the document that has it. Documents with equal sets are compared once. The rest that share
    a table key, directly or through others, form a group; its members are compared on their whole
    sets within tasks, block against block, so no task holds a large group and no list of pairs is
    made. Null, empty and wordless texts link with nothing.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = stored(sketches(rows, size))
    full = found.where("n_shingles > 0")
    alike = ["n_shingles", "set_a", "set_b"]
    firsts = stored(full.groupBy(*alike).agg(F.min(F.struct("id", "keys")).alias("_first")).select(*alike, "_first.id", "_first.keys"))
    keyed = firsts.select("id", F.explode("keys").alias("table_key"))
    leaders = keyed.groupBy("table_key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").drop("last")
    groups = stored(components(keyed.join(leaders, "table_key").select(F.col("id").alias("a"), F.col("lead").alias("b"))))
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    turn = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = groups.join(sizes, "component").withColumn("turn", turn).withColumn("other", F.explode(others))
    tiles = dealt.select("id", "component", "turn", F.least("turn", "other").alias("low"), F.greatest("turn", "other").alias("high"))
    sets = _whole_sets(rows, size, id_filter(groups, "id"))

    def compare(table: pa.Table) -> pa.Table:
        return _links(table, percent)

    links = tiles.join(sets, "id").groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
    joined = components(links)
    merged = firsts.drop("keys").join(joined, "id", "left").select(*alike, F.coalesce("component", "id").alias("component_id"))
    result = full.select("id", *alike).join(merged, alike).select("id", "n_shingles", "component_id")
    rest = found.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return result.unionByName(rest).select(F.col("id").alias(key), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
