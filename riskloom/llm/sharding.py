"""Deal rows to shards on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Equal arcs of the ring. A power of two, so that growing a table never moves a key to another arc.
ARCS = 1 << 14


def virtual_nodes(shards: int, copies: int) -> dict[int, list[int]]:
    """Arc -> shards with a virtual node at its end."""
    at: dict[int, list[int]] = {}
    for shard in range(shards):
        for copy in range(copies):
            digest = hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest) % ARCS, []).append(shard)
    return at


def ring_plan(counts: dict[int, int], shards: int, copies: int) -> list[tuple[int, int, int, int]]:
    """(arc, first key, shard, first slot) runs that place every key of every arc.

    A shard holds the mean load, rounded up for the first shards and down for the others. An arc's
    keys belong to the first virtual node clockwise; what a full shard can't take goes on clockwise
    to the next node whose shard has room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    at = virtual_nodes(shards, copies)
    ring = [(arc, shard) for arc in sorted(at) for shard in at[arc]]
    runs, over = [], []
    place = 0
    for arc in sorted(counts):
        while place < len(ring) and ring[place][0] < arc:
            place += 1
        shard = ring[place % len(ring)][1]
        take = min(counts[arc], room[shard] - filled[shard])
        if take:
            runs.append((arc, 0, shard, filled[shard]))
            filled[shard] += take
        if take < counts[arc]:
            over.append((arc, take, place))
    for arc, done, place in over:
        while done < counts[arc]:
            place += 1
            shard = ring[place % len(ring)][1]
            take = min(counts[arc] - done, room[shard] - filled[shard])
            if take:
                runs.append((arc, done, shard, filled[shard]))
                filled[shard] += take
                done += take
    return runs


def ring_shards(df: DataFrame, key: str, shards: int = 40, copies: int = 100) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within a shard) to every row.

    Shards differ by one row at most. Only the number of rows on each arc reaches the driver, and
    the plan it makes has at most one run for each arc and overflow. A null key is a key like any
    other; rows with equal keys share an arc. An empty table stays empty.
    """
    spark = df.sparkSession
    arc = F.pmod(F.xxhash64(F.col(key)), F.lit(ARCS)).cast("int")
    counts = {row[0]: row[1] for row in df.groupBy(arc).count().collect()}
    runs = spark.createDataFrame(ring_plan(counts, shards, copies), "_arc int, first long, shard int, base long")
    plan = runs.groupBy("_arc").agg(F.sort_array(F.collect_list(F.struct("first", "shard", "base"))).alias("_runs"))
    others = [c for c in df.columns if c != key]
    row = F.row_number().over(Window.partitionBy("_arc").orderBy(key, *others)) - 1
    placed = df.withColumn("_arc", arc).withColumn("_row", row).join(F.broadcast(plan), "_arc")
    run = F.element_at(F.filter("_runs", lambda r: r["first"] <= F.col("_row")), -1)
    return (
        placed.withColumn("_run", run)
        .withColumn("shard", F.col("_run.shard"))
        .withColumn("slot", F.col("_run.base") + F.col("_row") - F.col("_run.first"))
        .drop("_arc", "_row", "_runs", "_run")
    )
