"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.neighbours import common_dimension, matrix, unit_rows, usable
from riskloom.llm.storage import stored

#: Vectors in a block of the sequence.
BLOCK = 2048
#: Leading principal dimensions that order the sequence and bound its blocks.
LEADING = 8
#: Intervals of the sequence have 2**FAN parts.
FAN = 3
#: Stretches that the sequence is cut into at least, where it has so many blocks, and bytes of vectors in one at most.
#: Every two stretches are compared in one group, so a block is sent once for each stretch, not for each block.
STRETCHES, STRETCH_BYTES = 8, 32 << 20


def principal_axes(df: DataFrame, dimension: int, rows: int = 20_000) -> np.ndarray:
    """Leading eigenvectors (in columns) of at most ``rows`` unit vectors; they steer the order alone."""
    sample = df.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()
    x = matrix(sample["vector"], dimension)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :LEADING]


def _number(df: DataFrame) -> str:
    """NumPy's name for the numbers of the vectors."""
    return "<f4" if df.schema["vector"].dataType.elementType.simpleString() == "float" else "<f8"


def _blocks(df: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """The vectors in grid order, packed: part, turn, ids, copies, vectors, low, high.

    Grid cells are as wide as two linked vectors can be apart. ``low`` and ``high`` bound a block's
    coordinates on the leading dimensions. Vectors are packed as they are, floats in four bytes.
    """
    dimension, lead = axes.shape
    number = _number(df)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = matrix(batch.column("vector"), dimension) @ axes
            cell = np.floor((at + 1) / width).astype(np.int64)
            key = reduce(lambda sum_, k: sum_ * int(np.ceil(2 / width) + 1) + cell[:, k], range(lead), np.zeros(len(cell), np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], [*batch.schema.names, "cell"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, turn, rest = TaskContext.get().partitionId(), 0, []

        def block(table: pa.Table) -> pa.RecordBatch:
            at = matrix(table["vector"], dimension) @ axes
            x = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(number)
            one = [part, turn, *(table[n].to_numpy().astype("<i8").tobytes() for n in ("id", "copies")), x.tobytes(), at.min(0).tolist(), at.max(0).tolist()]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in one], ["part", "turn", "ids", "copies", "vectors", "low", "high"])

        for batch in batches:
            rest.append(pa.Table.from_batches([batch]))
            while sum(map(len, rest)) >= BLOCK:
                table = pa.concat_tables(rest)
                yield block(table.slice(0, BLOCK))
                turn, rest = turn + 1, [table.slice(BLOCK)]
        if sum(map(len, rest)):
            yield block(pa.concat_tables(rest))

    kind = df.schema["vector"].dataType.simpleString()
    parts = max(1, -(-df.count() // BLOCK))
    ordered = df.mapInArrow(located, f"id long, copies long, vector {kind}, cell long").repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id")
    return ordered.mapInArrow(packed, "part long, turn long, ids binary, copies binary, vectors binary, low array<double>, high array<double>")


def close_blocks(boxes: DataFrame, reach: float) -> DataFrame:
    """(i, j) with i <= j of all blocks that may hold vectors within ``reach`` of each other.

    ``boxes``: at, low, high. Starts with the whole sequence paired with itself and splits both
    intervals again and again, going on only with pairs whose boxes are near enough.
    """
    top = boxes.agg(F.max("at")).first()[0]
    levels = 0 if top is None else -(-top.bit_length() // FAN)
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "i long, j long")

    def bound(name: str, how) -> Column:
        return F.array(*(how(F.col(name)[k]) for k in range(LEADING))).alias(name)

    for level in range(levels - 1, -1, -1) if levels else [0]:
        part = F.shiftright("at", FAN * level)
        level_boxes = boxes.groupBy(part.alias("at")).agg(bound("low", F.min), bound("high", F.max))
        level_boxes = level_boxes.withColumn("up", F.shiftright("at", FAN))
        a = level_boxes.withColumnsRenamed({"at": "i2", "low": "low_i", "high": "high_i", "up": "i"})
        b = level_boxes.withColumnsRenamed({"at": "j2", "low": "low_j", "high": "high_j", "up": "j"})
        gaps = (F.greatest(F.col("low_i")[k] - F.col("high_j")[k], F.col("low_j")[k] - F.col("high_i")[k], F.lit(0.0)) for k in range(LEADING))
        apart = reduce(Column.__add__, (F.coalesce(gap * gap, F.lit(0.0)) for gap in gaps))
        near = pairs.join(a, "i").join(b, "j").where((F.col("i2") <= F.col("j2")) & (apart <= reach * reach + 1e-9))
        pairs = near.select(F.col("i2").alias("i"), F.col("j2").alias("j"))
    return pairs


def stretches(pairs: DataFrame, side: int) -> DataFrame:
    """(low_stretch, high_stretch, at): the blocks to compare for every two stretches of ``side`` places that hold a close pair (i, j)."""
    low, high = (F.floor(F.col(end) / side).alias(name) for end, name in (("i", "low_stretch"), ("j", "high_stretch")))
    return pairs.select(low, high, F.explode(F.array("i", "j")).alias("at")).distinct()


def _linked(table: pa.Table, dimension: int, number: str, side: int, reach: float, least: float) -> pa.Table:
    """The linked vectors of each close pair of blocks: id, links (copies counted), least id of the local component."""
    blocks = table.sort_by("at").to_pylist()
    ends = [[b for b in blocks if b["at"] // side == blocks[0][name]] for name in ("low_stretch", "high_stretch")]
    out = [pa.table({name: pa.array([], pa.int64()) for name in ("id", "links", "lead")})]

    def opened(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return *(np.frombuffer(block[n], "<i8") for n in ("ids", "copies")), unit_rows(np.frombuffer(block["vectors"], number).reshape(-1, dimension))

    for one in ends[0]:
        first = opened(one)
        for two in ends[1]:
            gap = np.maximum(np.subtract(one["low"], two["high"]), np.subtract(two["low"], one["high"])).clip(0)
            if one["at"] > two["at"] or gap @ gap > reach * reach + 1e-9:
                continue
            ids, copies, x = zip(first, opened(two))
            near = x[0] @ x[1].T >= least
            rows, columns = np.nonzero(near)
            links = [np.bincount(rows, copies[1][columns], len(ids[0])), np.bincount(columns, copies[0][rows], len(ids[1]))]
            lead = [ids[0].copy(), ids[1].copy()]
            while len(rows):
                before = lead[0][rows], lead[1][columns]
                np.minimum.at(lead[0], rows, before[1])
                np.minimum.at(lead[1], columns, lead[0][rows])
                if (before[0] == lead[0][rows]).all() and (before[1] == lead[1][columns]).all():
                    break
            for k in (0,) if one["at"] == two["at"] else (0, 1):
                hit = np.flatnonzero(links[k])
                out.append(pa.table({"id": ids[k][hit], "links": links[k][hit].astype(np.int64), "lead": lead[k][hit]}))
    return pa.concat_tables(out)


def linked_vectors(df: DataFrame, key: str, vector: str, least: float = 0.95) -> DataFrame:
    """One row per vector: key, n_links, component_id, kept.

    Two vectors are linked when their cosine is ``least`` or more. ``n_links`` counts a vector's direct
    links, ``component_id`` is the smallest key reachable by links and ``kept`` marks the row that has
    it. Null, zero and non-finite vectors, and those of another length than most, link with nothing.
    Equal vectors are compared once. Pairs are compared within tasks, block by block, and leave them as
    counts and as one link per vector to the least key of its local component.
    """
    dimension = common_dimension(df, vector)
    rows = df.select(F.col(key).cast("long").alias("id"), F.when(usable(vector) & (F.size(vector) == dimension), F.col(vector)).alias("vector"))
    good = rows.where("vector is not null")
    if not dimension:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    distinct = stored(good.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))
    blocks = stored(_blocks(distinct.select("id", "copies", "vector"), principal_axes(distinct, dimension), reach))
    bits = (blocks.agg(F.max("turn")).first()[0] or 0).bit_length()
    blocks = blocks.withColumn("at", F.shiftleft("part", bits) + F.col("turn"))
    number = _number(distinct)
    top = (blocks.agg(F.max("at")).first()[0] or 0) + 1
    most = STRETCH_BYTES // (BLOCK * dimension * np.dtype(number).itemsize)
    side = max(1, min(most, -(-top // STRETCHES)))
    dealt = stretches(close_blocks(blocks.select("at", "low", "high"), reach), side).join(blocks.drop("part", "turn"), "at")

    def run(table: pa.Table) -> pa.Table:
        return _linked(table, dimension, number, side, reach, least)

    links = stored(dealt.groupBy("low_stretch", "high_stretch").applyInArrow(run, "id long, links long, lead long"))
    groups = components(links.select(F.col("id").alias("a"), F.col("lead").alias("b")))
    counts = links.groupBy("id").agg((F.sum("links") - 1).alias("n_links"))
    found = distinct.join(counts, "id").join(groups, "id", "left").select("vector", "n_links", F.coalesce("component", "id").alias("component_id"))
    result = good.join(found, "vector").drop("vector")
    rest = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return result.unionByName(rest).select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
