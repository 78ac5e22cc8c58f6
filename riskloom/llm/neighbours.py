"""Approximate nearest neighbours by cross-polytope hashing with multiprobe tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import stored

#: Vectors that one task compares with its queries at once.
BLOCK = 4096


def usable(vector: str) -> Column:
    """True for a vector of finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_dimension(df: DataFrame, vector: str) -> int:
    """The most frequent length of the usable vectors, 0 if there are none."""
    sizes = df.where(usable(vector)).groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return sizes["d"] if sizes else 0


def matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return unit_rows(flat.to_numpy(zero_copy_only=False).reshape(-1, dimension))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    rows = rows.astype(float)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pseudo_rotations(x: np.ndarray, tables: int, seed: int = 7) -> np.ndarray:
    """Each row under ``tables`` pseudo-rotations: three times random signs, then a fast Hadamard transform."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))
    out = np.repeat(np.pad(x, ((0, 0), (0, width - x.shape[1])))[:, None], tables, 1)
    for step in range(3):
        out = out * signs[:, step]
        half = 1
        while half < width:
            pairs = out.reshape(len(x), tables, -1, 2, half)
            out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], 3).reshape(len(x), tables, width)
            half *= 2
        out = out / np.sqrt(width)
    return out


def nearest_axes(x: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row in each table, as table * 2 * width + axis."""
    turned = pseudo_rotations(x, tables)
    signed = np.concatenate([turned, -turned], 2)
    probes = min(probes, signed.shape[2])
    best = np.argpartition(-signed, probes - 1, 2)[..., :probes] if probes < signed.shape[2] else np.broadcast_to(np.arange(probes), signed.shape)
    return (best + np.arange(tables)[:, None] * signed.shape[2]).reshape(len(x), -1)


def _best(queries: pa.Table, rows: pa.Table, dimension: int, count: int) -> pa.Table:
    """The ``count`` nearest rows of each query, equal ones by smaller id, without the query itself."""
    asked, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    found = []
    if len(asked) and len(ids):
        q, v = matrix(queries["vector"], dimension), matrix(rows["vector"], dimension)
        for at in range(0, len(asked), 512):
            near = q[at : at + 512] @ v.T
            near[asked[at : at + 512, None] == ids[None]] = -2
            least = -np.partition(-near, count - 1, 1)[:, count - 1 : count] if len(ids) > count else np.full((len(near), 1), -1.5)
            i, j = np.nonzero(near >= np.maximum(least - 1e-12, -1.5))
            score = np.einsum("ij,ij->i", q[at + i], v[j])
            order = np.lexsort((ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            first = np.searchsorted(i, i)
            keep = np.arange(len(i)) - first < count
            found.append((asked[at + i[keep]], ids[j[keep]], score[keep]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "id", "score"), columns)))


def _search(queries: DataFrame, rows: DataFrame, dimension: int, count: int, tables: int, probes: int) -> DataFrame:
    """(query_id, id, score) of the nearest rows found in each probed bucket, blocks of rows apart."""

    def buckets(df: DataFrame, probes: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    hit, n = np.unique(nearest_axes(matrix(batch.column("vector"), dimension), tables, probes), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(hit, pa.int64()), pa.array(n, pa.int64())], ["bucket", "n"])

        return df.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))

    size = tables * 2 * (1 << max(0, dimension - 1).bit_length())
    blocks = []
    for df, wide in ((rows, 1), (queries, probes)):
        counts = np.zeros(size, np.int64)
        for bucket, n in buckets(df, wide).collect():
            counts[bucket] = n
        blocks.append(np.maximum(1, -(-counts // BLOCK)))
    row_blocks, query_blocks = blocks
    first = np.cumsum(row_blocks * query_blocks) - row_blocks * query_blocks

    def dealt(df: DataFrame, probes: int, own: np.ndarray, other: np.ndarray, own_step: np.ndarray, other_step: np.ndarray) -> DataFrame:
        """Each vector goes to one block of its own side and meets every block of the other."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(at, 1024) for at in range(0, len(batch), 1024)):
                    hit = nearest_axes(matrix(part.column("vector"), dimension), tables, probes)
                    row, bucket = np.repeat(np.arange(len(part)), hit.shape[1]), hit.ravel()
                    block = part.column("id").to_numpy()[row] * 0x9E3779B1 % (1 << 32) * own[bucket] >> 32
                    times = other[bucket]
                    turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    group = np.repeat(first[bucket] + block * own_step[bucket], times) + turn * np.repeat(other_step[bucket], times)
                    out = part.take(pa.array(np.repeat(row, times)))
                    yield pa.RecordBatch.from_arrays([pa.array(group), out.column("id"), out.column("vector")], ["block", "id", "vector"])

        return df.mapInArrow(run, f"block long, id long, vector {df.schema['vector'].dataType.simpleString()}")

    ones = np.ones(size, np.int64)
    left = dealt(queries, probes, query_blocks, row_blocks, ones, query_blocks)
    right = dealt(rows, 1, row_blocks, query_blocks, query_blocks, ones)

    def best(asked: pa.Table, there: pa.Table) -> pa.Table:
        return _best(asked, there, dimension, count)

    return left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(best, "query_id long, id long, score double")


def nearest(df: DataFrame, is_query: Column, key: str, vector: str, count: int = 5, tables: int = 6, probes: int = 16) -> DataFrame:
    """The ``count`` nearest other rows of each query row by cosine: query_id, rank, id, score.

    Every vector is hashed to the signed axis nearest to it under each of ``tables`` pseudo-rotations;
    a query looks into the buckets of its ``probes`` nearest axes of each table and compares what it
    finds exactly. Queries that find fewer than ``count`` rows are compared with all rows. Null, zero
    and non-finite vectors take no part, nor do those of another length than most. Equal scores rank
    by smaller id. The bucket sizes, whose number the tables fix, are all that reaches the driver.
    """
    dimension = common_dimension(df, vector)
    rows = df.where(usable(vector) & (F.size(vector) == dimension)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    asked = df.where(is_query & usable(vector) & (F.size(vector) == dimension)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    if not dimension:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def ranked(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")

    found = stored(ranked(_search(asked, rows, dimension, count, tables, probes)))
    full = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = stored(asked.join(full, "id", "left_anti"))
    if short.isEmpty():
        return found
    every = ranked(_search(short, rows, dimension, count, 1, 1 << 62))
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(every)
