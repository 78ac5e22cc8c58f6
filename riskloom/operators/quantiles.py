"""Exact order statistics without holding a group in one task.

``percentile``/``median`` keep every value of a group in one aggregation buffer. Here the k-th
value is found by refinement instead: each pass counts the values of every open interval in a
fixed number of equal-width buckets (a partial aggregate, so skewed groups are combined inside
the map tasks), keeps the bucket holding rank k, and narrows the interval to that bucket's
smallest and largest value. An interval holding a single distinct value is resolved. Only one
row per (group, target rank) reaches the driver between passes.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 14
MAX_PASSES = 64


def _group_key(groups: list[str]):
    return [F.col(g) for g in groups]


def order_statistics(data: DataFrame, groups: list[str], targets: list[tuple], bounds: dict[tuple, tuple]) -> dict:
    """Exact values at 0-based ranks: ``targets`` are (group key tuple, k); ``bounds`` maps a group
    key to its (min, max). ``data`` holds the group columns and a non-NULL double ``_v`` and should
    be persisted by the caller. Returns {(key, k): value}.
    """
    spark = data.sparkSession
    resolved: dict = {}
    open_rows = []
    for tid, (key, k) in enumerate(sorted(set(targets), key=repr)):
        lo, hi = bounds[key]
        if lo == hi:
            resolved[(key, k)] = lo
        else:
            open_rows.append((tid, key, k, lo, hi, 0))
    group_types = {f.name: f.dataType for f in data.schema.fields if f.name in groups}
    schema = T.StructType(
        [T.StructField(g, group_types[g], True) for g in groups]
        + [T.StructField("tid", T.LongType()), T.StructField("k", T.LongType()), T.StructField("lo", T.DoubleType()),
           T.StructField("hi", T.DoubleType()), T.StructField("below", T.LongType())]
    )
    passes = 0
    while open_rows:
        passes += 1
        if passes > MAX_PASSES:
            raise RuntimeError("order statistics did not converge")
        open_df = spark.createDataFrame(
            [tuple(key) + (tid, k, lo, hi, below) for tid, key, k, lo, hi, below in open_rows], schema
        )
        width = F.col("hi") - F.col("lo")
        bucket = F.least(
            F.floor((F.col("_v") - F.col("lo")) / width * F.lit(BUCKETS)).cast("long"),
            F.lit(BUCKETS - 1).cast("long"),
        )
        # The open targets are at most (groups x ranks) rows, built here on the driver.
        hist = (
            data.join(F.broadcast(open_df), groups, "inner")
            .filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
            .groupBy("tid", "k", "below", bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax"))
        )
        w = Window.partitionBy("tid").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        chosen = (
            hist.withColumn("before", F.coalesce(F.sum("cnt").over(w), F.lit(0)) + F.col("below"))
            .filter((F.col("before") <= F.col("k")) & (F.col("k") < F.col("before") + F.col("cnt")))
            .select("tid", "before", "bmin", "bmax")
            .collect()
        )
        by_tid = {r["tid"]: r for r in chosen}
        next_rows = []
        for tid, key, k, lo, hi, below in open_rows:
            hit = by_tid.get(tid)
            if hit is None:
                raise RuntimeError("rank outside the group's values")
            if hit["bmin"] == hit["bmax"]:
                resolved[(key, k)] = hit["bmin"]
            else:
                next_rows.append((tid, key, k, hit["bmin"], hit["bmax"], hit["before"]))
        open_rows = next_rows
    return resolved


def interpolated_quantiles(
    values: DataFrame, groups: list[str], value: str, probs: dict[str, float], extra_aggs: list | None = None
) -> DataFrame:
    """Linearly interpolated quantiles (position p*(n-1), from 0) of non-NULL ``value`` per group.

    Returns groups, ``n`` and one column per entry of ``probs`` (name -> p), one row per group with
    values (the result has one row per group, so it is meant for a bounded number of groups).
    """
    spark = values.sparkSession
    data = values.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = data.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
        ).collect()
        bounds = {tuple(r[g] for g in groups): (r["lo"], r["hi"]) for r in stats}
        targets, positions = [], []
        for r in stats:
            key = tuple(r[g] for g in groups)
            for name, p in probs.items():
                pos = p * (r["n"] - 1)
                lo, hi = math.floor(pos), math.ceil(pos)
                positions.append((key, name, pos, lo, hi))
                targets += [(key, lo), (key, hi)]
        found = order_statistics(data, groups, targets, bounds)
    finally:
        data.unpersist()
    out: dict = {}
    for key, name, pos, lo, hi in positions:
        v_lo, v_hi = found[(key, lo)], found[(key, hi)]
        out.setdefault(key, {})[name] = v_lo + (pos - lo) * (v_hi - v_lo)
    group_fields = [f for f in values.schema.fields if f.name in groups]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in group_fields]
        + [T.StructField("n", T.LongType(), True)]
        + [T.StructField(name, T.DoubleType(), True) for name in probs]
    )
    rows = [key + (r["n"],) + tuple(out[key][name] for name in probs)
            for r in stats for key in [tuple(r[g] for g in groups)]]
    return spark.createDataFrame(rows, out_schema)


def exact_median(values: DataFrame, value: str) -> tuple[float | None, int]:
    """Exact median of the non-NULL ``value`` (mean of the middle two for an even count) and n."""
    with_key = values.select(F.lit(0).alias("_g"), F.col(value))
    result = interpolated_quantiles(with_key, ["_g"], value, {"median": 0.5}).collect()
    if not result:
        return None, 0
    return result[0]["median"], result[0]["n"]
