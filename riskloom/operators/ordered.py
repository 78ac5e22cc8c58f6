"""Running totals along an ordered column without a window over a whole group.

A window partitioned only by a segment puts that segment in one task. Instead the order values
are cut into ranges at approximate quantiles, each range is totalled, the few range totals are
prefix-summed, and the final running totals are windows within (group, range): every task sees
about 1/``ranges`` of a group, and the range cuts only steer the work, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def running_totals(
    df: DataFrame,
    groups: list[str],
    order: str,
    measures: list[str],
    ranges: int = RANGES,
    accuracy: int = 1000,
) -> DataFrame:
    """Add ``<m>_before`` (sum over rows of the group with a smaller ``order``), ``<m>_total`` and
    ``position`` (0-based rank of the row within its group) for each measure ``m``.

    Rows must be unique per (groups, order) and ``order`` must not be NULL.
    """
    whole_table = not groups
    if whole_table:
        df, groups = df.withColumn("_all", F.lit(0)), ["_all"]
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(order, probs, accuracy).alias("_cuts"))
    # Approximate cuts can differ from run to run, and both the totals and the rows need the same ones.
    cuts = df.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    # One row per group, sent to all tasks: a shuffle by group would put each whole group in one.
    keyed = df.join(F.broadcast(cuts), groups, "inner")
    keyed = keyed.withColumn(
        "_range", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(order)))
    ).drop("_cuts")
    aggs = [F.count(F.lit(1)).alias("_cnt")] + [F.sum(m).alias(f"_s_{m}") for m in measures]
    totals = keyed.groupBy(*groups, "_range").agg(*aggs)
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups,
        "_range",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt_off"),
        *[F.coalesce(F.sum(f"_s_{m}").over(before), F.lit(0)).alias(f"_o_{m}") for m in measures],
        *[F.sum(f"_s_{m}").over(whole).alias(f"{m}_total") for m in measures],
    )
    rows = keyed.join(offsets, [*groups, "_range"], "inner")
    inner = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.withColumn("position", F.col("_cnt_off") + F.coalesce(F.count(F.lit(1)).over(inner), F.lit(0)))
    for m in measures:
        out = out.withColumn(f"{m}_before", F.col(f"_o_{m}") + F.coalesce(F.sum(m).over(inner), F.lit(0)))
    out = out.drop("_range", "_cnt_off", *[f"_o_{m}" for m in measures])
    return out.drop("_all") if whole_table else out
