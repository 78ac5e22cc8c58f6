"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window task sorts at most, about.
ROWS_PER_PART = 200_000


def numbered(df: DataFrame, group: str, spread: list[str], out: str, rows: int) -> DataFrame:
    """Add ``out``: numbers from 0 without gaps within each value of ``group``.

    Groups are dealt into parts by a hash of the ``spread`` columns, each part is numbered on its
    own and shifted by the sizes of the parts before it, so no task holds a whole group. ``rows`` is
    the size of the table. The numbers are repeatable when the spread columns identify a row.
    """
    parts = max(1, -(-rows // ROWS_PER_PART))
    part: Column = F.pmod(F.xxhash64(*spread), F.lit(parts))
    dealt = df.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
        .select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*spread))
    ranked = dealt.withColumn("_row", within)
    return (
        ranked.join(shifts, ranked[group].eqNullSafe(shifts["_group"]) & (ranked["_part"] == shifts["_of"]))
        .withColumn(out, F.col("_shift") + F.col("_row") - 1)
        .drop("_part", "_group", "_of", "_shift", "_row")
    )
