"""Approximate statistics for very large inputs, with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx keeps a Greenwald-Khanna sketch; 1/accuracy bounds the rank error relative to n.
ACCURACY = 10000


def approx_median(df: DataFrame, col: str) -> DataFrame:
    """An input value whose rank is within n/ACCURACY of n/2, and the exact non-NULL count."""
    present = df.filter(F.col(col).isNotNull())
    return present.agg(
        F.percentile_approx(col, 0.5, ACCURACY).alias("rent_median_approx"),
        F.count(F.lit(1)).alias("observed_count"),
    )


def approx_quartiles(df: DataFrame, by: str, features: list[str]) -> DataFrame:
    """Per (segment, feature): exact n and approximate quartiles (values present in the group)."""
    long = df.select(by, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        [by], features, "feature", "value"
    ).filter(F.col("value").isNotNull())
    q = long.groupBy(by, "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], ACCURACY).alias("q"),
    )
    return q.select(
        F.col(by).alias("borrower_type"), "feature", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
