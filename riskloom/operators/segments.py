"""Segment profiling: population split, default rates, feature means and box-plot statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import round_half_up
from riskloom.operators.quantiles import interpolated_quantiles

PROFILED_FEATURES = [
    "age",
    "utility_on_time_pct",
    "rent_avg_days_late",
    "avg_bank_balance",
    "payment_reliability_score",
    "income_stability_score",
]


def segment_rows(df: DataFrame, segment: str, by: str = "borrower_type") -> DataFrame:
    """Rows of one segment."""
    return df.filter(F.col(by) == F.lit(segment))


def population_split(df: DataFrame, by: str = "borrower_type") -> DataFrame:
    """Rows per segment and each segment's percentage share, 2 dp, largest first.

    The total comes from a window over the already aggregated rows (one per segment), so no
    row-level data is windowed.
    """
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("borrower_count"))
    total = F.sum("borrower_count").over(Window.partitionBy())
    share = round_half_up(F.col("borrower_count") * F.lit(100.0) / total, 2)
    return counts.select(F.col(by).alias("borrower_type"), "borrower_count", share.alias("pct_share")).orderBy(
        F.desc("borrower_count"), "borrower_type"
    )


def segment_default_rates(df: DataFrame, by: str = "borrower_type", label: str = "is_default") -> DataFrame:
    """100 * mean label per segment plus an Overall row (a rollup), 2 dp; empty input gives nothing."""
    rolled = df.rollup(by).agg(
        F.grouping(by).alias("_total"),
        F.count(F.lit(1)).alias("borrower_count"),
        F.avg(F.col(label).cast("double")).alias("_rate"),
    )
    rolled = rolled.filter(F.col("borrower_count") > 0)
    segment = F.when(F.col("_total") == 1, F.lit("Overall")).otherwise(F.col(by))
    return rolled.select(
        segment.alias("segment"),
        "borrower_count",
        round_half_up(F.col("_rate") * F.lit(100.0), 2).alias("default_rate_pct"),
    )


def _long(df: DataFrame, by: str, features: list[str]) -> DataFrame:
    """Unpivot ``features`` to (by, feature, value) rows, keeping NULL values."""
    return df.select(by, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        [by], features, "feature", "value"
    )


def compare_feature_means(
    df: DataFrame,
    by: str = "borrower_type",
    features: list[str] = PROFILED_FEATURES,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Feature means with features as rows and segments as columns (means over non-NULL values)."""
    columns = columns or {"Thin File": "thin_file_mean", "Traditional": "traditional_mean"}
    means = _long(df, by, features).groupBy("feature").pivot(by, list(columns)).agg(F.avg("value"))
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    return means.select(
        "feature", *[F.col(f"`{segment}`").alias(alias) for segment, alias in columns.items()]
    ).orderBy(order[F.col("feature")])


def feature_box_stats(df: DataFrame, by: str = "borrower_type", features: list[str] = PROFILED_FEATURES) -> DataFrame:
    """Per (segment, feature): n, interpolated quartiles, whiskers within 1.5 IQR and outlier count.

    Quartiles are exact and computed without holding a group in one task; the per-group bounds
    (one row per segment and feature) are then joined back for one conditional aggregate.
    """
    values = _long(df, by, features).filter(F.col("value").isNotNull())
    quart = interpolated_quantiles(values, [by, "feature"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        by, "feature", "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("lo_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("hi_fence"),
    )
    joined = values.join(F.broadcast(fences), [by, "feature"], "inner")
    v = F.col("value")
    # A value lies below the lower whisker exactly when it lies below the lower fence (and the
    # same above), so one aggregate gives whiskers and outliers.
    lo, hi = F.col("lo_fence"), F.col("hi_fence")
    stats = joined.groupBy(by, "feature", "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count(F.when((v < lo) | (v > hi), F.lit(1))).alias("outlier_count"),
    )
    return stats.select(
        F.col(by).alias("borrower_type"), "feature", "n", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outlier_count",
    )


def signal_default_correlation(features: DataFrame, performance: DataFrame, segment_features: dict[str, list[str]]) -> DataFrame:
    """Each segment's features ranked by the strength of their Pearson correlation with observed default.

    One aggregate computes every correlation side by side. Strengths are compared to twelve decimals, so
    features that are linear images of each other rank in the order of the segment's list.
    """
    names = sorted({f for listed in segment_features.values() for f in listed})
    outcome = performance.select("borrower_id", F.col("is_default").cast("double").alias("_outcome"))
    rows = features.select("borrower_id", "borrower_type", *[F.col(f).cast("double").alias(f) for f in names]).join(
        outcome, "borrower_id"
    )

    def summary(name: str) -> Column:
        x = F.when(F.col("_outcome").isNotNull(), F.col(name))
        y = F.when(F.col(name).isNotNull(), F.col("_outcome"))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.struct(F.count(F.col(name)).alias("pair_count"), F.when(varies, F.corr(x, y)).alias("correlation")).alias(name)

    totals = rows.groupBy("borrower_type").agg(*[summary(f) for f in names])
    parts = []
    for segment, listed in segment_features.items():
        entries = [F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col(f).alias("found"))
                   for i, f in enumerate(listed)]
        parts.append(totals.filter(F.col("borrower_type") == segment).select("borrower_type", F.inline(F.array(*entries))))
    order = Window.partitionBy("borrower_type").orderBy(F.round(F.abs("found.correlation"), 12).desc_nulls_last(), "position")
    return reduce(DataFrame.unionByName, parts).select(
        "borrower_type", "feature", F.row_number().over(order).alias("rank"), "found.pair_count", "found.correlation"
    )
