"""Feature engineering: rent imputation, derived ratios and flags, min-max scaling, reliability.

The fit (the rent median and the minimum and maximum of nine columns) is a small driver-side
object, so applying it is a single narrow projection with the fitted values as literals: no join,
no shuffle. Filling rent with its median cannot move rent's minimum or maximum, so all bounds come
from one aggregate over the clean rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import ratio
from riskloom.operators.quantiles import exact_median
from riskloom.sources import schemas, store

SCALED_COLUMNS = schemas.SCALED_COLUMNS
PAYMENT_WEIGHTS = {"utility_on_time_pct": 0.5, "rent_avg_days_late": 0.3, "mobile_disconnects": 0.2}


@dataclass(frozen=True)
class FeatureFit:
    """Fitted imputation and scaling parameters."""

    rent_median: float | None
    minimum: dict[str, float | None] = field(default_factory=dict)
    maximum: dict[str, float | None] = field(default_factory=dict)

    def range_used(self, name: str) -> float | None:
        lo, hi = self.minimum.get(name), self.maximum.get(name)
        if lo is None or hi is None:
            return None
        return 1.0 if hi - lo == 0 else hi - lo

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureFit":
        raw = json.loads(text)
        return FeatureFit(raw["rent_median"], raw["minimum"], raw["maximum"])


def impute_rent(df: DataFrame, median: float | None) -> DataFrame:
    """NULL rent lateness becomes the fitted median."""
    fill = F.lit(median).cast("double")
    return df.withColumn("rent_avg_days_late", F.coalesce(F.col("rent_avg_days_late"), fill))


def derive(df: DataFrame) -> DataFrame:
    """Savings and debt ratios, income stability and the gig-worker flag on unscaled values."""
    income_plus_one = F.col("monthly_income") + F.lit(1.0)
    return (
        df.withColumn("savings_ratio", ratio(F.col("avg_bank_balance"), income_plus_one))
        .withColumn("debt_to_income_ratio", ratio(F.col("existing_debt"), income_plus_one))
        .withColumn("income_stability_score", F.lit(100.0) - F.col("income_fluctuation_pct"))
        .withColumn("is_gig_worker", F.col("employment_type").eqNullSafe(F.lit("Gig Worker")).cast("int"))
    )


def fit_features(clean: DataFrame) -> FeatureFit:
    """Fit the rent median and the bounds of the nine scaled columns over ``clean`` rows.

    The nine derived columns are materialised once; one aggregate gives every bound and the
    median's refinement passes then read only the rent column.
    """
    derived = derive(clean).select(*[F.col(n).cast("double").alias(n) for n in SCALED_COLUMNS])
    derived = derived.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        aggs = []
        for name in SCALED_COLUMNS:
            aggs += [F.min(name).alias(f"min__{name}"), F.max(name).alias(f"max__{name}")]
        row = derived.agg(*aggs).collect()[0]
        median, _ = exact_median(derived, "rent_avg_days_late")
    finally:
        derived.unpersist()
    minimum = {name: row[f"min__{name}"] for name in SCALED_COLUMNS}
    maximum = {name: row[f"max__{name}"] for name in SCALED_COLUMNS}
    return FeatureFit(median, minimum, maximum)


def scale(df: DataFrame, fit: FeatureFit) -> DataFrame:
    """Replace each scaled column by (x - min) / range, range being max - min or 1 when that is 0."""
    cols = []
    for name in df.columns:
        if name in SCALED_COLUMNS:
            lo, rng = fit.minimum.get(name), fit.range_used(name)
            scaled = (F.col(name).cast("double") - F.lit(lo).cast("double")) / F.lit(rng).cast("double")
            cols.append(scaled.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def payment_reliability(df: DataFrame) -> DataFrame:
    """0.5*utility + 0.3*(1 - rent) + 0.2*(1 - disconnects), on scaled values."""
    score: Column = (
        F.lit(0.5) * F.col("utility_on_time_pct")
        + F.lit(0.3) * (F.lit(1.0) - F.col("rent_avg_days_late"))
        + F.lit(0.2) * (F.lit(1.0) - F.col("mobile_disconnects"))
    )
    return df.withColumn("payment_reliability_score", score)


FEATURE_COLUMNS = [f.name for f in schemas.FEATURES.fields]


def apply_features(clean: DataFrame, fit: FeatureFit, carry: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Feature rows (23 columns) from clean borrowers with a given fit, and the columns named in ``carry``."""
    out = payment_reliability(scale(derive(impute_rent(clean, fit.rent_median)), fit))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FEATURES.fields], *carry)


def engineer_features(clean: DataFrame, fit: FeatureFit | None = None) -> tuple[DataFrame, FeatureFit]:
    """Features of every clean borrower; fits on the same rows unless ``fit`` is given."""
    fit = fit if fit is not None else fit_features(clean)
    return apply_features(clean, fit), fit


def scaling_stats(fit: FeatureFit, spark: SparkSession) -> DataFrame:
    """The fitted bounds as rows: feature, min_value, max_value, range_used."""
    rows = [(name, fit.minimum.get(name), fit.maximum.get(name), fit.range_used(name)) for name in SCALED_COLUMNS]
    return spark.createDataFrame(rows, "feature string, min_value double, max_value double, range_used double")


def save_fit(spark: SparkSession, fit: FeatureFit, path: str) -> None:
    """Save the fit as the newest version of the table at ``path``."""
    store.write_version(spark.createDataFrame([(fit.to_json(),)], "fit string").coalesce(1), path)


def load_fit(spark: SparkSession, path: str) -> FeatureFit | None:
    """The fit last saved at ``path``, if any."""
    if store.current_version(spark, path) is None:
        return None
    return FeatureFit.from_json(store.read_current(spark, path).collect()[0]["fit"])
