"""Borrower ingest: current record per borrower, normalisation, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.latest import latest_per_key
from riskloom.sources import schemas

SOURCE_COLUMNS = [name for name, _ in schemas.BORROWER_SOURCE_COLUMNS]
DOUBLE_COLUMNS = [name for name, dtype in schemas.BORROWER_SOURCE_COLUMNS if dtype.typeName() == "double"]

# Rejection reasons, in the order they are tested.
BAD_BORROWER_TYPE = "bad_borrower_type"
AGE_OUT_OF_RANGE = "age_out_of_range"
NEGATIVE_INCOME = "negative_income"
MIN_AGE, MAX_AGE = 18, 100


def current_records(borrowers: DataFrame) -> DataFrame:
    """Per borrower_id, the record with the latest updated_at (identical copies count once)."""
    return latest_per_key(borrowers, "borrower_id", [F.col("updated_at")])


def normalise(records: DataFrame) -> DataFrame:
    """Canonical category text and NaN turned into NULL in every double column (one projection)."""
    canon = {
        "location": text.LOCATIONS,
        "employment_type": text.EMPLOYMENT_TYPES,
        "borrower_type": text.BORROWER_TYPES,
    }
    cols = []
    for name in records.columns:
        if name in canon:
            cols.append(text.canonical(F.col(name), canon[name]).alias(name))
        elif name in DOUBLE_COLUMNS:
            cols.append(nan_to_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return records.select(*cols)


def rejection_reason(df: DataFrame) -> Column:
    """The first failing rule of a normalised record, or NULL when it passes."""
    age = F.col("age")
    return (
        F.when(F.col("borrower_type").isNull(), F.lit(BAD_BORROWER_TYPE))
        .when(age.isNotNull() & ~age.between(MIN_AGE, MAX_AGE), F.lit(AGE_OUT_OF_RANGE))
        .when(F.col("monthly_income") < 0, F.lit(NEGATIVE_INCOME))
    )


def validated_current_records(borrowers: DataFrame) -> DataFrame:
    """Normalised current records with a ``reject_reason`` column (NULL for clean rows)."""
    records = normalise(current_records(borrowers))
    return records.withColumn("reject_reason", rejection_reason(records))


def clean_borrowers(borrowers: DataFrame) -> DataFrame:
    """One clean current record per borrower: the 18 source columns and updated_at."""
    checked = validated_current_records(borrowers)
    return checked.filter(F.col("reject_reason").isNull()).select(*SOURCE_COLUMNS, "updated_at")


def quarantined_records(borrowers: DataFrame) -> DataFrame:
    """Rejected current records with their reason, as kept for review."""
    checked = validated_current_records(borrowers)
    return checked.filter(F.col("reject_reason").isNotNull())


def quarantine_summary(borrowers: DataFrame) -> DataFrame:
    """Rejected current records counted by first failing reason."""
    return (
        quarantined_records(borrowers)
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("borrower_count"))
    )


def accepted_records(borrowers: DataFrame) -> DataFrame:
    """Every distinct borrower record, current or not, that the rules accept."""
    records = normalise(latest_per_key(borrowers, ["borrower_id", "updated_at"], []))
    return records.filter(rejection_reason(records).isNull())


def merge_extract(current: DataFrame, extract: DataFrame) -> DataFrame:
    """Fold a raw extract into validated current records: per borrower the latest updated_at wins.

    ``current`` holds rejected records too, so an older extract can't bring a rejected borrower back.
    """
    columns = [*SOURCE_COLUMNS, "updated_at"]
    return validated_current_records(current.select(*columns).unionByName(extract.select(*columns)))
