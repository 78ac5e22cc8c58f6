"""Builders of the lending star schema: five borrower dimensions and the application fact.

Every dimension is keyed by borrower_id and holds one row per borrower, so each is about as large
as the borrower population; none is ever broadcast by hint. Joins between them share one key,
so a single hash partitioning on borrower_id serves a whole query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text, tiers
from riskloom.functions.numeric import count_when
from riskloom.operators.latest import asc_nulls_last, desc_nulls_last, latest_per_key

PROFILE_COLUMNS = ["borrower_id", "borrower_type", "age", "location", "employment_type", "is_gig_worker"]
ALTERNATIVE_COLUMNS = [
    "borrower_id",
    "utility_on_time_pct",
    "rent_avg_days_late",
    "mobile_disconnects",
    "avg_bank_balance",
    "overdraft_events",
    "job_tenure_months",
]
TRADITIONAL_COLUMNS = ["borrower_id", "credit_score", "payment_history_pct", "credit_inquiries"]
RISK_COLUMNS = ["borrower_id", "assessment_date", "risk_probability", "risk_category", "model_version"]
PERFORMANCE_COLUMNS = ["borrower_id", "is_default", "months_to_default", "final_payment_status"]
APPLICATION_COLUMNS = [
    "application_id",
    "borrower_id",
    "application_date",
    "requested_loan_amount",
    "approved_loan_amount",
    "loan_status",
]


def borrower_profiles(clean: DataFrame) -> DataFrame:
    """P: id, type, age, location, employment and the gig-worker flag of each clean borrower."""
    gig = F.col("employment_type").eqNullSafe(F.lit("Gig Worker")).cast("int")
    return clean.select(
        "borrower_id", "borrower_type", "age", "location", "employment_type", gig.alias("is_gig_worker")
    )


def alternative_data(features: DataFrame) -> DataFrame:
    """AD: the six alternative signals as scaled by feature engineering."""
    return features.select(
        "borrower_id", *[F.col(c).cast("double").alias(c) for c in ALTERNATIVE_COLUMNS[1:]]
    )


def traditional_data(clean: DataFrame) -> DataFrame:
    """Credit-bureau fields; thin files keep a row of NULLs."""
    return clean.select(
        "borrower_id",
        "credit_score",
        F.col("traditional_payment_history_pct").alias("payment_history_pct"),
        "credit_inquiries",
    )


def score_preference(scores: DataFrame, time_col: str = "scored_at") -> list:
    """Latest score first; on a tie the higher probability, NULL last."""
    return [F.col(time_col), *desc_nulls_last(F.col("risk_probability"))]


def current_scores(scores: DataFrame) -> DataFrame:
    """Per borrower the latest issued score (ties: higher probability, NULL last)."""
    picked = latest_per_key(scores, "borrower_id", score_preference(scores))
    return picked


def risk_assessment(scores: DataFrame) -> DataFrame:
    """R: each borrower's current score with its tier, date and model version."""
    current = current_scores(scores)
    return current.select(
        "borrower_id",
        "assessment_date",
        "risk_probability",
        tiers.risk_category(F.col("risk_probability")).alias("risk_category"),
        "model_version",
    )


def loan_performance(outcomes: DataFrame) -> DataFrame:
    """L: per borrower the latest outcome report (ties: default first, then fewer months)."""
    preference = [
        F.col("reported_at"),
        F.col("is_default").isNotNull(),
        F.col("is_default"),
        *asc_nulls_last(F.col("months_to_default")),
    ]
    current = latest_per_key(outcomes, "borrower_id", preference)
    return current.select(*PERFORMANCE_COLUMNS)


def loan_applications(applications: DataFrame) -> DataFrame:
    """A: one row per application_id with status normalised to Approved / Declined / NULL."""
    distinct = applications.dropDuplicates(["application_id"])
    return distinct.select(
        "application_id",
        "borrower_id",
        "application_date",
        "requested_loan_amount",
        "approved_loan_amount",
        text.loan_status(F.col("loan_status")).alias("loan_status"),
    )


def reference_check(tables: dict[str, DataFrame], profiles: DataFrame) -> DataFrame:
    """Per table: rows, rows whose borrower has no profile, their borrowers, and profiles without any row.

    All tables are counted per borrower in one aggregate, which combines a frequent borrower's rows before
    they are shuffled; no table is joined.
    """
    marked = [df.select("borrower_id", F.lit(name).alias("_table")) for name, df in [("", profiles), *tables.items()]]
    counts = reduce(DataFrame.unionByName, marked).groupBy("borrower_id").agg(
        count_when(F.col("_table") == "").alias("_profiles"),
        *[count_when(F.col("_table") == name).alias(name) for name in tables],
    )
    known = (F.col("_profiles") > 0) & F.col("borrower_id").isNotNull()
    totals = counts.agg(*[F.struct(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum(name), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col(name))), F.lit(0)).alias("orphan_rows"),
        count_when(~known & (F.col(name) > 0) & F.col("borrower_id").isNotNull()).alias("orphan_borrowers"),
        count_when(known & (F.col(name) == 0)).alias("uncovered_profiles"),
    ).alias(name) for name in tables])
    return totals.select(F.inline(F.array(*tables)))
