"""Lending decision queries over the star schema.

Applications are the large, skewed table (one borrower can hold a big share of all rows). Every
aggregate query therefore first reduces applications to one row per borrower (and per the
attribute it groups by) with a partial aggregate, which combines a hot borrower's rows inside
each map task, and only then joins the one-row-per-borrower dimensions on borrower_id. Queries
that must return application rows filter the dimensions first and keep a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import tiers
from riskloom.functions.numeric import count_when, pct, round_half_up
from riskloom.operators.applications import first_applications

APPROVED = "Approved"


def _approved(col: str = "loan_status"):
    return F.col(col).eqNullSafe(F.lit(APPROVED))


def applications_by_borrower(applications: DataFrame, *extra_keys) -> DataFrame:
    """Per borrower (and extra keys): application and approval counts and approved amounts."""
    amount = F.col("approved_loan_amount")
    return applications.groupBy("borrower_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("n_apps"),
        count_when(_approved()).alias("n_approved"),
        F.sum(F.when(_approved(), amount)).alias("approved_sum"),
        F.count(F.when(_approved(), amount)).alias("approved_amount_n"),
        F.min(F.when(_approved(), amount)).alias("approved_min"),
        F.max(F.when(_approved(), amount)).alias("approved_max"),
    )


def approval_rate_by_type(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate (2 dp) per borrower type."""
    per = applications_by_borrower(applications).join(profiles.select("borrower_id", "borrower_type"), "borrower_id")
    agg = per.groupBy("borrower_type").agg(
        F.sum("n_apps").alias("total_applications"), F.sum("n_approved").alias("approved_applications")
    )
    return agg.withColumn(
        "approval_rate_pct", round_half_up(pct(F.col("approved_applications"), F.col("total_applications")))
    )


def default_rate_by_risk(performance, risk, profiles, applications) -> DataFrame:
    """Approved loans, defaults and default rate (2 dp) per risk tier, lowest rate first."""
    approved = applications_by_borrower(applications.filter(_approved())).select("borrower_id", "n_apps")
    rows = (
        approved.join(performance.select("borrower_id", "is_default"), "borrower_id")
        .join(risk.select("borrower_id", "risk_category"), "borrower_id")
        .join(profiles.select("borrower_id"), "borrower_id")
    )
    agg = rows.groupBy("risk_category").agg(
        F.sum("n_apps").alias("total_loans"),
        F.sum(F.col("n_apps") * F.col("is_default")).alias("defaulted_loans"),
    )
    rate = round_half_up(pct(F.col("defaulted_loans"), F.col("total_loans")))
    return agg.withColumn("default_rate_pct", rate).orderBy("default_rate_pct", "risk_category")


def thin_file_signals_by_outcome(performance, profiles, alternative) -> DataFrame:
    """Mean scaled signals (2 dp) of thin-file borrowers by default outcome."""
    rows = (
        performance.select("borrower_id", "is_default")
        .join(profiles.filter(F.col("borrower_type") == "Thin File").select("borrower_id"), "borrower_id")
        .join(alternative, "borrower_id")
    )
    return rows.groupBy("is_default").agg(
        F.count(F.lit(1)).alias("borrower_count"),
        round_half_up(F.avg("utility_on_time_pct")).alias("avg_utility_on_time_pct"),
        round_half_up(F.avg("rent_avg_days_late")).alias("avg_rent_days_late"),
        round_half_up(F.avg("avg_bank_balance")).alias("avg_bank_balance"),
        round_half_up(F.avg("overdraft_events")).alias("avg_overdraft_events"),
    )


def approved_amount_by_type(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """Approved loan count and mean, minimum and maximum amount (2 dp) per borrower type."""
    per = applications_by_borrower(applications.filter(_approved())).join(
        profiles.select("borrower_id", "borrower_type"), "borrower_id"
    )
    agg = per.groupBy("borrower_type").agg(
        F.sum("n_apps").alias("num_approved_loans"),
        F.sum("approved_sum").alias("_sum"),
        F.sum("approved_amount_n").alias("_n"),
        F.min("approved_min").alias("_min"),
        F.max("approved_max").alias("_max"),
    )
    return agg.select(
        "borrower_type",
        "num_approved_loans",
        round_half_up(F.try_divide(F.col("_sum"), F.col("_n").cast("double"))).alias("avg_loan_amount"),
        round_half_up(F.col("_min")).alias("min_loan_amount"),
        round_half_up(F.col("_max")).alias("max_loan_amount"),
    )


def default_rate_by_loan_bucket(applications: DataFrame, performance: DataFrame) -> DataFrame:
    """Approved loans, defaults and default rate (2 dp) per approved-amount bucket."""
    bucketed = applications.filter(_approved()).withColumn(
        "loan_bucket", tiers.loan_bucket(F.col("approved_loan_amount"))
    )
    per = applications_by_borrower(bucketed, "loan_bucket").join(
        performance.select("borrower_id", "is_default"), "borrower_id"
    )
    agg = per.groupBy("loan_bucket").agg(
        F.sum("n_apps").alias("total_loans"),
        F.sum(F.col("n_apps") * F.col("is_default")).alias("defaulted_loans"),
    )
    return agg.withColumn("default_rate_pct", round_half_up(pct(F.col("defaulted_loans"), F.col("total_loans"))))


def medium_risk_expansion(risk: DataFrame, profiles: DataFrame) -> DataFrame:
    """Scored thin files in the Medium tier and their share (2 dp) of scored thin files."""
    rows = risk.select("borrower_id", "risk_category").join(
        profiles.filter(F.col("borrower_type") == "Thin File").select("borrower_id"), "borrower_id"
    )
    agg = rows.agg(
        count_when(F.col("risk_category") == tiers.MEDIUM).alias("new_approvals_possible"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        F.lit("Medium Risk Expansion").alias("scenario"),
        "new_approvals_possible",
        round_half_up(pct(F.col("new_approvals_possible"), F.col("_n"))).alias("pct_volume_increase"),
    )


def riskiest_cohorts(profiles: DataFrame, risk: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (employment, location, age group) cohorts with the highest mean probability (4 dp)."""
    rows = profiles.join(risk.select("borrower_id", "risk_probability"), "borrower_id")
    cohorts = rows.groupBy(
        "employment_type", "location", tiers.age_group(F.col("age")).alias("age_group")
    ).agg(round_half_up(F.avg("risk_probability"), 4).alias("avg_risk_probability"))
    order = [
        F.col("avg_risk_probability").desc_nulls_last(),
        F.col("employment_type").asc_nulls_first(),
        F.col("location").asc_nulls_first(),
        F.col("age_group").asc_nulls_first(),
    ]
    top = cohorts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "employment_type", "location", "age_group", "avg_risk_probability"
    )


def early_default_rows(performance, profiles, risk, applications, k: int, months: int = 6) -> DataFrame:
    """The ``k`` first applications of each status of borrowers who defaulted within ``months`` months."""
    early = performance.filter((F.col("is_default") == 1) & (F.col("months_to_default") <= months)).select(
        "borrower_id", "months_to_default"
    )
    return (
        early.join(profiles, "borrower_id")
        .join(risk.select("borrower_id", "risk_probability", "risk_category"), "borrower_id")
        .join(first_applications(applications, k).select("borrower_id", "application_id", "approved_loan_amount", "loan_status"),
              "borrower_id")
    )


EARLY_DEFAULT_COLUMNS = [
    "borrower_id", "application_id", "borrower_type", "risk_category", "approved_loan_amount", "months_to_default",
]
EARLY_DEFAULT_ORDER = ["months_to_default", "borrower_id", "application_id"]


def early_defaults(performance, profiles, risk, applications, months: int = 6, n: int = 10) -> DataFrame:
    """The ``n`` earliest defaults within ``months`` months, declined applications included."""
    rows = early_default_rows(performance, profiles, risk, applications, n, months)
    top = rows.orderBy(*EARLY_DEFAULT_ORDER).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*EARLY_DEFAULT_ORDER)))
    return ranked.select("rank", *EARLY_DEFAULT_COLUMNS)


def vintage_default_curve(applications: DataFrame, performance: DataFrame, horizon: int = 35) -> DataFrame:
    """Cumulative default rate of approved loans by application-month vintage and months on book.

    Defaults are counted per (vintage, month of default), a table bounded by vintages x horizon,
    then accumulated along months on book.
    """
    loans = applications.filter(_approved()).select(
        "borrower_id", F.trunc("application_date", "month").alias("vintage")
    )
    per = loans.groupBy("borrower_id", "vintage").agg(F.count(F.lit(1)).alias("n_apps")).join(
        performance.select("borrower_id", "is_default", "months_to_default"), "borrower_id"
    )
    vintages = per.groupBy("vintage").agg(F.sum("n_apps").alias("loans"))
    defaults = (
        per.filter(F.col("is_default") == 1)
        .groupBy("vintage", F.col("months_to_default").alias("month_on_book"))
        .agg(F.sum("n_apps").alias("new_defaults"))
    )
    grid = vintages.select("vintage", "loans", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("month_on_book"))
    w = Window.partitionBy("vintage").orderBy("month_on_book").rowsBetween(Window.unboundedPreceding, 0)
    curve = grid.join(defaults, ["vintage", "month_on_book"], "left").withColumn(
        "cumulative_defaults", F.sum(F.coalesce(F.col("new_defaults"), F.lit(0))).over(w).cast("long")
    )
    # Defaults reported before month 1 (months_to_default < 1) still count from month 1 on.
    early = (
        per.filter((F.col("is_default") == 1) & (F.col("months_to_default") < 1))
        .groupBy("vintage").agg(F.sum("n_apps").alias("pre_defaults"))
    )
    curve = curve.join(early, "vintage", "left").withColumn(
        "cumulative_defaults", F.col("cumulative_defaults") + F.coalesce(F.col("pre_defaults"), F.lit(0))
    )
    return curve.select(
        "vintage",
        F.col("month_on_book").cast("int"),
        F.col("loans").cast("long"),
        F.col("cumulative_defaults").cast("long"),
        pct(F.col("cumulative_defaults"), F.col("loans")).alias("cumulative_default_rate_pct"),
    )
