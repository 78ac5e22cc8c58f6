"""Jobs answering the lending decision questions and application trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import applications as apps
from riskloom.operators import lending
from riskloom.plans.context import Lending


def approval_rate_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval rate of applications for thin-file versus traditional borrowers."""
    w = Lending(spark, base_dir)
    return lending.approval_rate_by_type(w.applications, w.profiles)


def default_rate_by_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate of approved loans per risk tier, lowest first."""
    w = Lending(spark, base_dir)
    return lending.default_rate_by_risk(w.performance, w.risk, w.profiles, w.applications)


def thin_file_signals_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean scaled alternative signals of thin files by default outcome."""
    w = Lending(spark, base_dir)
    return lending.thin_file_signals_by_outcome(w.performance, w.profiles, w.alternative)


def approved_amount_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved loan amounts per borrower type."""
    w = Lending(spark, base_dir)
    return lending.approved_amount_by_type(w.applications, w.profiles)


def default_rate_by_loan_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate of approved loans per amount bucket."""
    w = Lending(spark, base_dir)
    return lending.default_rate_by_loan_bucket(w.applications, w.performance)


def medium_risk_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medium-tier thin files and their share of scored thin files."""
    w = Lending(spark, base_dir)
    return lending.medium_risk_expansion(w.risk, w.profiles)


def riskiest_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten cohorts with the highest mean risk probability."""
    w = Lending(spark, base_dir)
    return lending.riskiest_cohorts(w.profiles, w.risk)


def early_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten earliest defaults within six months."""
    w = Lending(spark, base_dir)
    return lending.early_defaults(w.performance, w.profiles, w.risk, w.applications)


def vintage_default_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative default rate by vintage and months on book."""
    w = Lending(spark, base_dir)
    return lending.vintage_default_curve(w.applications, w.performance)


def monthly_application_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly application volume, approvals and amounts per channel."""
    w = Lending(spark, base_dir)
    return apps.monthly_application_trends(apps.distinct_applications(w.raw.applications))


def applications_per_borrower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-borrower application counts, approvals and amounts."""
    w = Lending(spark, base_dir)
    return apps.applications_per_borrower(apps.distinct_applications(w.raw.applications))


def approx_distinct_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct applicants per month and channel."""
    w = Lending(spark, base_dir)
    return apps.approx_distinct_applicants(apps.distinct_applications(w.raw.applications))
