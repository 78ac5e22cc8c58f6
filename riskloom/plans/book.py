"""Jobs over the loan book: month-end states, losses against predictions, approvals at equal risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import applications, book, scores
from riskloom.plans.context import Lending


def _decided(w: Lending) -> DataFrame:
    return scores.with_score_in_force(applications.distinct_applications(w.raw.applications), w.raw.risk_scores)


def month_end_portfolio(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    """The loan book at each month end of a year as it was known then."""
    raw = Lending(spark, base_dir).raw
    return book.month_end_portfolio(raw.borrowers, applications.distinct_applications(raw.applications), raw.risk_scores, raw.loan_outcomes, year)


def expected_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted and realised losses, and the interest that covers them, per borrower type and tier."""
    w = Lending(spark, base_dir)
    return book.expected_loss_report(_decided(w), w.profiles, w.performance)


def approval_gap_at_equal_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much less often thin files are approved than traditional borrowers of the same predicted risk."""
    w = Lending(spark, base_dir)
    return book.approval_gap_at_equal_risk(_decided(w), w.profiles)
