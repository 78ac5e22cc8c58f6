"""Banding rules: risk tiers, age groups and loan-amount buckets.

A NULL input takes the last branch of each rule, as a chain of CASE branches does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW, MEDIUM, HIGH = "Low Risk", "Medium Risk", "High Risk"
RISK_TIERS = [LOW, MEDIUM, HIGH]
LOW_CUT, MEDIUM_CUT = 0.2, 0.6


def risk_category(probability: Column, low_cut: float = LOW_CUT, medium_cut: float = MEDIUM_CUT) -> Column:
    """Below 0.2 Low Risk, below 0.6 Medium Risk, otherwise (NULL too) High Risk."""
    return (
        F.when(probability < F.lit(low_cut), F.lit(LOW))
        .when(probability < F.lit(medium_cut), F.lit(MEDIUM))
        .otherwise(F.lit(HIGH))
    )


def tier_order(tier: Column) -> Column:
    """1, 2, 3 for Low, Medium, High."""
    return F.when(tier == LOW, 1).when(tier == MEDIUM, 2).when(tier == HIGH, 3)


def age_group(age: Column) -> Column:
    """Under 25, 25 - 40 (inclusive), otherwise Over 40 (NULL too)."""
    return (
        F.when(age < 25, F.lit("Under 25"))
        .when(age.between(25, 40), F.lit("25 - 40"))
        .otherwise(F.lit("Over 40"))
    )


def loan_bucket(amount: Column) -> Column:
    """Under 5k, 5k - 15k, 15k - 30k, otherwise 30k+ (NULL too); lower bounds inclusive."""
    return (
        F.when(amount < 5000, F.lit("Under 5k"))
        .when(amount < 15000, F.lit("5k - 15k"))
        .when(amount < 30000, F.lit("15k - 30k"))
        .otherwise(F.lit("30k+"))
    )
