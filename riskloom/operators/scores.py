"""Monitoring of issued scores: history, re-score migration, monthly volume and the approval policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import draws, tiers
from riskloom.functions.numeric import count_when
from riskloom.operators.latest import desc_nulls_last, latest_per_key

# Approval probability of each tier under the lending policy.
APPROVAL_RATES = {"Low Risk": 1.0, "Medium Risk": 0.7, "High Risk": 0.2}


def score_volume_by_month(scores: DataFrame) -> DataFrame:
    """Distinct score rows per (assessment month, model version): counts, NULLs, mean, borrowers."""
    distinct = scores.distinct()
    return distinct.groupBy(F.trunc("assessment_date", "month").alias("month"), "model_version").agg(
        F.count(F.lit(1)).alias("score_count"),
        count_when(F.col("risk_probability").isNull()).alias("null_probability_count"),
        F.avg("risk_probability").alias("mean_probability"),
        F.count_distinct("borrower_id").alias("distinct_borrowers"),
    )


def borrower_score_history(scores: DataFrame) -> DataFrame:
    """Each borrower's scores in time order with sequence number, previous score and tier change."""
    distinct = scores.dropDuplicates(["borrower_id", "scored_at"])
    w = Window.partitionBy("borrower_id").orderBy("scored_at")
    tier = tiers.risk_category(F.col("risk_probability"))
    out = (
        distinct.withColumn("risk_category", tier)
        .withColumn("score_seq", F.row_number().over(w))
        .withColumn("previous_probability", F.lag("risk_probability").over(w))
        .withColumn("previous_category", F.lag("risk_category").over(w))
    )
    changed = F.col("previous_category").isNotNull() & (F.col("previous_category") != F.col("risk_category"))
    return out.select(
        "borrower_id", "scored_at", "model_version", "risk_probability", "risk_category",
        "score_seq", "previous_probability", "previous_category", changed.alias("tier_changed"),
    )


def tier_migration(scores: DataFrame, first: str = "v1.0", second: str = "v1.1") -> DataFrame:
    """Borrowers per (tier under ``first``, tier under ``second``) with the mean probability change."""
    keyed = scores.filter(F.col("model_version").isin(first, second)).withColumn(
        "_key", F.concat_ws("\u0001", "borrower_id", "model_version")
    )
    latest = latest_per_key(
        keyed, "_key", [F.col("scored_at"), *desc_nulls_last(F.col("risk_probability"))]
    )
    one = latest.filter(F.col("model_version") == first).select(
        "borrower_id", F.col("risk_probability").alias("p1")
    )
    two = latest.filter(F.col("model_version") == second).select(
        "borrower_id", F.col("risk_probability").alias("p2")
    )
    pairs = one.join(two, "borrower_id")
    return pairs.groupBy(
        tiers.risk_category(F.col("p1")).alias("tier_v1_0"), tiers.risk_category(F.col("p2")).alias("tier_v1_1")
    ).agg(
        F.count(F.lit(1)).alias("borrower_count"),
        F.avg(F.col("p2") - F.col("p1")).alias("mean_probability_change"),
    )


def approval_rate(tier) -> "F.Column":
    expr = None
    for name, rate in APPROVAL_RATES.items():
        expr = F.when(tier == name, F.lit(rate)) if expr is None else expr.when(tier == name, F.lit(rate))
    return expr.otherwise(F.lit(APPROVAL_RATES["High Risk"]))


def simulate_approvals(risk: DataFrame, seed: int = 42) -> DataFrame:
    """Per scored borrower a keyed random approval decision under the tier policy."""
    u = draws.uniform(F.col("borrower_id"), seed, "approval")
    return risk.select(
        "borrower_id", "risk_category", (u < approval_rate(F.col("risk_category"))).alias("approved")
    )


def approval_policy_summary(decisions: DataFrame) -> DataFrame:
    """Borrowers and simulated approvals per tier."""
    return decisions.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("borrower_count"), count_when(F.col("approved")).alias("approved_count")
    )


def with_score_in_force(applications: DataFrame, scores: DataFrame) -> DataFrame:
    """Applications with the score in force when each was submitted; NULLs when there was none.

    A score is in force from its ``scored_at`` until the borrower's next one, so each application meets at
    most one. The applications are the left side of the join, which adaptive execution splits when one
    borrower holds many of them.
    """
    issued = latest_per_key(scores, ["borrower_id", "scored_at"], desc_nulls_last(F.col("risk_probability")))
    order = Window.partitionBy("borrower_id").orderBy("scored_at")
    periods = issued.select(
        F.col("borrower_id").alias("_borrower"), "scored_at", F.lead("scored_at").over(order).alias("_until"),
        "model_version", "risk_probability", tiers.risk_category(F.col("risk_probability")).alias("risk_category"),
    )
    in_force = (
        (F.col("borrower_id") == F.col("_borrower")) & (F.col("scored_at") <= F.col("submitted_at"))
        & (F.col("_until").isNull() | (F.col("submitted_at") < F.col("_until")))
    )
    return applications.join(periods, in_force, "left").drop("_borrower", "_until")


def scores_at_decision(applications: DataFrame, scores: DataFrame) -> DataFrame:
    """Every application's decision with the score in force when it was submitted."""
    return with_score_in_force(applications, scores).select(
        "application_id", "borrower_id", "loan_status", "submitted_at", "scored_at", "model_version",
        "risk_probability", "risk_category",
    )


def score_drift_by_segment(scores: DataFrame, profiles: DataFrame, bins: int = 10, least: float = 0.0001) -> DataFrame:
    """Population stability index of each segment's scores against the calendar month before.

    Shares below ``least`` count as ``least``. The scores are reduced to one row of bin counts per segment
    and month before months are compared.
    """
    p = F.col("risk_probability")
    issued = scores.distinct().filter(p.isNotNull() & ~F.isnan(p)).join(
        profiles.select("borrower_id", "borrower_type"), "borrower_id"
    )
    bin_of = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1))
    months = issued.groupBy("borrower_type", F.trunc("assessment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("score_count"), F.array(*[count_when(bin_of == b) for b in range(bins)]).alias("counts")
    )
    shares = F.transform("counts", lambda n: F.greatest(n / F.col("score_count"), F.lit(least)))
    months = months.select("borrower_type", "month", "score_count", shares.alias("shares"))
    before = months.select(
        "borrower_type", F.add_months("month", 1).alias("month"), F.col("score_count").alias("previous_score_count"),
        F.col("shares").alias("previous_shares"),
    )
    terms = F.zip_with("shares", "previous_shares", lambda now, then: (now - then) * F.ln(now / then))
    return months.join(before, ["borrower_type", "month"], "left").select(
        "borrower_type", "month", "score_count",
        F.coalesce("previous_score_count", F.lit(0)).alias("previous_score_count"),
        F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("psi"),
    )
