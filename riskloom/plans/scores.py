"""Jobs over issued scores: score quality, monitoring and policy simulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import applications, metrics, scores
from riskloom.plans.context import Lending
from riskloom.sources import store


def _pairs(w: Lending) -> DataFrame:
    return metrics.scored_pairs(w.risk, w.performance, w.profiles)


def risk_tier_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored borrowers per risk tier and segment."""
    w = Lending(spark, base_dir)
    rows = w.risk.select("borrower_id", "risk_category").join(w.profiles.select("borrower_id", "borrower_type"), "borrower_id")
    return rows.groupBy("risk_category", "borrower_type").agg(F.count(F.lit(1)).alias("borrower_count"))


def score_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the issued scores per segment."""
    return metrics.roc_auc(_pairs(Lending(spark, base_dir)))


def score_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve points of the issued scores per segment."""
    return metrics.roc_curve(_pairs(Lending(spark, base_dir)))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual versus predicted defaults at 0.5 per segment."""
    return metrics.confusion_matrix(_pairs(Lending(spark, base_dir)))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the issued scores at 0.5."""
    return metrics.classification_report(_pairs(Lending(spark, base_dir)))


def calibration_by_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issued probability versus observed default rate in ten bins per segment."""
    return metrics.calibration_by_bin(_pairs(Lending(spark, base_dir)))


def approx_score_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram-based ROC AUC per segment for very large score tables."""
    return metrics.approx_roc_auc(_pairs(Lending(spark, base_dir)))


def approval_cutoff_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thin-file approval volume and default rate at every probability cutoff."""
    pairs = _pairs(Lending(spark, base_dir)).filter(F.col("borrower_type") == "Thin File")
    return metrics.approval_cutoff_sweep(pairs)


def medium_risk_expansion_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect of approving Medium-tier thin files besides Low-tier ones."""
    pairs = _pairs(Lending(spark, base_dir)).filter(F.col("borrower_type") == "Thin File")
    return metrics.medium_risk_expansion_impact(pairs)


def tier_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrowers by tier under the first and the re-score model version."""
    return scores.tier_migration(Lending(spark, base_dir).raw.risk_scores)


def score_volume_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly score volume and level per model version."""
    return scores.score_volume_by_month(Lending(spark, base_dir).raw.risk_scores)


def borrower_score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every borrower's score sequence with previous score and tier changes."""
    return scores.borrower_score_history(Lending(spark, base_dir).raw.risk_scores)


def approval_policy_simulation(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Simulated tier-based approvals; writes each borrower's decision."""
    w = Lending(spark, base_dir)
    path = w.workspace("approval_decisions")
    store.write_version(scores.simulate_approvals(w.risk, seed), path)
    return scores.approval_policy_summary(store.read_current(spark, path))


def scores_at_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every application with the score in force when it was submitted, to judge decisions without hindsight."""
    w = Lending(spark, base_dir)
    return scores.scores_at_decision(applications.distinct_applications(w.raw.applications), w.raw.risk_scores)


def score_drift_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly population stability index of the issued scores per segment."""
    w = Lending(spark, base_dir)
    return scores.score_drift_by_segment(w.raw.risk_scores, w.profiles)
