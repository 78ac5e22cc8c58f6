"""Jobs scoring and explaining borrowers with the exported tree ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import attributions, explain, ingest, trees
from riskloom.operators import features as feats
from riskloom.plans.borrowers import saved_fit
from riskloom.plans.context import Lending
from riskloom.sources import schemas, store


def _ensembles(w: Lending):
    return trees.load_ensembles(w.raw.tree_nodes)


def score_with_tree_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin, probability and tier of every borrower from its segment's exported ensemble."""
    w = Lending(spark, base_dir)
    scored = trees.score(w.features, _ensembles(w))
    return scored.select("borrower_id", "borrower_type", "margin", "risk_probability", "risk_category")


def tree_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top eight features per segment by normalised average split gain."""
    return trees.feature_importance(Lending(spark, base_dir).raw.tree_nodes)


def _explained(w: Lending, ensembles=None) -> DataFrame:
    """One row per borrower with its contributions to the margin."""
    ensembles = ensembles if ensembles is not None else _ensembles(w)
    return attributions.borrower_contributions(w.features, ensembles, schemas.SEGMENT_FEATURES)


def _contributions(w: Lending) -> DataFrame:
    return attributions.contributions(w.features, _ensembles(w), schemas.SEGMENT_FEATURES)


def feature_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-borrower, per-feature contributions to the tree-model margin."""
    return _contributions(Lending(spark, base_dir)).select("borrower_id", "borrower_type", "feature", "contribution")


def contribution_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of each segment ranked by mean absolute contribution."""
    return explain.contribution_summary(_contributions(Lending(spark, base_dir)))


def top_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three strongest increasing and decreasing contributions per borrower."""
    return explain.top_reasons(_explained(Lending(spark, base_dir)))


def explain_borrowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain-language explanation of every borrower's score."""
    w = Lending(spark, base_dir)
    return explain.explain(_explained(w), w.raw.reason_labels)


def adverse_action_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every declined application, the main reasons that raised its borrower's predicted risk."""
    w = Lending(spark, base_dir)
    return explain.adverse_action_notices(w.applications, _explained(w), w.raw.reason_labels)


def reason_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each feature is a main risk-raising reason, per segment and risk tier."""
    return explain.reason_frequency(_explained(Lending(spark, base_dir)), schemas.SEGMENT_FEATURES)


def monitor_restated_borrowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability and tier of every restated borrower record beside those of the record before it."""
    w = Lending(spark, base_dir)
    records = feats.apply_features(ingest.accepted_records(w.raw.borrowers), saved_fit(w), carry=["updated_at"])
    return trees.restated_scores(trees.score(records, _ensembles(w)))


def utility_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in tree-model probability when on-time utility payment falls by a tenth of its range."""
    w = Lending(spark, base_dir)
    return trees.utility_sensitivity(w.features, _ensembles(w))


ASSESSMENT_COLUMNS = [f.name for f in schemas.ASSESSMENTS.fields]


def build_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows with tree-model probability and tier, written as a headed CSV and read back."""
    w = Lending(spark, base_dir)
    scored = trees.score(w.features, _ensembles(w)).select(*ASSESSMENT_COLUMNS)
    path = w.workspace("assessments_csv")
    store.write_version(scored, path, fmt="csv", header="true")
    return store.read_current(spark, path, schema=schemas.ASSESSMENTS, fmt="csv", header="true")


def explanation_rows(w: Lending, ensembles) -> DataFrame:
    """Explanations for every feature row under the given ensembles."""
    return explain.explain(_explained(w, ensembles), w.raw.reason_labels)
