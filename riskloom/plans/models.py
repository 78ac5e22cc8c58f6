"""Jobs that train, evaluate and apply the per-segment models."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import models, trees
from riskloom.plans.context import Lending
from riskloom.sources import store


def segment_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each borrower's model features in its segment's order, with the label."""
    return models.segment_feature_matrix(Lending(spark, base_dir).features)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 holdout within each segment."""
    return models.train_test_split(Lending(spark, base_dir).features)


@dataclass(frozen=True)
class Trained:
    """The segment models of one set of features, with the split they were trained on."""

    features: DataFrame
    split: DataFrame
    folder: str

    def nodes(self) -> DataFrame:
        """The models' trees as one node table."""
        return store.read_current(self.features.sparkSession, self.folder)

    def pairs(self) -> DataFrame:
        """Scores and labels of the test rows, written once as several reports read them."""
        return models.holdout_pairs(self.features, self.split, trees.load_ensembles(self.nodes())).checkpoint()


def _training_key(features: DataFrame, n_trees: int) -> str:
    """Names the content of the features, whatever their order, and the training settings."""
    row = features.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*features.columns).cast("decimal(38,0)"))).collect()[0]
    settings = (*row, n_trees, models.DEPTH, models.STEP, models.SEED)
    return hashlib.sha1(repr(settings).encode()).hexdigest()[:16]


def trained_models(w: Lending, n_trees: int = models.TREES) -> Trained:
    """Train and save both segment models, or take those already trained on equal rows with equal settings."""
    features = w.stable_features
    split = models.train_test_split(features).checkpoint()
    folder = w.workspace("models", _training_key(features, n_trees), "nodes")
    if store.current_version(w.spark, folder) is None:
        store.write_version(models.train_segment_models(features, split, n_trees), folder)
    return Trained(features, split, folder)


def evaluate_segment_models(spark: SparkSession, base_dir: str, n_trees: int = models.TREES) -> DataFrame:
    """Train one model per segment on the train split and report holdout quality."""
    return models.evaluate(trained_models(Lending(spark, base_dir), n_trees).pairs())


def diagnose_trained_models(spark: SparkSession, base_dir: str, n_trees: int = models.TREES) -> DataFrame:
    """Holdout ROC curve, confusion matrix and most important features of each segment's trained model."""
    trained = trained_models(Lending(spark, base_dir), n_trees)
    return models.diagnose(trained.pairs(), trained.nodes())


def compare_pooled_model(spark: SparkSession, base_dir: str, n_trees: int = models.TREES) -> DataFrame:
    """Whether one model for all borrowers ranks or prices a segment worse than the segment's own model."""
    trained = trained_models(Lending(spark, base_dir), n_trees)
    pooled = models.train_pooled_model(trained.features, trained.split, n_trees)
    pairs = models.pooled_holdout_pairs(trained.features, trained.split, trees.load_ensembles(pooled))
    return models.compare_pooled(trained.pairs(), pairs.checkpoint())


def score_with_trained_models(spark: SparkSession, base_dir: str, n_trees: int = models.TREES) -> DataFrame:
    """Score every clean borrower with its segment's trained model; writes the assessment table."""
    w = Lending(spark, base_dir)
    trained = trained_models(w, n_trees)
    path = w.workspace("trained_assessments")
    store.write_version(trees.score(trained.features, trees.load_ensembles(trained.nodes())).drop("margin"), path)
    return store.read_current(spark, path).select("borrower_id", "borrower_type", "risk_probability", "risk_category")
