"""Per-segment boosted-tree models: feature matrix, repeatable split, training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import draws
from riskloom.operators import boosting, metrics
from riskloom.operators.ordered import running_totals
from riskloom.operators.trees import Ensemble, feature_importance, score
from riskloom.sources import schemas

TREES, DEPTH, STEP, SEED = 100, 4, 0.1, 42
#: Name of the model for all segments together.
POOLED = "All"


def feature_array(segment_col: str = "borrower_type") -> Column:
    """The segment's model features, in its fixed order, as array<double> (NULLs kept)."""
    expr = None
    for segment, feats in schemas.SEGMENT_FEATURES.items():
        arr = F.array(*[F.col(f).cast("double") for f in feats])
        cond = F.col(segment_col) == F.lit(segment)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def segment_feature_matrix(features: DataFrame) -> DataFrame:
    """borrower_id, borrower_type, features (array<double>) and label."""
    return features.select(
        "borrower_id", "borrower_type", feature_array().alias("features"), F.col("is_default").alias("label")
    )


def train_test_split(features: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Exactly ceil(test_fraction * n) test rows per segment, chosen by a keyed hash rank.

    The rank comes from range-bucketed running counts, so no task holds a whole segment, and the
    choice depends only on the seed and the borrower ids.
    """
    keyed = features.select(
        "borrower_id", "borrower_type",
        draws.hash_rank_key(F.col("borrower_id"), seed, "split").alias("_h"), F.lit(1).alias("one"),
    )
    ranked = running_totals(keyed, ["borrower_type"], "_h", ["one"])
    cut = F.ceil(F.col("one_total") * F.lit(test_fraction))
    return ranked.select(
        "borrower_id", "borrower_type",
        F.when(F.col("position") < cut, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def split_rows(features: DataFrame, split: DataFrame, part: str) -> DataFrame:
    return features.join(split.filter(F.col("split") == part).select("borrower_id"), "borrower_id")


def train_segment_models(features: DataFrame, split: DataFrame, trees: int = TREES) -> DataFrame:
    """Node table of one model per segment, trained on its train rows; both grow in the same passes."""
    train = split_rows(features, split, "train")
    return boosting.fit(train, "borrower_type", schemas.SEGMENT_FEATURES, "is_default", boosting.Settings(trees, DEPTH, STEP))


def train_pooled_model(features: DataFrame, split: DataFrame, trees: int = TREES) -> DataFrame:
    """Node table of one model trained on the train rows of all segments, with the longest segment's features."""
    longest = max(schemas.SEGMENT_FEATURES.values(), key=len)
    train = split_rows(features, split, "train").withColumn("_all", F.lit(POOLED))
    return boosting.fit(train, "_all", {POOLED: longest}, "is_default", boosting.Settings(trees, DEPTH, STEP))


def holdout_pairs(features: DataFrame, split: DataFrame, ensembles: dict[str, Ensemble]) -> DataFrame:
    """(borrower_id, borrower_type, score, label) of the test rows, each scored by its segment's model."""
    scored = score(split_rows(features, split, "test"), ensembles)
    return scored.select("borrower_id", "borrower_type", F.col("risk_probability").alias("score"), F.col("is_default").alias("label"))


def pooled_holdout_pairs(features: DataFrame, split: DataFrame, ensembles: dict[str, Ensemble]) -> DataFrame:
    """The same test rows scored by the pooled model."""
    return holdout_pairs(features, split, dict.fromkeys(schemas.SEGMENTS, ensembles[POOLED]))


def evaluate(pairs: DataFrame) -> DataFrame:
    """Per segment: test rows, AUC (ties half) and class-1 precision, recall, F1 and accuracy at 0.5."""
    auc = metrics.roc_auc(pairs).select("borrower_type", "auc")
    cells = metrics.confusion_counts(pairs)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def zero(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    precision, recall = zero(tp, tp + fp), zero(tp, tp + fn)
    report = cells.select(
        "borrower_type",
        (tp + fp + fn + tn).cast("long").alias("test_rows"),
        precision.alias("precision"), recall.alias("recall"),
        zero(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )
    return report.join(auc, "borrower_type", "left").select(
        "borrower_type", "test_rows", "auc", "precision", "recall", "f1", "accuracy"
    )


def diagnose(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """ROC points, confusion cells and most important features of each segment's model, one row each."""
    none = F.lit(None)
    curve = metrics.roc_curve(pairs).select(
        "borrower_type", F.lit("roc_curve").alias("diagnostic"), none.cast("string").alias("item"), "threshold",
        F.col("fpr").alias("x"), F.col("tpr").alias("y"),
    )
    names = {"true_negative": "tn", "false_positive": "fp", "false_negative": "fn", "true_positive": "tp"}
    cells = metrics.confusion_counts(pairs).select(
        "borrower_type", F.lit("confusion_matrix").alias("diagnostic"),
        F.inline(F.array(*[F.struct(F.lit(name).alias("item"), none.cast("double").alias("threshold"),
                                    none.cast("double").alias("x"), F.col(c).cast("double").alias("y"))
                           for name, c in names.items()])),
    )
    importance = feature_importance(nodes).select(
        F.col("segment").alias("borrower_type"), F.lit("feature_importance").alias("diagnostic"),
        F.col("feature").alias("item"), none.cast("double").alias("threshold"), F.col("rank").cast("double").alias("x"),
        F.col("importance").alias("y"),
    )
    return curve.unionByName(cells).unionByName(importance)


def compare_pooled(own: DataFrame, pooled: DataFrame) -> DataFrame:
    """Ranking and price level of each segment's test rows under its own and under the pooled model."""
    def summary(pairs: DataFrame, prefix: str) -> DataFrame:
        means = pairs.groupBy("borrower_type").agg(
            F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("observed_default_rate"),
            F.avg("score").alias(f"{prefix}_mean_probability"),
        )
        auc = metrics.roc_auc(pairs).select("borrower_type", F.col("auc").alias(f"{prefix}_auc"))
        return means.join(auc, "borrower_type", "left")

    both = summary(own, "segment").join(summary(pooled, "pooled").drop("test_rows", "observed_default_rate"), "borrower_type")
    return both.select("borrower_type", "test_rows", "observed_default_rate", "segment_auc", "pooled_auc",
                       "segment_mean_probability", "pooled_mean_probability")
