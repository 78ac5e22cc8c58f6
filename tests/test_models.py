"""Segment models from histograms, and reports on tree models."""

import os
import random

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.operators import attributions, boosting, metrics, models, trees
from riskloom.plans.context import Lending
from riskloom.sources import schemas


def test_first_split_lowers_the_loss_most(spark):
    """Two made-up features with few values, missing ones among them, against every possible split."""
    draw = random.Random(4)
    rows = [("s", draw.choice([None, 1.0, 2.0, 3.0, 4.0]), draw.choice([None, -1.0, 0.5])) for _ in range(400)]
    rows = [(*r, int(draw.random() < (0.8 if r[1] in (None, 1.0) else 0.3))) for r in rows] + [("s", 1.0, 0.5, None), (None, 1.0, 0.5, 1)]
    df = spark.createDataFrame(rows, "g string, x double, y double, label int")
    nodes = boosting.fit(df, "g", {"s": ["x", "y"], "none": ["x"]}, "label", boosting.Settings(trees=1, depth=1)).collect()

    def score(part):
        return sum(0.5 - r[3] for r in part) ** 2 / (len(part) / 4 + 1)

    known, best = rows[:400], []
    for k, name in ((1, "x"), (2, "y")):
        for threshold in sorted({r[k] for r in known if r[k] is not None}):
            for null_left in (False, True):
                left = [r for r in known if (null_left if r[k] is None else r[k] <= threshold)]
                right = [r for r in known if r not in left]
                best.append(((score(left) + score(right) - score(known)) / 2, name, threshold, null_left, len(left)))
    root = next(r for r in nodes if r["node_id"] == 0)
    gain, name, threshold, null_left, n_left = max(best)
    assert (root["feature"], root["threshold"], root["null_left"]) == (name, threshold, null_left) and abs(root["gain"] - gain) < 1e-9
    assert root["cover"] == 400 and next(r for r in nodes if r["node_id"] == root["left_child"])["cover"] == n_left


def test_trained_trees_explain_their_scores_with_missing_values(spark, data_dir):
    features = Lending(spark, os.path.join(data_dir, "sf0.001")).stable_features
    names = sorted({f for s in schemas.SEGMENTS for f in schemas.SEGMENT_FEATURES[s]})
    rows = features.withColumns({f: F.when(F.xxhash64("borrower_id", F.lit(f)) % 3 != 0, F.col(f)) for f in names})
    nodes = models.train_segment_models(rows, rows.select("borrower_id", F.lit("train").alias("split")), trees=3)
    ensembles = trees.load_ensembles(nodes)
    assert any(n.null_left for ts in ensembles.values() for t in ts for n in t.values())
    scored = {r[0]: r[1] for r in trees.score(rows, ensembles).select("borrower_id", "margin").collect()}
    explained = {r[0]: r[1] for r in attributions.contributions(rows, ensembles, schemas.SEGMENT_FEATURES).select("borrower_id", "margin").distinct().collect()}
    assert explained.keys() == scored.keys() and all(abs(explained[b] - m) < 1e-9 for b, m in scored.items())


def test_ranks_as_well_as_the_general_learner(spark, data_dir):
    """Both learn the same rows with the same number, depth and step of trees.

    The large table is used because some hundred test rows place an AUC too roughly for the comparison.
    """
    features = Lending(spark, os.path.join(data_dir, "sf0.1")).stable_features
    split = models.train_test_split(features).checkpoint()
    own = {r["borrower_type"]: r["auc"] for r in metrics.roc_auc(models.holdout_pairs(features, split, trees.load_ensembles(models.train_segment_models(features, split, 15)))).collect()}
    for segment, names in schemas.SEGMENT_FEATURES.items():
        mine = features.where(F.col("borrower_type") == segment).select("borrower_id", "borrower_type", F.col("is_default").cast("double").alias("label"), *(F.col(f).cast("double") for f in names))
        filled = [f"in_{f}" for f in names]
        mine = VectorAssembler(inputCols=filled, outputCol="x").transform(Imputer(inputCols=names, outputCols=filled, strategy="median").fit(mine).transform(mine))
        learner = GBTClassifier(featuresCol="x", labelCol="label", maxIter=15, maxDepth=models.DEPTH, stepSize=models.STEP, seed=models.SEED)
        fitted = learner.fit(models.split_rows(mine, split, "train").cache())
        pairs = fitted.transform(models.split_rows(mine, split, "test")).select("borrower_id", "borrower_type", vector_to_array("probability")[1].alias("score"), F.col("label").cast("int").alias("label"))
        assert own[segment] > metrics.roc_auc(pairs).collect()[0]["auc"] - 0.005


def test_long_histograms_do_not_depend_on_the_cut_into_tasks(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = [("s", float(x), int(x + draw.normal() > 0)) for x in draw.normal(size=3000)]
    df, found = spark.createDataFrame(rows, "g string, x double, label int").repartition(7), []
    for block, task, refresh in ((8192, 10**6, 20), (100, 200, 2)):
        for name, value in (("BLOCK", block), ("TASK_ROWS", task), ("REFRESH", refresh)):
            monkeypatch.setattr(boosting, name, value)
        found.append(boosting.fit(df, "g", {"s": ["x"]}, "label", boosting.Settings(trees=5, depth=2)).collect())
    assert [r[:7] for r in found[0]] == [r[:7] for r in found[1]]


def test_margins_are_brought_up_to_date_after_every_tree(spark, monkeypatch):
    """So a pass never applies the earlier trees again."""
    df = spark.createDataFrame([("s", float(x), x % 2) for x in range(40)], "g string, x double, label int")
    refreshed, applied = boosting._refreshed, []
    monkeypatch.setattr(boosting, "_refreshed", lambda blocks, trees, depth: applied.append(trees) or refreshed(blocks, trees, depth))
    boosting.fit(df, "g", {"s": ["x"]}, "label", boosting.Settings(trees=3, depth=1))
    assert [list(trees) for trees in applied] == [["s"]] * 3


def test_a_pass_moves_large_blocks_in_few_tasks(spark, monkeypatch):
    """Starting a task and moving a block cost as much as many rows."""
    assert [boosting._tasks(n, 12) for n in (0, 250_000, 5_000_000, 40_000_000, 80_000_000)] == [1, 2, 12, 12, 20]
    monkeypatch.setattr(boosting, "BLOCK", 100)
    df = spark.range(0, 1000, 1, 1).selectExpr("if(id % 2 = 0, 'a', 'b') AS g", "double(id) AS x", "int(id % 3) AS label")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    former = spark.conf.get(name)
    spark.conf.set(name, 20)
    sizes = [len(r["labels"]) // 4 for r in boosting.packed(df, "g", ["x"], "label", {"a": [[500.0]], "b": [[500.0]]}).collect()]
    spark.conf.set(name, former)
    assert sizes == [100] * 10


def test_utility_sensitivity_equals_two_separate_scorings(spark, data_dir):
    w = Lending(spark, os.path.join(data_dir, "sf0.001"))
    features, ensembles = w.stable_features, trees.load_ensembles(w.raw.tree_nodes)
    before, after = (
        {r[0]: r[1:] for r in trees.score(df, ensembles).select("borrower_id", "borrower_type", "risk_probability").collect()}
        for df in (features, trees.utility_shift(features))
    )
    for row in trees.utility_sensitivity(features, ensembles).collect():
        changes = [after[b][1] - p for b, (segment, p) in before.items() if segment == row["borrower_type"]]
        assert row["borrower_count"] == len(changes) > 0
        assert abs(row["mean_change"] - sum(changes) / len(changes)) < 1e-9
