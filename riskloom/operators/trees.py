"""Boosted-tree ensembles given as a node table: scoring, importance and sensitivity.

A node table has one row per node: (segment, tree_id, node_id, feature, threshold, left_child,
right_child, leaf_value, cover, gain); a row goes left when ``value <= threshold`` and right when
greater. NULL goes right too, unless the column ``null_left``, which a table may have, says otherwise.
The table is bounded by the model size (trees x nodes), never by the data, so it is read to the driver once and compiled into nested CASE expressions: scoring is then a narrow,
code-generated projection with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import tiers


@dataclass(frozen=True)
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: float
    gain: float | None
    null_left: bool = False

    @property
    def is_leaf(self) -> bool:
        return self.left is None or self.right is None


Ensemble = list[dict[int, Node]]


def load_ensembles(tree_nodes: DataFrame) -> dict[str, Ensemble]:
    """Segment -> list of trees (node_id -> Node), read from a node table."""
    rows = tree_nodes.select(
        "segment", "tree_id", "node_id", "feature", "threshold", "left_child", "right_child",
        "leaf_value", "cover", "gain", F.coalesce("null_left", F.lit(False)).alias("null_left") if "null_left" in tree_nodes.columns else F.lit(False).alias("null_left"),
    ).distinct().collect()
    grouped: dict[str, dict[int, dict[int, Node]]] = {}
    for r in rows:
        tree = grouped.setdefault(r["segment"], {}).setdefault(r["tree_id"], {})
        tree[r["node_id"]] = Node(
            r["node_id"], r["feature"], r["threshold"], r["left_child"], r["right_child"],
            r["leaf_value"], r["cover"], r["gain"], r["null_left"],
        )
    return {seg: [trees[t] for t in sorted(trees)] for seg, trees in grouped.items()}


def _double(value: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST('{float(value)!r}' AS DOUBLE)"


def tree_sql(tree: dict[int, Node], node_id: int = 0) -> str:
    """Leaf value reached by a row, as nested SQL CASE expressions (exact double literals)."""
    node = tree[node_id]
    if node.is_leaf:
        return _double(node.value)
    test = f"CAST(`{node.feature}` AS DOUBLE) <= {_double(node.threshold)}"
    if node.null_left:
        test = f"COALESCE({test}, TRUE)"
    return f"CASE WHEN {test} THEN {tree_sql(tree, node.left)} ELSE {tree_sql(tree, node.right)} END"


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(features: DataFrame, ensembles: dict[str, Ensemble], segment_col: str = "borrower_type") -> DataFrame:
    """Add margin, risk_probability and risk_category from the segment's ensemble.

    Each tree is its own projected column first, so code generation compiles one small method per
    tree instead of a single huge expression.
    """
    per_tree = []
    exprs = []
    for segment, trees in ensembles.items():
        for tree in trees:
            name = f"_t_{len(per_tree)}"
            per_tree.append(name)
            exprs.append(F.when(F.col(segment_col) == F.lit(segment), F.expr(tree_sql(tree))).otherwise(0.0).alias(name))
    known = F.col(segment_col).isin(list(ensembles)) if ensembles else F.lit(False)
    total = F.lit(0.0)
    for name in per_tree:
        total = total + F.col(name)
    with_trees = features.select("*", *exprs)
    return (
        with_trees.withColumn("margin", F.when(known, total))
        .drop(*per_tree)
        .withColumn("risk_probability", sigmoid(F.col("margin")))
        .withColumn("risk_category", tiers.risk_category(F.col("risk_probability")))
    )


def feature_importance(tree_nodes: DataFrame, top_n: int = 8) -> DataFrame:
    """Per segment the ``top_n`` features by average split gain, normalised over splitting features."""
    splits = tree_nodes.filter(F.col("feature").isNotNull() & F.col("left_child").isNotNull()).distinct()
    avg = splits.groupBy("segment", "feature").agg(F.avg("gain").alias("avg_gain"))
    total = F.sum("avg_gain").over(Window.partitionBy("segment"))
    ranked = avg.withColumn("importance", F.col("avg_gain") / total).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("importance"), F.asc("feature"))),
    )
    return ranked.filter(F.col("rank") <= top_n).select(
        "segment", F.col("rank").cast("int"), "feature", "importance"
    )


def utility_shift(features: DataFrame, drop: float = 0.1) -> DataFrame:
    """Scaled utility lowered by ``drop`` (not below 0) and reliability lowered by half the actual drop."""
    util = F.col("utility_on_time_pct")
    shifted = F.when(util.isNotNull(), F.greatest(util - F.lit(drop), F.lit(0.0)))
    return features.withColumn("_drop", util - shifted).withColumn("utility_on_time_pct", shifted).withColumn(
        "payment_reliability_score", F.col("payment_reliability_score") - F.lit(0.5) * F.col("_drop")
    ).drop("_drop")


def utility_sensitivity(features: DataFrame, ensembles: dict[str, Ensemble], drop: float = 0.1) -> DataFrame:
    """Per segment: mean probability as is and with utility lowered, mean change, share whose tier worsens."""
    as_is = score(features, ensembles).withColumnRenamed("risk_probability", "p0").drop("margin", "risk_category")
    both = score(utility_shift(as_is, drop), ensembles).withColumnRenamed("risk_probability", "p1")
    worse = tiers.tier_order(tiers.risk_category(F.col("p1"))) > tiers.tier_order(tiers.risk_category(F.col("p0")))
    return both.groupBy("borrower_type").agg(
        F.count(F.lit(1)).alias("borrower_count"),
        F.avg("p0").alias("mean_probability"),
        F.avg("p1").alias("mean_probability_shifted"),
        F.avg(F.col("p1") - F.col("p0")).alias("mean_change"),
        F.avg(worse.cast("double")).alias("share_tier_worse"),
    )


def restated_scores(scored: DataFrame) -> DataFrame:
    """Each scored record that follows an earlier one of its borrower, beside that earlier one.

    ``scored`` has one row per borrower and updated_at.
    """
    order = Window.partitionBy("borrower_id").orderBy("updated_at")
    before = scored.select(
        "borrower_id", "updated_at", F.lag("updated_at").over(order).alias("previous_updated_at"), "risk_probability",
        F.lag("risk_probability").over(order).alias("previous_probability"), "risk_category",
        F.lag("risk_category").over(order).alias("previous_category"),
    )
    worse = tiers.tier_order(F.col("risk_category")) > tiers.tier_order(F.col("previous_category"))
    return before.filter(F.col("previous_category").isNotNull()).withColumn("tier_worse", worse)
