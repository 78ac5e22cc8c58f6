"""Tree scoring and exact attributions against hand-worked values and brute-force Shapley values."""

import itertools
import math
import random

import numpy as np
import pytest

from riskloom.operators import attributions, trees
from riskloom.operators.trees import Node
from riskloom.sources import schemas

FROZEN = {
    0: Node(0, "overdraft_events", 0.5, 1, 2, None, 100.0, 30.0),
    1: Node(1, None, None, None, None, -1.0, 60.0, None),
    2: Node(2, "mobile_disconnects", 0.5, 3, 4, None, 40.0, 10.0),
    3: Node(3, None, None, None, None, 0.5, 30.0, None),
    4: Node(4, None, None, None, None, 2.0, 10.0, None),
}
FEATURES = ["overdraft_events", "mobile_disconnects"]


def test_frozen_tree_contributions():
    tables = attributions.compile_leaf_tables([FROZEN], FEATURES)
    phi, base = attributions.attribute(np.array([[1.0, 1.0], [0.0, 1.0]]), tables, 2)
    assert base[0] == pytest.approx(-0.25)
    assert phi[0] == pytest.approx([1.4625, 0.7875])
    assert phi[1] == pytest.approx([-0.975, 0.225])


def _route(tree, x, known):
    """Expected tree output when only features in ``known`` follow the row."""
    def walk(nid):
        n = tree[nid]
        if n.is_leaf:
            return n.value
        if n.feature in known:
            v = x[n.feature]
            return walk(n.left) if (v is not None and v <= n.threshold) else walk(n.right)
        return (tree[n.left].cover * walk(n.left) + tree[n.right].cover * walk(n.right)) / n.cover
    return walk(0)


def _random_tree(rng, feats, depth):
    nodes, counter = {}, itertools.count()

    def build(cover, d):
        nid = next(counter)
        if d == 0:
            nodes[nid] = Node(nid, None, None, None, None, rng.uniform(-1, 1), cover, None)
            return nid
        left_cover = cover * rng.uniform(0.1, 0.9)
        placeholder = nid
        nodes[placeholder] = None
        left = build(left_cover, d - 1)
        right = build(cover - left_cover, d - 1)
        nodes[placeholder] = Node(placeholder, rng.choice(feats), rng.uniform(0, 1), left, right, None, cover, 1.0)
        return placeholder

    build(100.0, depth)
    return nodes


def test_matches_brute_force_shapley():
    rng = random.Random(7)
    feats = ["a", "b", "c", "d", "e"]
    for _ in range(20):
        tree = _random_tree(rng, feats, 4)
        x = {f: (None if rng.random() < 0.1 else rng.uniform(0, 1)) for f in feats}
        tables = attributions.compile_leaf_tables([tree], feats)
        row = np.array([[np.nan if x[f] is None else x[f] for f in feats]])
        phi, base = attributions.attribute(row, tables, len(feats))
        m = len(feats)
        for j, f in enumerate(feats):
            others = [g for g in feats if g != f]
            total = 0.0
            for s in range(m):
                for subset in itertools.combinations(others, s):
                    w = math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m)
                    total += w * (_route(tree, x, set(subset) | {f}) - _route(tree, x, set(subset)))
            assert phi[0, j] == pytest.approx(total, abs=1e-12)
        assert base[0] + phi[0].sum() == pytest.approx(_route(tree, x, set(feats)), abs=1e-12)


def test_spark_scoring_matches_routing(spark):
    df = spark.createDataFrame(
        [("x", "Thin File", 1.0, 1.0), ("y", "Thin File", 0.0, 1.0), ("z", "Thin File", None, 0.0)],
        "borrower_id string, borrower_type string, overdraft_events double, mobile_disconnects double",
    )
    out = {r["borrower_id"]: r["margin"] for r in trees.score(df, {"Thin File": [FROZEN]}).collect()}
    assert out == {"x": 2.0, "y": -1.0, "z": 0.5}


def test_spark_contributions_sum_to_margin(spark, data_dir):
    from pyspark.sql import functions as F

    from riskloom.plans.context import Lending

    w = Lending(spark, f"{data_dir}/sf0.001")
    contribs = attributions.contributions(w.features, trees.load_ensembles(w.raw.tree_nodes), schemas.SEGMENT_FEATURES)
    sums = contribs.groupBy("borrower_id").agg((F.first("base") + F.sum("contribution")).alias("s"))
    scored = trees.score(w.features, trees.load_ensembles(w.raw.tree_nodes)).select("borrower_id", "margin")
    worst = sums.join(scored, "borrower_id").agg(F.max(F.abs(F.col("s") - F.col("margin")))).collect()[0][0]
    assert worst < 1e-9
