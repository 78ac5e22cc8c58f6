"""Exact path-dependent tree attributions (TreeSHAP) for every row, as a Spark job.

For one leaf with value v whose path splits on the distinct features D (d = |D|), let z_j be the
product of child-cover / parent-cover over the path's splits on feature j, and o_j = 1 when the
row satisfies all of them. With S ranging over subsets of D without j,

    phi_j += v * (o_j - z_j) * sum_S |S|! (d - |S| - 1)! / d! * prod_{k in S} o_k * prod_{k not in S, k != j} z_k
    base  += v * prod_{k in D} z_k

(Lundberg, Erion and Lee, 2018). A leaf has only 2^d patterns of o, so the contributions of every
pattern are tabulated once on the driver from the bounded node table; each Arrow batch then
evaluates the path conditions with NumPy and gathers from the tables. Rows are never shuffled.
"""

from __future__ import annotations

import math
import sys
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.trees import Ensemble, Node

# The batch function runs on Python workers that need not have this package installed, so the
# module's functions travel with the task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each leaf: (feature positions in D, conditions per feature [(threshold, goes_left, null_left)], table [2^d, d], base)
LeafTable = tuple[list[int], list[list[tuple[float, bool, bool]]], np.ndarray, float]


def _leaves(tree: dict[int, Node]):
    """(leaf, path) pairs; path items are (feature, threshold, goes_left, null_left, cover fraction)."""
    out, stack = [], [(0, [])]
    while stack:
        node_id, path = stack.pop()
        node = tree[node_id]
        if node.is_leaf:
            out.append((node, path))
            continue
        for child, left in ((node.left, True), (node.right, False)):
            frac = tree[child].cover / node.cover if node.cover else 0.0
            stack.append((child, path + [(node.feature, node.threshold, left, node.null_left, frac)]))
    return out


def _pattern_table(z: list[float], v: float) -> np.ndarray:
    d = len(z)
    table = np.zeros((1 << d, d))
    weights = [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]
    for pattern in range(1 << d):
        o = [(pattern >> k) & 1 for k in range(d)]
        for j in range(d):
            others = [k for k in range(d) if k != j]
            total = 0.0
            for s in range(len(others) + 1):
                for subset in combinations(others, s):
                    term = weights[s]
                    for k in others:
                        term *= o[k] if k in subset else z[k]
                    total += term
            table[pattern, j] = v * (o[j] - z[j]) * total
    return table


def compile_leaf_tables(trees: Ensemble, features: list[str]) -> list[LeafTable]:
    """Tabulate every leaf of an ensemble for the given feature order."""
    index = {f: i for i, f in enumerate(features)}
    tables = []
    for tree in trees:
        for leaf, path in _leaves(tree):
            order: list[str] = []
            conds: dict[str, list[tuple[float, bool, bool]]] = {}
            z: dict[str, float] = {}
            for feature, threshold, left, null_left, frac in path:
                if feature not in conds:
                    order.append(feature)
                    conds[feature], z[feature] = [], 1.0
                conds[feature].append((threshold, left, null_left))
                z[feature] *= frac
            value = leaf.value or 0.0
            zs = [z[f] for f in order]
            base = value * float(np.prod(zs)) if zs else value
            table = _pattern_table(zs, value) if order else np.zeros((1, 0))
            tables.append(([index[f] for f in order], [conds[f] for f in order], table, base))
    return tables


def attribute(matrix: np.ndarray, tables: list[LeafTable], n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Contributions (rows x features) and base values (rows) of a float matrix; NaN means NULL."""
    n = matrix.shape[0]
    phi = np.zeros((n, n_features))
    base = np.zeros(n)
    with np.errstate(invalid="ignore"):
        for positions, conds, table, leaf_base in tables:
            base += leaf_base
            if not positions:
                continue
            pattern = np.zeros(n, dtype=np.int64)
            for bit, (pos, splits) in enumerate(zip(positions, conds)):
                x = matrix[:, pos]
                ok = np.ones(n, dtype=bool)
                for threshold, left, null_left in splits:
                    le = (x <= threshold) | (null_left & np.isnan(x))
                    ok &= le if left else ~le
                pattern |= ok.astype(np.int64) << bit
            phi[:, positions] += table[pattern]
    return phi, base


def borrower_contributions(
    features: DataFrame,
    ensembles: dict[str, Ensemble],
    segment_features: dict[str, list[str]],
    segment_col: str = "borrower_type",
) -> DataFrame:
    """One row per borrower: borrower_id, borrower_type, ``base``, ``margin`` and ``items``, an array of
    (feature, position, contribution) in the order of the segment's feature list."""
    compiled = {seg: compile_leaf_tables(ensembles.get(seg, []), feats) for seg, feats in segment_features.items()}
    all_features = sorted({f for feats in segment_features.values() for f in feats})
    width = max(len(f) for f in segment_features.values())

    def run(batches):
        for pdf in batches:
            out_phi = np.zeros((len(pdf), width))
            out_base = np.zeros(len(pdf))
            segs = pdf[segment_col].to_numpy()
            for seg, feats in segment_features.items():
                mask = segs == seg
                if not mask.any():
                    continue
                matrix = pdf.loc[mask, feats].to_numpy(dtype=float, na_value=np.nan)
                phi, base = attribute(matrix, compiled[seg], len(feats))
                out_phi[mask, : len(feats)] = phi
                out_base[mask] = base
            yield pd.DataFrame({
                "borrower_id": pdf["borrower_id"].to_numpy(),
                segment_col: segs,
                "base": out_base,
                "phi": list(out_phi),
            })

    cols = ["borrower_id", segment_col, *all_features]
    schema = f"borrower_id string, {segment_col} string, base double, phi array<double>"
    wide = features.select(*[F.col(c).cast("double") if c in all_features else F.col(c) for c in cols]).mapInPandas(run, schema)
    names = None
    for seg, feats in segment_features.items():
        arr = F.array(*[F.lit(f) for f in feats])
        cond = F.col(segment_col) == F.lit(seg)
        names = F.when(cond, arr) if names is None else names.when(cond, arr)
    items = F.transform(
        F.arrays_zip(names.alias("feature"), F.slice("phi", 1, F.size(names)).alias("contribution")),
        lambda x, i: F.struct(x["feature"].alias("feature"), i.alias("position"), x["contribution"].alias("contribution")),
    )
    margin = F.col("base") + F.aggregate("items", F.lit(0.0), lambda total, x: total + x["contribution"])
    known = wide.filter(F.col(segment_col).isin(list(segment_features)))
    return known.select("borrower_id", segment_col, "base", items.alias("items")).withColumn("margin", margin)


def contributions(
    features: DataFrame,
    ensembles: dict[str, Ensemble],
    segment_features: dict[str, list[str]],
    segment_col: str = "borrower_type",
) -> DataFrame:
    """Long table (borrower_id, borrower_type, feature, position, contribution) plus a ``base`` and
    ``margin`` per row: every borrower gets one row per feature of its segment's list."""
    rows = borrower_contributions(features, ensembles, segment_features, segment_col)
    return rows.select("borrower_id", segment_col, "base", "margin", F.inline("items")).select(
        "borrower_id", segment_col, "feature", "position", "contribution", "base", "margin"
    )
