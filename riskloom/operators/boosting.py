"""Boosted trees for binary labels, grown level by level from histograms.

Features are cut into bins once. Each level of a tree then takes one pass over the rows: the sums of
gradients and curvatures per node, feature and bin. Those sums, whose number depends on the settings alone,
reach the driver once from each task, and it picks the splits. Models of several groups grow side by side in the same jobs.
A missing value goes to the side where it lowers the loss more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.sources import schemas

#: Bin of missing values. Other values have at most so many bins less one.
MISSING = 63
#: Rows packed into one at least, while a task has so many, so that a pass moves few of them.
BLOCK = 32_768
#: Rows that a task of a pass handles at least, where there are so many, and at most, where cores are few.
TASK_ROWS, MOST_TASK_ROWS = 100_000, 4_000_000
#: Trees after which the rows' margins are written to the shared folder, so that a lost executor costs few trees.
REFRESH = 20


@dataclass(frozen=True)
class Settings:
    trees: int = 100
    depth: int = 4
    step: float = 0.1
    #: Added to a node's curvature, which draws the values of small leaves towards 0.
    penalty: float = 1.0
    #: Least curvature on either side of a split.
    least: float = 1.0


@dataclass
class Tree:
    """A complete binary tree over bins; the children of node i are 2i + 1 and 2i + 2.

    A row goes left when its bin is at most ``cut``, or is missing where ``missing_left`` holds. Nodes
    without a split send every row left. ``value`` is what a row that ends in a node adds to its margin.
    """

    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @staticmethod
    def empty(depth: int) -> "Tree":
        n = (2 << depth) - 1
        return Tree(np.full(n, -1), np.full(n, MISSING), np.zeros(n, bool), np.zeros(n), np.zeros(n), np.zeros(n))

    def nodes(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """Node that each row reaches after so many levels; ``bins`` has a line for each feature."""
        at = np.zeros(bins.shape[1], np.int64)
        inside = {0: np.ones(bins.shape[1], bool)}
        # One comparison of a whole line for each node is faster than looking up every row's feature.
        for node in range((1 << levels) - 1):
            here = inside.pop(node)
            right = np.zeros_like(here)
            if self.feature[node] >= 0:
                value = bins[self.feature[node]]
                right = here & (value > self.cut[node])
                if self.missing_left[node]:
                    right &= value != MISSING
            inside[2 * node + 1], inside[2 * node + 2] = here & ~right, right
        for node, here in inside.items():
            at[here] = node
        return at


def bin_edges(rows: DataFrame, group: str, features: list[str]) -> dict[str, list[list[float]]]:
    """Per group and feature, the distinct quantiles that part its bins."""
    shares = [k / (MISSING - 1) for k in range(1, MISSING - 1)]
    found = rows.groupBy(group).agg(*(F.percentile_approx(F.col(f).cast("double"), shares, 10_000).alias(f) for f in features)).collect()
    return {r[group]: [sorted({v for v in r[f] or [] if v == v}) for f in features] for r in found}


def packed(rows: DataFrame, group: str, features: list[str], label: str, edges: dict[str, list[list[float]]]) -> DataFrame:
    """Blocks of rows of one group: (group, labels, bins, margins), packed. Rows without a label are left out."""
    values = [F.col(f).cast("double").alias(f"_f{k}") for k, f in enumerate(features)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            groups = np.array(batch.column(0).to_pylist(), object)
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.float32)
            columns = [batch.column(k + 2).to_numpy(zero_copy_only=False).astype(float) for k in range(len(features))]
            for name in sorted(set(groups)):
                mine = groups == name
                bins = [np.where(np.isnan(c[mine]), MISSING, np.searchsorted(e, c[mine])).astype(np.uint8) for c, e in zip(columns, edges[name])]
                waiting.setdefault(name, []).append((labels[mine], np.stack(bins)))
                if sum(len(part) for part, _ in waiting[name]) >= BLOCK:
                    yield _block(name, waiting.pop(name))
        for name, parts in waiting.items():
            yield _block(name, parts)

    known = rows.where(F.col(group).isNotNull() & F.col(label).isNotNull()).select(F.col(group).alias("group"), F.col(label).cast("double"), *values)
    return known.mapInArrow(run, BLOCKS)


BLOCKS = "group string, labels binary, bins binary, margins binary"


def _block(group: str, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One block of the labels and bins of some rows, with margins of 0."""
    labels, bins = np.concatenate([y for y, _ in parts]), np.concatenate([x for _, x in parts], 1)
    found = [group], [labels.tobytes()], [bins.tobytes()], [np.zeros(len(labels)).tobytes()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.string(), *[pa.binary()] * 3))], ["group", "labels", "bins", "margins"])


#: Group, labels, bins by feature, and margins of some rows.
Block = tuple[str, np.ndarray, np.ndarray, np.ndarray]


def _unpacked(row: Row) -> Block:
    labels = np.frombuffer(row["labels"], np.float32)
    return row["group"], labels, np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels)), np.frombuffer(row["margins"], float)


def _refreshed(blocks: RDD[Block], trees: dict[str, Tree], depth: int) -> RDD[Block]:
    """The blocks with what each group's new tree adds to the margins."""
    def run(block: Block) -> Block:
        group, labels, bins, margins = block
        return group, labels, bins, margins + trees[group].value[trees[group].nodes(bins, depth)]

    return blocks.map(run)


def _added(one: dict[str, np.ndarray], other: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {**one, **{group: one[group] + sums if group in one else sums for group, sums in other.items()}}


def _histograms(blocks: RDD[Block], growing: dict[str, Tree], level: int, n_features: int) -> dict[str, np.ndarray]:
    """Per group, sums over its rows by (node of the level, feature, bin): gradient, curvature, number."""
    shape = 1 << level, n_features, MISSING + 1

    def run(part: Iterator[Block]) -> Iterator[dict[str, np.ndarray]]:
        sums: dict[str, np.ndarray] = {}
        for group, labels, bins, margins in part:
            chance = 1 / (1 + np.exp(-margins))
            first = (growing[group].nodes(bins, level) - (1 << level) + 1) * (MISSING + 1)
            weights = chance - labels, chance * (1 - chance), None
            found = sums.setdefault(group, np.zeros((3, *shape)))
            # One feature at a time, whose cells fit the processor's cache.
            for k in range(n_features):
                cells = first + bins[k]
                for total, w in zip(found, weights):
                    total[:, k] += np.bincount(cells, w, minlength=shape[0] * shape[2]).reshape(shape[0], shape[2])
        yield sums

    return {group: np.zeros((3, *shape)) for group in growing} | blocks.mapPartitions(run).fold({}, _added)


def grow_level(tree: Tree, level: int, sums: np.ndarray, allowed: np.ndarray, settings: Settings) -> None:
    """Split the nodes of a level where that lowers the loss most, and set their children's values."""
    known, missing = sums[..., :MISSING], sums[..., MISSING:]
    left = np.cumsum(known, 3)
    total = (left[..., -1:] + missing)[:, :, :1]
    sides = np.stack([left, left + missing])

    def score(part: np.ndarray) -> np.ndarray:
        return part[..., 0, :, :, :] ** 2 / (part[..., 1, :, :, :] + settings.penalty)

    right = total - sides
    gain = (score(sides) + score(right) - score(total)) / 2
    small = np.minimum(sides[:, 1], right[:, 1]) < settings.least
    gain[small | ~allowed[None, None, :, None]] = 0
    for node in range(1 << level):
        at = (1 << level) - 1 + node
        if level == 0:
            tree.value[at], tree.cover[at] = _value(total[:, node, 0, 0], settings), total[2, node, 0, 0]
        way, feature, cut = np.unravel_index(np.argmax(gain[:, node]), gain[:, node].shape)
        best = gain[way, node, feature, cut]
        if best <= 1e-9:
            tree.value[2 * at + 1], tree.cover[2 * at + 1] = tree.value[at], tree.cover[at]
            continue
        tree.feature[at], tree.cut[at], tree.missing_left[at], tree.gain[at] = feature, cut, way == 1, best
        for child, part in ((2 * at + 1, sides), (2 * at + 2, right)):
            tree.value[child], tree.cover[child] = _value(part[way, :, node, feature, cut], settings), part[way, 2, node, feature, cut]


def _value(sums: np.ndarray, settings: Settings) -> float:
    return -settings.step * sums[0] / (sums[1] + settings.penalty)


def _node_rows(group: str, number: int, tree: Tree, features: list[str], edges: list[list[float]], depth: int) -> Iterator[tuple]:
    waiting = [0]
    while waiting:
        at = waiting.pop()
        inner = at < (1 << depth) - 1
        if inner and tree.feature[at] >= 0:
            f = int(tree.feature[at])
            waiting += [2 * at + 1, 2 * at + 2]
            # Behind the last edge there is nothing, so such a cut parts missing values from all others.
            threshold = edges[f][tree.cut[at]] if tree.cut[at] < len(edges[f]) else float("inf")
            yield group, number, at, features[f], threshold, 2 * at + 1, 2 * at + 2, None, float(tree.cover[at]), float(tree.gain[at]), bool(tree.missing_left[at])
        else:
            yield group, number, at, None, None, None, None, float(tree.value[at]), float(tree.cover[at]), None, None


def _tasks(n_rows: int, cores: int) -> int:
    """Tasks of a pass: one for each core where rows allow it, as starting a task costs as much as many rows."""
    return max(1, min(n_rows // TASK_ROWS, max(cores, -(-n_rows // MOST_TASK_ROWS))))


def fit(rows: DataFrame, group: str, features: dict[str, list[str]], label: str, settings: Settings = Settings()) -> DataFrame:
    """Train one model for each value of ``group`` and return all trees as a node table.

    ``features`` names the inputs of each group; other groups are left out. The table is like ``tree_nodes``,
    with one column more: ``null_left`` says where a missing value goes. A group without rows has no trees.
    """
    names = sorted({f for own in features.values() for f in own})
    rows = rows.where(F.col(group).isin(list(features)))
    edges = bin_edges(rows, group, names)
    allowed = {g: np.isin(names, features[g]) for g in edges}
    table = packed(rows, group, names, label, edges).checkpoint()
    n_rows = int(table.agg(F.sum(F.octet_length("labels")) / 4).collect()[0][0] or 0)
    # Hundreds of passes read the blocks, so they are held as arrays, which a pass takes as they are.
    tasks = _tasks(n_rows, rows.sparkSession.sparkContext.defaultParallelism)
    blocks = table.rdd.map(_unpacked).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    models: dict[str, list[Tree]] = {g: [] for g in edges}
    former = blocks
    for number in range(settings.trees if edges else 0):
        growing = {g: Tree.empty(settings.depth) for g in models}
        for level in range(settings.depth):
            sums = _histograms(blocks, growing, level, len(names))
            for g, tree in growing.items():
                grow_level(tree, level, sums[g], allowed[g], settings)
        for g, tree in growing.items():
            models[g].append(tree)
        # The first pass over the blocks has stored them, so those that they were made from can go.
        if former is not blocks:
            former.unpersist()
        former, blocks = blocks, _refreshed(blocks, growing, settings.depth).persist(StorageLevel.MEMORY_AND_DISK)
        if (number + 1) % REFRESH == 0:
            blocks.checkpoint()
    former.unpersist()
    blocks.unpersist()
    nodes = [row for g, trees in models.items() for k, tree in enumerate(trees) for row in _node_rows(g, k, tree, names, edges[g], settings.depth)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TREE_NODES.fields)
    return rows.sparkSession.createDataFrame(nodes, f"{schema}, null_left boolean")
