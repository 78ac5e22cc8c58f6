"""Quality scores by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.shingles import chunks, text_bytes, word_hashes

#: What the model sees of a text; shares are of its bytes, or of its words where so named.
FEATURES = ("log_bytes", "letters", "capitals", "digits", "spaces", "symbols", "line_ends", "word_bytes", "distinct_words", "repeated_words")
MAX_BINS = 32


def _classes() -> np.ndarray:
    """Byte -> 0 lower-case letter or part of a longer character, 1 capital, 2 digit, 3 space, 4 other, 5 line end."""
    kinds = np.full(256, 4, np.uint8)
    kinds[128:] = 0
    kinds[97:123], kinds[65:91], kinds[48:58] = 0, 1, 2
    kinds[[9, 11, 12, 13, 32]], kinds[10] = 3, 5
    return kinds


def text_features(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text; an empty text has zeros."""
    rows, sizes = len(ends) - 1, np.diff(ends)
    kinds = _classes()[raw]
    totals = []
    for kind in range(6):
        upto = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        totals.append(upto[ends[1:]] - upto[ends[:-1]])
    words, counts = word_hashes(raw, ends)
    owner = np.repeat(np.arange(rows), counts)
    again = np.zeros(rows)
    distinct = np.zeros(rows)
    if len(words):
        same = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        again = np.bincount(owner[1:][same], minlength=rows)
        order = np.lexsort((words, owner))
        words, who = words[order], owner[order]
        new = np.append(True, (words[1:] != words[:-1]) | (who[1:] != who[:-1]))
        distinct = np.bincount(who[new], minlength=rows)
    size, count = np.maximum(sizes, 1), np.maximum(counts, 1)
    low, capital, digit, space, other, line = totals
    shares = [low / size, capital / size, digit / size, space / size, other / size, line / size]
    return np.stack([np.log1p(sizes), *shares, (sizes - space - line) / count, distinct / count, again / count], 1)


@dataclass(frozen=True)
class AdditiveModel:
    """Sum of lookup tables: one per feature and one per chosen pair of features, over binned values."""

    base: float
    edges: tuple[np.ndarray, ...]
    single: tuple[np.ndarray, ...]
    pairs: tuple[tuple[int, int, np.ndarray], ...]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.base + sum(table[b[:, k]] for k, table in enumerate(self.single))
        total = total + sum(table[b[:, i], b[:, j]] for i, j, table in self.pairs)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _line_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Newton step of a tree with few leaves over one feature's bins."""
    parts = [(0, len(gradient))]
    g, w = (np.concatenate([[0], np.cumsum(v)]) for v in (gradient, weight))

    def value(a: int, b: int) -> float:
        return (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)

    while len(parts) < leaves:
        cuts = [(value(a, c) + value(c, b) - value(a, b), a, c, b) for a, b in parts for c in range(a + 1, b)]
        if not cuts or max(cuts)[0] <= 1e-9:
            break
        _, a, c, b = max(cuts)
        parts.remove((a, b))
        parts += [(a, c), (c, b)]
    step = np.zeros(len(gradient))
    for a, b in parts:
        step[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1)
    return step


def _corner_sums(table: np.ndarray) -> np.ndarray:
    return np.pad(table, ((1, 0), (1, 0))).cumsum(0).cumsum(1)


def _square_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, Newton step) of the best cut of two features' bins into four quadrants."""
    g, w = _corner_sums(gradient), _corner_sums(weight)

    def quadrants(s: np.ndarray) -> list[np.ndarray]:
        low, left, all_ = s[1:-1, 1:-1], s[1:-1, -1:], s[-1, -1]
        top = s[-1:, 1:-1]
        return [low, left - low, top - low, all_ - left - top + low]

    sums = list(zip(quadrants(g), quadrants(w)))
    gain = sum(a * a / (b + 1) for a, b in sums)
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.empty_like(gradient)
    places = [(slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None))]
    for (a, b), place in zip(sums, places):
        step[place] = a[i, j] / (b[i, j] + 1)
    return float(gain[i, j]), step


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 0.1, leaves: int = 3, pairs: int = 5) -> AdditiveModel:
    """Boost shallow trees in turn over every feature, then over the pairs that explain most of the rest."""
    edges = tuple(np.unique(np.quantile(x[:, k], np.linspace(0, 1, MAX_BINS + 1)[1:-1])) if len(x) else np.zeros(0) for k in range(x.shape[1]))
    single = [np.zeros(len(e) + 1) for e in edges]
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if not len(x):
        return AdditiveModel(base, edges, tuple(single), ())
    b = AdditiveModel(base, edges, tuple(single), ()).bins(x)
    total = np.full(len(y), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(single):
            g, w = (np.bincount(b[:, k], v, len(table)) for v in slopes())
            step = rate * _line_tree(g, w, leaves)
            table += step
            total += step[b[:, k]]

    def square(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(single[i]), len(single[j])
        return _square_tree(*(np.bincount(b[:, i] * shape[1] + b[:, j], v, shape[0] * shape[1]).reshape(shape) for v in slopes()))

    best = sorted(combinations(range(len(edges)), 2), key=lambda pair: -square(*pair)[0])[:pairs]
    tables = [(i, j, np.zeros((len(single[i]), len(single[j])))) for i, j in best]
    for _ in range(rounds):
        for i, j, table in tables:
            step = rate * square(i, j)[1]
            table += step
            total += step[b[:, i], b[:, j]]
    return AdditiveModel(base, edges, tuple(single), tuple(tables))


def with_features(df: DataFrame, text: str = "text", out: str = "features") -> DataFrame:
    """Replace the text with ``out``, its features (array of double)."""
    rest = [c for c in df.columns if c not in (text, out)]
    schema = df.select(*rest, F.array(F.lit(0.0)).alias(out)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                found = text_features(*text_bytes(part.column(text)))
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * len(FEATURES))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [*rest, out])

    return df.mapInArrow(run, schema)


def fit_quality(df: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``rows`` rows of ``labels`` with a label of 0 or 1, chosen by a hash of their key.

    The chosen labels are few enough to be sent to the texts, which then need no shuffle.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label")).orderBy(F.xxhash64(key), key, "_label").limit(rows)
    sample = df.select(key, text).join(F.broadcast(chosen), key).select("_label", text)
    found = with_features(sample, text).toPandas()
    x = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, found["_label"].to_numpy(float))


def score_quality(df: DataFrame, model: AdditiveModel, text: str = "text", out: str = "score") -> DataFrame:
    """Replace the text with ``out``, the probability (0 to 1) that a document has label 1.

    A null text is an empty one; an empty text is scored by its zero features.
    """
    rest = [c for c in df.columns if c not in (text, out)]
    schema = df.select(*rest, F.lit(0.0).alias(out)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                scores = model.probability(text_features(*text_bytes(part.column(text))))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(scores)], [*rest, out])

    return df.mapInArrow(run, schema)
