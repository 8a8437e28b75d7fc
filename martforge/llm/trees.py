"""Gradient-boosted trees on histograms, and isotonic calibration.

``fit_trees`` sees the rows that its caller brings to the driver.  ``fit_patterns`` learns from a whole table:
Spark adds up the histograms of every level, and only these reach the driver.  A trained model is a few
arrays: every tree is a full binary tree stored level by level, so that all rows walk all trees at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 64
UNIT = 2**20  # slopes and curvatures are added as whole numbers of this part, so that their order does not matter
SCORE_STEPS = 10_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def table(rows: list) -> np.ndarray:
    """Rows of equal length as a two-dimensional array, also where there are none."""
    return np.array(rows, float) if rows else np.zeros((0, 1))


@dataclass
class BoostedTrees:
    """``feature`` and ``limit`` hold each tree's inner nodes, ``value`` its leaves; ``x > limit`` goes right."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        rows, tree = np.arange(len(x))[:, None], np.arange(trees)
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.limit[tree, node])
        return self.base + self.value[tree, node - inner].sum(axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))


def best_splits(g: np.ndarray, h: np.ndarray, ridge: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Column and bin of each node's best split, or 0 and BINS where none gains.

    ``g`` and ``h`` are slopes and curvatures by node, column and bin, added up along the bins.
    """
    all_g, all_h = g[:, :, -1:], h[:, :, -1:]
    gain = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
    gain[(h < least) | (all_h - h < least)] = 0
    gain = gain.reshape(len(g), -1)
    top = gain.argmax(1)
    better = gain[np.arange(len(g)), top] > 1e-6
    return np.where(better, top // BINS, 0), np.where(better, top % BINS, BINS)


def limits(cuts: list[np.ndarray], column: np.ndarray, split: np.ndarray) -> list[float]:
    return [cuts[j][min(b, len(cuts[j]) - 1)] if b < BINS else np.inf for j, b in zip(column, split)]


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
              ridge: float = 1.0, least: float = 2.0) -> BoostedTrees:
    """Trees for the log-odds of ``y``; ``least`` is the smallest curvature on either side of a split.

    Without rows, or with rows of one class only, the model answers with a smoothed share of positives.
    """
    y = np.asarray(y, float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    columns = x.shape[1]
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS)[1:-1])) for j in range(columns)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value, margin = np.zeros((trees, inner + 1)), np.full(len(y), base)
    for tree in range(trees):
        p = sigmoid(margin)
        slope, curve = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            at = [node * BINS + binned[:, j] for j in range(columns)]
            g, h = (np.stack([np.bincount(a, part, width * BINS).reshape(width, BINS) for a in at], axis=1).cumsum(2) for part in (slope, curve))
            feature[tree, first:first + width], split = best_splits(g, h, ridge, least)
            limit[tree, first:first + width] = limits(cuts, feature[tree, first:first + width], split)
            node = 2 * node + (binned[np.arange(len(y)), feature[tree, first + node]] > split[node])
        leaves = inner + 1
        value[tree] = -rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + ridge)
        margin += value[tree, node]
    return BoostedTrees(base, feature, limit, value)


def isotonic(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising step curve that best gives ``y`` for a score, for use with ``numpy.interp``."""
    values, places = np.unique(scores, return_inverse=True)
    blocks: list[list[float]] = []
    for at, total, n in zip(values, np.bincount(places, y), np.bincount(places)):
        blocks.append([total, n, at, at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2], last]
    x = np.array([edge for b in blocks for edge in b[2:]])
    return x, np.array([b[0] / b[1] for b in blocks for _ in range(2)])


def out_of_fold(x: np.ndarray, y: np.ndarray, folds: int = 3, **options) -> np.ndarray:
    """Scores for each row from trees that have not seen it."""
    fold, scores = np.arange(len(y)) % folds, np.zeros(len(y))
    for k in range(folds):
        scores[fold == k] = fit_trees(x[fold != k], y[fold != k], **options).predict(x[fold == k])
    return scores


def added(rows: DataFrame | pa.Table, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> tuple[np.ndarray, ...]:
    """Places and the two sums that ``step`` finds for each of them, over all rows."""
    if isinstance(rows, pa.Table):
        found = pa.Table.from_batches(step(iter(rows.to_batches())))
    else:
        found = rows.mapInArrow(step, "at long, a long, b long").groupBy("at").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    return tuple(found[name].to_numpy() for name in ("at", "a", "b"))


def sums(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero((a != 0) | (b != 0))
    return pa.RecordBatch.from_pydict({"at": at, "a": a[at].astype(np.int64), "b": b[at].astype(np.int64)})


def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, answers and weights of a batch of patterns."""
    x, weights = (batch[name].flatten().to_numpy().reshape(len(batch), -1) for name in ("x", "weights"))
    return x, batch["wanted"].to_numpy(zero_copy_only=False).astype(float), weights


def fit_patterns(rows: DataFrame | pa.Table, totals: list[tuple[int, int]], cuts: list[np.ndarray], trees: int = 60, depth: int = 4,
                 rate: float = 0.15, ridge: float = 1.0, least: float = 2.0) -> list[BoostedTrees]:
    """As ``fit_trees``, for several models at once, from all rows of ``x``, ``wanted`` and ``weights``.

    Model ``m`` sees a row ``weights[m]`` times.  ``totals`` holds for each model how many rows it sees, and how
    many of them are wanted.  Each level of a tree takes one pass, whatever the number of models.
    """
    inner, columns = 2**depth - 1, len(cuts)
    shares = [(wanted + 0.5) / (n + 1) for n, wanted in totals]
    models = [BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                           np.zeros((trees, inner + 1))) for share in shares]

    def histograms(tree: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(models), 2**level, columns, BINS
        grown = [BoostedTrees(m.base, m.feature[:tree], m.limit[:tree], m.value[:tree]) for m in models]
        growing = [(m.feature[tree], m.limit[tree]) for m in models]

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            g, h = np.zeros(shape), np.zeros(shape)
            for batch in batches:
                x, y, weights = unpacked(batch)
                binned = [np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)]
                for m, (model, (feature, limit)) in enumerate(zip(grown, growing)):
                    node = np.zeros(len(y), np.int64)
                    for _ in range(level):
                        node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
                    p = model.predict(x)
                    for total, part in (g, p - y), (h, p * (1 - p)):
                        part = np.rint(part * UNIT) * weights[:, m]
                        for j in range(columns):
                            at = (node - 2**level + 1) * BINS + binned[j]
                            total[m, :, j] += np.bincount(at, part, 2**level * BINS).reshape(-1, BINS)
            yield sums(g.ravel(), h.ravel())

        at, *parts = added(rows, step)
        full = np.zeros((2, np.prod(shape)))
        full[:, at] = parts
        return tuple((full / UNIT).reshape(2, *shape).cumsum(-1))

    for tree in range(trees):
        for level in range(depth):
            places, nodes = slice(2**level - 1, 2**(level + 1) - 1), np.arange(2**level)
            for model, (n, wanted), g, h in zip(models, totals, *histograms(tree, level)):
                if not 0 < wanted < n:
                    continue
                column, split = best_splits(g, h, ridge, least)
                model.feature[tree, places], model.limit[tree, places] = column, limits(cuts, column, split)
                if level == depth - 1:
                    left_g, left_h = (part[nodes, column, np.minimum(split, BINS - 1)] for part in (g, h))
                    leaves_g, leaves_h = (np.stack([left, part[:, 0, -1] - left], axis=1).ravel() for left, part in ((left_g, g), (left_h, h)))
                    model.value[tree] = -rate * leaves_g / (leaves_h + ridge)
    return models


def least_score(rows: DataFrame | pa.Table, models: list[BoostedTrees], right: float) -> float:
    """The least score from which on the share ``right`` of all rows is wanted, or 1 if there is none.

    Model 0 has seen every copy of a row.  Each other model scores the copies that it has not seen.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, wanted = np.zeros(SCORE_STEPS + 1), np.zeros(SCORE_STEPS + 1)
        for batch in batches:
            x, y, weights = unpacked(batch)
            for m, model in enumerate(models[1:], 1):
                at, unseen = (model.predict(x) * SCORE_STEPS).astype(np.int64), weights[:, 0] - weights[:, m]
                seen += np.bincount(at, unseen, SCORE_STEPS + 1)
                wanted += np.bincount(at, unseen * y, SCORE_STEPS + 1)
        yield sums(seen, wanted)

    at, seen, wanted = added(rows, step)
    down = np.argsort(-at)
    enough = np.flatnonzero(wanted[down].cumsum() >= right * seen[down].cumsum())
    return at[down][enough[-1]] / SCORE_STEPS if len(enough) else 1.0
