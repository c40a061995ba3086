"""Boosted regression trees for many small groups of rows at once.

Price models are many and small: one per instrument, each on at most one row
per count day. Spark deals whole instruments to tasks, and a task grows the
trees of one instrument after the other, so the number of Spark jobs does not
depend on the number of instruments. A tree grows level by level: one sum of
rows and residuals per node, feature and bin gives the best split of every node.

A model is a table of tree nodes. Nodes are numbered from 1, and node ``n``
leads to ``2 n`` (feature at or below the threshold) and ``2 n + 1``. A
prediction is the sum of the values of the nodes it ends in, one per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

NODE_FIELDS = "tree int, node int, feature int, threshold double, value double, gain double"


@dataclass(frozen=True)
class TreeSettings:
    """The first tree counts whole. Each further one is fitted to the gradient of the squared loss, which is
    twice what is left to explain, and counts by ``step``."""

    trees: int = 20
    depth: int = 5
    bins: int = 32
    step: float = 0.1


def thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` cuts that part ``values`` into bins of about equal size, each midway between two values."""
    found, counts = np.unique(values, return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < bins:
        return middles
    at = np.searchsorted(np.cumsum(counts), np.arange(1, bins) * len(values) / bins)
    return middles[np.unique(np.minimum(at, len(middles) - 1))]


def grow_trees(x: np.ndarray, y: np.ndarray, settings: TreeSettings = TreeSettings()) -> pd.DataFrame:
    """Fit boosted trees with squared loss; one row of NODE_FIELDS per node, ``feature`` -1 where a branch ends.

    Rows with equal values of ``y`` give trees without splits that predict it.
    """
    n, width, bins = len(y), x.shape[1], settings.bins
    cuts = [thresholds(x[:, f], bins) for f in range(width)]
    place = np.stack([np.searchsorted(c, x[:, f], side="left") + f * bins for f, c in enumerate(cuts)], axis=1)
    base = float(y[0])
    left = y - base
    least_gain = 1e-10 * float(left @ left)
    nodes = []
    for tree in range(settings.trees):
        weight = 1.0 if tree == 0 else 2 * settings.step
        node, fitted = np.ones(n, int), np.zeros(n)
        open_rows = np.arange(n)
        for level in range(settings.depth + 1):
            first = 1 << level
            key = ((node[open_rows] - first) * width * bins)[:, None] + place[open_rows]
            size = first * width * bins
            count = np.bincount(key.ravel(), minlength=size).reshape(first, width, bins).cumsum(2)
            total = np.bincount(key.ravel(), np.repeat(left[open_rows], width), size).reshape(first, width, bins).cumsum(2)
            rows, sums = count[:, :1, -1:], total[:, :1, -1:]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = total ** 2 / count + (sums - total) ** 2 / (rows - count) - sums ** 2 / rows
            gain[(count == 0) | (count == rows)] = -1
            best = gain.reshape(first, -1).argmax(1)
            best_gain = gain.reshape(first, -1)[np.arange(first), best]
            splits = (best_gain > least_gain) & (level < settings.depth)
            for i in np.flatnonzero(rows[:, 0, 0]).tolist():
                feature, cut = divmod(int(best[i]), bins)
                value = weight * float(sums[i, 0, 0] / rows[i, 0, 0]) + (base if tree == 0 else 0.0)
                nodes.append((tree, first + i, feature, float(cuts[feature][cut]), value, weight * float(best_gain[i]))
                             if splits[i] else (tree, first + i, -1, 0.0, value, 0.0))
            own = node[open_rows] - first
            done = open_rows[~splits[own]]
            fitted[done] = (sums[:, 0, 0] / np.maximum(rows[:, 0, 0], 1))[node[done] - first]
            open_rows, own = open_rows[splits[own]], own[splits[own]]
            if not len(open_rows):
                break
            chosen = best[own]
            node[open_rows] = 2 * node[open_rows] + (place[open_rows, chosen // bins] > chosen)
        left = left - weight * fitted
    return pd.DataFrame(nodes, columns=[f.split()[0] for f in NODE_FIELDS.split(", ")])


def predict_trees(nodes: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """The prediction of a model, given as its nodes, for each row of ``x``."""
    shape = int(nodes["tree"].max()) + 1, int(nodes["node"].max()) + 1
    feature, threshold, value = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
    at = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    feature[at], threshold[at], value[at] = nodes["feature"], nodes["threshold"], nodes["value"]
    trees, rows = np.arange(shape[0]), np.arange(len(x))[:, None]
    node = np.ones((len(x), shape[0]), int)
    while True:
        split = feature[trees, node]
        if (split < 0).all():
            return value[trees, node].sum(1)
        node = np.where(split < 0, node, 2 * node + (x[rows, split] > threshold[trees, node]))
