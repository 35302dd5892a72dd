"""Boosted trees of one series, grown from histograms of its binned features.

The steps are those of MLlib's ``GBTClassifier``: logistic loss, the first tree fits the labels and each
later one the gradient, variance decides the splits, and rows and features are drawn anew for each tree
and node.  Unlike there, the draws follow the order of time alone, so that a model never depends on how
its rows were dealt over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

LEAVES = "tests array<struct<feature: int, most: double, below: boolean>>, value double"


def _bin_limits(values: np.ndarray, bins: int) -> np.ndarray:
    """Upper limits of at most ``bins`` bins that hold about equally many values; the last bin has none."""
    distinct, counts = np.unique(values, return_counts=True)
    at = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        wanted = len(values) * np.arange(1, bins) / bins
        at = np.unique(np.minimum(np.searchsorted(np.cumsum(counts), wanted), len(distinct) - 2))
    middle = distinct[at] / 2 + distinct[at + 1] / 2
    return np.where(np.isfinite(middle), middle, distinct[at])


def _best_splits(binned, node, nodes, bins, weight, target, least, usable):
    """The best (feature, bin) of each node, and whether splitting there gains anything."""
    sums = np.empty((3, nodes, len(binned), bins))
    weighted, first, cell = weight * target, node * bins, np.empty_like(node)
    for i, of_feature in enumerate(binned):
        np.add(first, of_feature, out=cell)
        for j, what in enumerate((None, weight, weighted)):
            sums[j, :, i] = np.bincount(cell, what, nodes * bins).reshape(nodes, bins)
    left = sums.cumsum(-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        score = left[2] ** 2 / left[1] + right[2] ** 2 / right[1]
        gain = score - left[2, ..., -1:] ** 2 / left[1, ..., -1:]
    allowed = (left[0] >= least) & (right[0] >= least) & usable[:, :, None] & np.isfinite(gain)
    gain = np.where(allowed, gain, 0.0).reshape(nodes, -1)
    best = gain.argmax(1)
    return best // bins, best % bins, gain[np.arange(nodes), best] > 1e-12


def _tests(leaf: int, levels: list, limits: list[np.ndarray]) -> list[dict]:
    """The tests on the way to a leaf."""
    found = []
    for depth, (feature, cut, split) in enumerate(levels):
        node = leaf >> (len(levels) - depth)
        if split[node]:
            f = int(feature[node])
            found.append({"feature": f, "most": float(limits[f][cut[node]]),
                          "below": not leaf >> (len(levels) - depth - 1) & 1})
    return found


def area_under_roc(margin: np.ndarray, label: np.ndarray) -> float | None:
    """Share of (positive, negative) pairs in the right order, ties counting half; None without pairs."""
    _, level = np.unique(margin, return_inverse=True)
    positive, negative = np.bincount(level, label == 1), np.bincount(level, label != 1)
    pairs = positive.sum() * negative.sum()
    return float((positive * (negative.cumsum() - negative / 2)).sum() / pairs) if pairs else None


def grow(features: np.ndarray, label: np.ndarray, weight: np.ndarray, held_out: np.ndarray, *, maxIter: int,
         maxDepth: int, stepSize: float, subsamplingRate: float, featureSubsetStrategy: str,
         minInstancesPerNode: int, seed: int, maxBins: int = 32) -> tuple[pd.DataFrame, np.ndarray]:
    """Leaves of all trees, and the margin of every row; ``held_out`` rows get a margin but teach nothing.

    ``features`` has one row per feature.  The settings are named as in MLlib; the features drawn for a
    node are given as a share of all.
    """
    draw = np.random.default_rng(seed)
    limits = [_bin_limits(f[~held_out], maxBins) for f in features]
    binned = np.array([np.searchsorted(at, f) for at, f in zip(limits, features)], dtype=np.min_scalar_type(maxBins))
    n_features, n_rows = binned.shape
    n_drawn = math.ceil(float(featureSubsetStrategy) * n_features)
    sign, margin, every = np.where(label == 1, 1.0, -1.0), np.zeros(n_rows), np.arange(n_rows)
    flat = binned.ravel()
    teaching, leaves = np.flatnonzero(~held_out), []
    for tree in range(maxIter):
        target = 4 * sign / (1 + np.exp(2 * sign * margin)) if tree else sign
        rows = teaching[draw.random(len(teaching)) < subsamplingRate]
        # Bins as wide as nodes: sums of the two then need no conversion on each level.
        drawn, drawn_weight, drawn_target = binned.take(rows, 1).astype(np.int64), weight[rows], target[rows]
        node, is_open, levels = np.zeros(n_rows, dtype=np.int64), np.array([True]), []
        for depth in range(maxDepth):
            usable = draw.random((2 ** depth, n_features)).argsort(1) < n_drawn
            feature, cut, split = _best_splits(drawn, node[rows], 2 ** depth, maxBins, drawn_weight, drawn_target,
                                               minInstancesPerNode, usable & is_open[:, None])
            levels.append((feature, cut, split))
            # All rows of a node that isn't split go on to its left child, which stays closed.
            most = np.where(split, cut, maxBins).astype(binned.dtype)
            node = 2 * node + (flat.take((feature * n_rows).take(node) + every) > most.take(node))
            is_open = np.repeat(split, 2)
        n, total, weights = (np.bincount(node[rows], w, 2 ** maxDepth)
                             for w in (None, drawn_weight * drawn_target, drawn_weight))
        value = (stepSize if tree else 1.0) * np.divide(total, weights, out=np.zeros(len(n)), where=weights > 0)
        margin += value[node]
        leaves += [(_tests(leaf, levels, limits), value[leaf]) for leaf in np.flatnonzero(n).tolist()]
    return pd.DataFrame(leaves, columns=["tests", "value"]), margin
