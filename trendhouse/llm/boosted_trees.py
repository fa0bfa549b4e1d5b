"""Gradient boosting of small decision trees for yes-or-no labels, with calibrated probabilities.

For samples that fit on one machine. The fitted model is a few kilobytes and
scores whole numpy batches inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Leaves of fewer examples' weight than this are not split off.
MIN_WEIGHT = 1.0
SHRINK = 1.0


@dataclass
class Tree:
    """Node i splits on `feature[i] <= threshold[i]` into the nodes 2i + 1 and 2i + 2; the last level holds values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        while len(x) and node[0] < len(self.feature):
            right = x[np.arange(len(x)), self.feature[node]] > self.threshold[node]
            node = 2 * node + 1 + right
        return self.value[node - len(self.feature)]


def _fit_tree(x: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, weight: np.ndarray, depth: int) -> Tree:
    inner = 2**depth - 1
    feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
    node = np.zeros(len(x), dtype=np.int64)
    for at in range(inner):
        rows = np.flatnonzero(node == at)
        total, mass = slope[rows].sum(), weight[rows].sum()
        best = total**2 / (mass + SHRINK) + 1e-9
        for f, points in enumerate(cuts):
            if not len(points) or not len(rows):
                continue
            place = np.searchsorted(points, x[rows, f])
            left = np.cumsum(np.bincount(place, slope[rows], len(points) + 1))[:-1]
            held = np.cumsum(np.bincount(place, weight[rows], len(points) + 1))[:-1]
            gain = left**2 / (held + SHRINK) + (total - left)**2 / (mass - held + SHRINK)
            gain[(held < MIN_WEIGHT) | (mass - held < MIN_WEIGHT)] = 0
            if gain.max() > best:
                best, feature[at], threshold[at] = gain.max(), f, points[gain.argmax()]
        node[rows] = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
    leaf = node - inner
    value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + SHRINK)
    return Tree(feature, threshold, value)


def _rising(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores in order with the share of positive labels around each, pooled until it never falls."""
    pools: list[list[float]] = []  # lowest score, positives, examples
    for score, label in sorted(zip(scores.tolist(), labels.tolist(), strict=True)):
        pools.append([score, label, 1])
        while len(pools) > 1 and (pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2] or pools[-2][0] == pools[-1][0]):
            _, positive, n = pools.pop()
            pools[-1][1] += positive
            pools[-1][2] += n
    return np.array([p[0] for p in pools]), np.array([p[1] / (p[2] + 1) for p in pools])


@dataclass
class BoostedTrees:
    base: float
    rate: float
    trees: list[Tree]
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.base + self.rate * sum((tree.predict(x) for tree in self.trees), np.zeros(len(x)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated on examples that the trees have not seen."""
        place = np.searchsorted(self.scores, self.score(x), side="right") - 1
        return np.where(place >= 0, self.probabilities[np.maximum(place, 0)], 0.0)


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, held_out: int = 3) -> BoostedTrees:
    """Fit to features `x` and labels `y` of 0 and 1; every `held_out`-th example only calibrates."""
    kept = np.arange(len(x)) % held_out != 0
    train, labels = x[kept], y[kept].astype(float)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1], method="lower")) for column in train.T]
    share = np.clip(labels.mean(), 0.001, 0.999)
    model = BoostedTrees(float(np.log(share / (1 - share))), rate, [], np.zeros(0), np.zeros(0))
    score = np.full(len(train), model.base)
    for _ in range(rounds):
        probability = 1 / (1 + np.exp(-score))
        tree = _fit_tree(train, cuts, labels - probability, probability * (1 - probability), depth)
        model.trees.append(tree)
        score += rate * tree.predict(train)
    model.scores, model.probabilities = _rising(model.score(x[~kept]), y[~kept].astype(float))
    return model
