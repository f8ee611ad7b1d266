"""A small gradient-boosted tree classifier for tables that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Tree:
    """A complete binary tree: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray, depth: int) -> np.ndarray:
        at = np.zeros(len(x), np.int64)
        for _ in range(depth):
            at = 2 * at + 1 + (x[np.arange(len(x)), self.feature[at]] > self.threshold[at])
        return self.value[at]


@dataclass
class Boosting:
    """Logistic loss, Newton leaf values and exact splits over the cut points of each feature."""

    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    ridge: float = 1.0
    base: float = 0.0
    grown: list[Tree] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> Boosting:
        """Each row stands for ``weight`` equal ones; ``cuts`` has the ascending cut points of each feature."""
        share = ((y * weight).sum() + 1) / (weight.sum() + 2)
        self.base = float(np.log(share / (1 - share)))
        margin = np.full(len(y), self.base)
        for _ in range(self.trees if len(np.unique(y)) > 1 else 0):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(x, weight * (y - p), weight * p * (1 - p), cuts)
            margin += tree.predict(x, self.depth)
            self.grown.append(tree)
        return self

    def _grow(self, x: np.ndarray, pull: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> Tree:
        size = 2 ** (self.depth + 1) - 1
        tree = Tree(np.zeros(size, np.int64), np.full(size, np.inf), np.zeros(size))
        members = {0: np.arange(len(x))}
        for node in range(size):
            rows = members.pop(node, np.zeros(0, np.int64))
            total, mass = pull[rows].sum(), weight[rows].sum() + self.ridge
            tree.value[node] = self.rate * total / mass
            if 2 * node + 2 >= size or not len(rows):
                continue
            best = (1e-9, 0, np.inf)
            for j, points in enumerate(cuts):
                place = np.searchsorted(points, x[rows, j], "left")
                left = np.cumsum(np.bincount(place, pull[rows], len(points) + 1))[:-1]
                left_mass = np.cumsum(np.bincount(place, weight[rows], len(points) + 1))[:-1]
                gain = left**2 / (left_mass + self.ridge) + (total - left) ** 2 / (mass - left_mass) - total**2 / mass
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), j, points[gain.argmax()])
            tree.feature[node], tree.threshold[node] = best[1:]
            right = x[rows, best[1]] > best[2]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
        return tree

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        margin = np.full(len(x), self.base)
        for tree in self.grown:
            margin += tree.predict(x, self.depth)
        return 1 / (1 + np.exp(-margin))


def precise_threshold(scores: np.ndarray, y: np.ndarray, weight: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the rows, counted by ``weight``, are class 1; above 1 if there is none."""
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum((y * weight)[order]) / np.cumsum(weight[order])
    last = np.append(np.diff(scores[order]) != 0, True)  # rows with equal scores are taken together
    good = np.flatnonzero((share >= precision) & last) if len(y) else []
    return float(scores[order][good[-1]]) if len(good) else 2.0
