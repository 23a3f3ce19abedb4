"""Gradient-boosted decision trees for small tables of features, with logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Tree = tuple  # (feature, threshold, left, right), or (value,) for a leaf


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float) -> Tree:
    total, mass = gradient.sum(), weight.sum()
    best, split = 1e-6, None
    if depth:
        for feature in range(x.shape[1]):
            values, place = np.unique(x[:, feature], return_inverse=True)
            if len(values) < 2:
                continue
            left = np.cumsum(np.bincount(place, gradient))[:-1]
            under = np.cumsum(np.bincount(place, weight))[:-1]
            gain = left**2 / (under + ridge) + (total - left) ** 2 / (mass - under + ridge) - total**2 / (mass + ridge)
            if gain.max() > best:
                best, at = gain.max(), int(gain.argmax())
                split = feature, float(values[at] + values[at + 1]) / 2
    if split is None:
        return (float(total / (mass + ridge)),)
    low = x[:, split[0]] <= split[1]
    return (*split, *(_grow(x[side], gradient[side], weight[side], depth - 1, ridge) for side in (low, ~low)))


def _values(tree: Tree, x: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    low = x[:, tree[0]] <= tree[1]
    out = np.empty(len(x))
    out[low], out[~low] = _values(tree[2], x[low]), _values(tree[3], x[~low])
    return out


@dataclass
class BoostedTrees:
    trees: list[Tree]
    start: float
    rate: float

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, n: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, ridge: float = 1.0
    ) -> BoostedTrees:
        """Fitted to labels `y` of 0 and 1, row i counting `n[i]` times. Without rows of both labels it predicts the share of ones."""
        share = ((n * y).sum() + 0.5) / (n.sum() + 1)
        model = cls([], float(np.log(share / (1 - share))), rate)
        if 0 < y.sum() < len(y):
            odds = np.full(len(y), model.start)
            for _ in range(trees):
                p = 1 / (1 + np.exp(-odds))
                model.trees.append(_grow(x, n * (y - p), n * p * (1 - p), depth, ridge))
                odds += rate * _values(model.trees[-1], x)
        return model

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        odds = self.start + self.rate * sum((_values(t, x) for t in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-odds))
