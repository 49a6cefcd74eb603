"""Gradient-boosted trees for small tables of numbers.

Every tree asks the same question of all rows on a level, so a tree is a short
list of (column, threshold) and a table of leaf values, and scoring is a few
array operations for any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    bias: float
    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.bias)
        for questions, values in self.trees:
            leaf = np.zeros(len(rows), dtype=np.int64)
            for column, threshold in questions:
                leaf = leaf * 2 + (rows[:, column] > threshold)
            total += values[leaf]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, ridge: float = 2.0) -> BoostedTrees:
    """Fit to 0/1 labels by Newton steps on the logistic loss; needs both labels."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1], method="lower")) for c in rows.T]
    binned = [np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)]
    share = labels.mean()
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    total = np.full(len(rows), model.bias)
    for _ in range(trees):
        guess = 1 / (1 + np.exp(-total))
        pull, weight = labels - guess, guess * (1 - guess)
        leaf = np.zeros(len(rows), dtype=np.int64)
        questions = []
        for level in range(depth):
            best = (-1.0, 0, 0)
            for column, (bins, cut) in enumerate(zip(binned, cuts)):
                shape = (1 << level, BINS)
                low, low_weight = (np.bincount(leaf * BINS + bins, w, 1 << level << 6).reshape(shape).cumsum(axis=1) for w in (pull, weight))
                high, high_weight = low[:, -1:] - low, low_weight[:, -1:] - low_weight
                gain = (low**2 / (low_weight + ridge) + high**2 / (high_weight + ridge)).sum(axis=0)[: len(cut)]
                at = int(gain.argmax())
                best = max(best, (float(gain[at]), column, at))
            _, column, at = best
            questions.append((column, float(cuts[column][at])))
            leaf = leaf * 2 + (binned[column] > at)
        values = rate * np.bincount(leaf, pull, 1 << depth) / (np.bincount(leaf, weight, 1 << depth) + ridge)
        model.trees.append((questions, values))
        total += values[leaf]
    return model
