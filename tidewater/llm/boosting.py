"""Gradient-boosted trees for small integer features, fitted on examples that
may lie on many machines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

BINS = 16
#: Slopes are added up as whole multiples of this, which makes sums exact: the
#: order and grouping of examples do not matter.
UNIT = 2.0**-20


class Examples(NamedTuple):
    """Feature vectors, and how often each was seen as negative and as positive."""

    x: np.ndarray
    negative: np.ndarray
    positive: np.ndarray

    def counts(self) -> np.ndarray:
        return np.array([self.negative.sum(), self.positive.sum()])


class BoostedTrees:
    """Binary classifier: complete trees of one depth, added by Newton steps.

    Features are integers from 0 to ``BINS - 1``.  Every node splits on
    ``feature <= bin``, the pair with the largest gain; a node without any gain
    sends all rows left.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, smooth: float = 1.0):
        self.trees, self.depth, self.rate, self.smooth = trees, depth, rate, smooth
        self.start = 0.0
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _sums(self, features: np.ndarray, bins: np.ndarray, level: int, examples: Examples) -> np.ndarray:
        """Slopes and curves by node of ``level``, feature and bin, in units."""
        x, p, count = examples.x, self.predict(examples.x), examples.negative + examples.positive
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(level):
            node = 2 * node + 1 + (x[rows, features[node]] > bins[node])
        node -= 2**level - 1
        parts = [np.rint(v / UNIT) for v in (examples.positive - count * p, count * p * (1 - p))]
        return np.array([[np.bincount(node * BINS + x[:, f], part, 2**level * BINS) for f in range(x.shape[1])] for part in parts]).reshape(
            2, x.shape[1], 2**level, BINS).swapaxes(1, 2)

    def _split(self, g: np.ndarray, h: np.ndarray) -> tuple[int, int]:
        """The best feature and bin, from slopes and curves summed up to each bin."""
        whole = g[0, -1] ** 2 / (h[0, -1] + self.smooth)
        gain = g**2 / (h + self.smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smooth) - whole
        feature, at = divmod(int(np.argmax(gain[:, :-1])), BINS - 1)
        return (feature, at) if gain[feature, at] > 1e-6 else (0, BINS)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        examples = Examples(x, 1 - y, y)
        return self.grow(lambda look: look(examples))

    def grow(self, total: Callable[[Callable[[Examples], np.ndarray]], np.ndarray]) -> BoostedTrees:
        """Fits the trees.  ``total`` applies a function to all examples, in any
        number of parts, and adds up the results."""
        negative, positive = total(Examples.counts)
        self.start = float(np.log((positive + 1) / (negative + 1)))
        for _ in range(self.trees):
            features, bins = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, BINS)
            for level in range(self.depth):
                sums = np.cumsum(total(partial(self._sums, features, bins, level)) * UNIT, axis=-1)
                leaves = []
                for at, (g, h) in enumerate(zip(*sums), 2**level - 1):
                    features[at], bins[at] = feature, least = self._split(g, h)
                    left = np.array([g[feature, min(least, BINS - 1)], h[feature, min(least, BINS - 1)]])
                    leaves += [left, np.array([g[0, -1], h[0, -1]]) - left]
            slope, curve = np.array(leaves).T
            self.fitted.append((features, bins, self.rate * slope / (curve + self.smooth)))
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of the positive class."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for features, bins, values in self.fitted:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > bins[node])
            total += values[node - len(features)]
        return 1 / (1 + np.exp(-total))
