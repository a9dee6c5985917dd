"""Gradient-boosted trees for two classes, with monotonic constraints, in numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth. Node ``i`` has the children ``2i + 1`` (at most the threshold) and
    ``2i + 2``; ``feature`` and ``threshold`` are trees x inner nodes, ``value`` is trees x leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row, all trees being walked level by level at once."""
        inner = self.feature.shape[1]
        trees = np.arange(len(self.feature))
        out = np.full(len(rows), self.start)
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                right = part[np.arange(len(part))[:, None], self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            out[at:at + 4096] += self.value[trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-out))


def fit(rows: np.ndarray, labels: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
        bins: int = 64, least_weight: float = 5.0, penalty: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1 under the logistic loss.

    ``monotonic`` has +1 for a feature whose growth must never lower the score, -1 for the opposite, 0 for free ones. A split
    against its constraint is not made, and leaves on either side of a constrained one keep to their side of its middle."""
    n, width = rows.shape
    inner, leaves = 2 ** depth - 1, 2 ** depth
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if n else np.zeros((width, bins - 1))
    binned = np.array([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)]).reshape(width, n)
    share = (labels.sum() + 0.5) / (n + 1)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)),
                  float(np.log(share / (1 - share))))
    score = np.full(n, model.start)
    for tree in range(trees if n else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        low, high = np.full(2 * leaves - 1, -np.inf), np.full(2 * leaves - 1, np.inf)
        for level in range(depth):
            first, size = 2 ** level - 1, 2 ** level
            best = np.zeros(size)
            split = np.full((size, 2), -1)
            for f in range(width):
                cell = (node - first) * bins + binned[f]
                g = np.bincount(cell, slope, size * bins).reshape(size, bins).cumsum(1)
                h = np.bincount(cell, bend, size * bins).reshape(size, bins).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                bounds = low[first:first + size, None], high[first:first + size, None]
                left, right = np.clip(g / (h + penalty), *bounds), np.clip(rest_g / (rest_h + penalty), *bounds)
                whole = np.clip(g[:, -1:] / (h[:, -1:] + penalty), *bounds)

                def gained(g: np.ndarray, h: np.ndarray, value: np.ndarray) -> np.ndarray:
                    return g * value - (h + penalty) * value ** 2 / 2

                gain = gained(g, h, left) + gained(rest_g, rest_h, right) - gained(g[:, -1:], h[:, -1:], whole)
                gain[(h < least_weight) | (rest_h < least_weight) | (monotonic[f] * (right - left) < 0)] = 0
                gain[:, -1] = 0
                top = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(size), top] > best + 1e-9)
                best[better] = gain[better, top[better]]
                split[better] = np.column_stack([np.full(len(better), f), top[better]])
                for k in better:
                    at = first + k
                    middle = (left[k, top[k]] + right[k, top[k]]) / 2
                    for child, side in ((2 * at + 1, 1), (2 * at + 2, -1)):
                        low[child], high[child] = low[at], high[at]
                        if monotonic[f] * side > 0:
                            high[child] = min(high[at], middle)
                        elif monotonic[f] * side < 0:
                            low[child] = max(low[at], middle)
            right = np.zeros(n, bool)
            for k, (f, cut) in enumerate(split):
                at = first + k
                if f < 0:  # all go left
                    low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
                    continue
                model.feature[tree, at], model.threshold[tree, at] = f, cuts[f, cut]
                here = node == at
                right[here] = binned[f][here] > cut
            node = 2 * node + 1 + right
        g, h = np.bincount(node - inner, slope, leaves), np.bincount(node - inner, bend, leaves)
        model.value[tree] = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        score += model.value[tree][node - inner]
    return model
