"""Small decision trees over numeric features, fitted with numpy on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Node:
    """Rows with ``feature`` at or below ``cut`` go ``low``, others ``high``; a leaf has neither."""

    share: float
    feature: int = -1
    cut: float = 0.0
    low: Node | None = None
    high: Node | None = None


def _best_cut(values: np.ndarray, labels: np.ndarray, least: int) -> tuple[float, float]:
    """The cut of one feature with the lowest summed label variance, and that sum."""
    order = np.argsort(values, kind="stable")
    v, y = values[order], labels[order].astype(float)
    n = len(v)
    ahead = np.cumsum(y)[:-1]
    k = np.arange(1, n)
    behind = ahead[-1] + y[-1] - ahead
    spread = ahead * (1 - ahead / k) + behind * (1 - behind / (n - k))
    spread[(v[1:] <= v[:-1]) | (k < least) | (n - k < least)] = np.inf
    best = int(np.argmin(spread))
    return float((v[best] + v[best + 1]) / 2), float(spread[best])


def grow(
    rows: np.ndarray, labels: np.ndarray, depth: int, tried: int, rng: np.random.Generator, least: int = 5
) -> Node:
    """A tree that tries ``tried`` random features at each node and keeps ``least`` rows in each leaf."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0) or len(labels) < 2 * least:
        return Node(share)
    features = rng.choice(rows.shape[1], min(tried, rows.shape[1]), replace=False)
    cuts = [(*_best_cut(rows[:, f], labels, least), int(f)) for f in features]
    cut, spread, feature = min(cuts, key=lambda c: c[1])
    if not np.isfinite(spread):
        return Node(share)
    low = rows[:, feature] <= cut
    return Node(
        share,
        feature,
        cut,
        grow(rows[low], labels[low], depth - 1, tried, rng, least),
        grow(rows[~low], labels[~low], depth - 1, tried, rng, least),
    )


def grow_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, tried: int, seed: int = 5, least: int = 5
) -> list[Node]:
    """Trees on rows drawn with replacement."""
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        drawn = rng.integers(0, len(labels), len(labels))
        forest.append(grow(rows[drawn], labels[drawn], depth, tried, rng, least))
    return forest


def forest_share(forest: list[Node], rows: np.ndarray) -> np.ndarray:
    """The mean over the trees of the positive share in each row's leaf."""
    total = np.zeros(len(rows))

    def fill(node: Node, chosen: np.ndarray) -> None:
        if node.low is None or not len(chosen):
            total[chosen] += node.share
            return
        low = rows[chosen, node.feature] <= node.cut
        fill(node.low, chosen[low])
        fill(node.high, chosen[~low])

    for tree in forest:
        fill(tree, np.arange(len(rows)))
    return total / max(1, len(forest))
