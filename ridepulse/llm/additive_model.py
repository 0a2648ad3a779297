"""A generalised additive model with pairwise interactions, for 0/1 labels.

Each feature is cut into bins and owns one table of contributions, one entry per
bin; a few pairs of features own a two-way table.  Boosting visits the features in
turn: a shallow tree over the bins fits what the others leave unexplained and is
added to the feature's table.  A score adds the entries that a row's bins select,
so it can be read off and explained table by table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 64, 12
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 6
RATE, SMOOTHING = 0.15, 5.0


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[
                np.searchsorted(self.pair_edges[i], features[:, i], "right"),
                np.searchsorted(self.pair_edges[j], features[:, j], "right"),
            ]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Best gain of one cut along the last axis, and where."""
    left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left):
        return 0.0, 0
    gain = left**2 / (weight + SMOOTHING) + (g.sum() - left) ** 2 / (h.sum() - weight + SMOOTHING)
    at = int(np.argmax(gain))
    return float(gain[at] - g.sum() ** 2 / (h.sum() + SMOOTHING)), at + 1


def _leaf(g: np.ndarray, h: np.ndarray) -> float:
    return float(g.sum() / (h.sum() + SMOOTHING))


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of ``depth`` cuts over one feature's bins, as a value per bin."""
    gain, at = _cut(g, h)
    if not depth or gain <= 0:
        return np.full(len(g), _leaf(g, h))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut of the first feature and one of the second on each side: gain and values."""
    best = (0.0, np.zeros(g.shape))
    for at in range(1, len(g)):
        out, gain = np.empty(g.shape), 0.0
        for side in (slice(0, at), slice(at, None)):
            gs, hs = g[side].sum(0), h[side].sum(0)
            more, cut = _cut(gs, hs)
            gain += more + gs.sum() ** 2 / (hs.sum() + SMOOTHING)
            out[side, :cut], out[side, cut:] = _leaf(gs[:cut], hs[:cut]), _leaf(gs[cut:], hs[cut:])
        gain -= g.sum() ** 2 / (h.sum() + SMOOTHING)
        if gain > best[0]:
            best = gain, out
    return best


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model; without rows, or with one label only, every score is the (smoothed) share of label 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(base, [], [], [], [], [])
    width = features.shape[1]
    edges = [_edges(features[:, k], BINS) for k in range(width)]
    bins = [np.searchsorted(edges[k], features[:, k], "right") for k in range(width)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(labels), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(width):
            g, h = (np.bincount(bins[k], v, len(tables[k])) for v in slopes())
            step = RATE * _tree(g, h)
            tables[k] += step
            total += step[bins[k]]

    pair_edges = [_edges(features[:, k], PAIR_BINS) for k in range(width)]
    coarse = [np.searchsorted(pair_edges[k], features[:, k], "right") for k in range(width)]

    def pair_step(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(pair_edges[i]) + 1, len(pair_edges[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        return _pair_tree(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in slopes()))

    gains = {pair: pair_step(*pair)[0] for pair in combinations(range(width), 2)}
    pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    pair_tables = [np.zeros((len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)) for i, j in pairs]
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(pairs, pair_tables):
            step = RATE * pair_step(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return AdditiveModel(base, edges, tables, pairs, pair_edges, pair_tables)
