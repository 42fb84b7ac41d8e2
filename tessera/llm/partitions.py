"""A learned partition of vectors: balanced parts of a neighbour graph, and a classifier that finds them.

Fitted on a bounded sample with array operations. The classifier then sends any vector
to the parts where its neighbours most likely lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Neighbours that a vector is tied to in the graph.
TIES = 16


def neighbour_graph(vectors: np.ndarray, ties: int = TIES) -> np.ndarray:
    """For each vector the row numbers of the others with the largest inner product."""
    n = len(vectors)
    ties = min(ties, n - 1)
    found = np.empty((n, ties), dtype=np.int64)
    for start in range(0, n, 512):
        scores = vectors[start : start + 512] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        found[start : start + 512] = np.argpartition(-scores, ties - 1, axis=1)[:, :ties]
    return found


def _halve(a: np.ndarray, b: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Split ``n`` nodes into halves that few of the edges ``a``-``b`` join: True for one half.

    The halves are cut at the median of the graph's slowest-varying vector, then nodes that
    gain most change sides in pairs, which keeps the halves equal.
    """
    degree = np.bincount(a, minlength=n) + np.bincount(b, minlength=n)
    scale = 1 / np.sqrt(np.maximum(degree, 1))
    flat = np.sqrt(np.maximum(degree, 1))
    flat /= np.linalg.norm(flat)
    x = rng.standard_normal(n)
    for _ in range(80):
        y = scale * x
        x = x + scale * (np.bincount(a, y[b], n) + np.bincount(b, y[a], n))
        x -= flat * (flat @ x)
        x /= np.linalg.norm(x) + 1e-300
    side = np.zeros(n, dtype=bool)
    side[np.argsort(x * scale, kind="stable")[n // 2 :]] = True
    for _ in range(12):
        apart = np.where(side[a] != side[b], 1.0, -1.0)
        gain = np.bincount(a, apart, n) + np.bincount(b, apart, n)
        one, other = np.flatnonzero(side), np.flatnonzero(~side)
        one, other = one[np.argsort(-gain[one], kind="stable")], other[np.argsort(-gain[other], kind="stable")]
        pairs = min(len(one), len(other))
        worth = int((gain[one[:pairs]] + gain[other[:pairs]] > 2).sum()) // 2
        if not worth:
            break
        side[one[:worth]], side[other[:worth]] = False, True
    return side


def balanced_parts(graph: np.ndarray, depth: int, seed: int = 0) -> np.ndarray:
    """Deal the nodes into 2**depth equal parts, halving the graph again and again."""
    n, rng = len(graph), np.random.default_rng(seed)
    a, b = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    part = np.zeros(n, dtype=np.int64)
    for _ in range(depth):
        inside = part[a] == part[b]
        a, b = a[inside], b[inside]
        new = part * 2
        for p in np.unique(part):
            nodes = np.flatnonzero(part == p)
            place = np.full(n, -1)
            place[nodes] = np.arange(len(nodes))
            own = part[a] == p
            new[nodes] += _halve(place[a[own]], place[b[own]], len(nodes), rng)
        part = new
    return part


@dataclass
class Router:
    """A softmax classifier with one hidden layer: the chance of each part for a vector."""

    hidden: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        score = np.maximum(vectors @ self.hidden + self.shift, 0) @ self.out + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    @classmethod
    def fit(cls, vectors: np.ndarray, targets: np.ndarray, width: int = 256, epochs: int = 30, seed: int = 0) -> Router:
        """Learn ``targets``, each vector's distribution over parts, by Adam steps on cross-entropy."""
        rng = np.random.default_rng(seed)
        n, d = vectors.shape
        weights = [
            rng.standard_normal((d, width)).astype(np.float32) * (2 / d) ** 0.5 / (np.abs(vectors).mean() * d**0.5 + 1e-9),
            np.zeros(width, np.float32),
            rng.standard_normal((width, targets.shape[1])).astype(np.float32) * (1 / width) ** 0.5 * 0.1,
            np.zeros(targets.shape[1], np.float32),
        ]
        weights = [w.astype(np.float32) for w in weights]
        mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step, batch = 0, 256
        total = max(1, epochs * -(-n // batch))
        for _ in range(epochs):
            order = rng.permutation(n)
            for start in range(0, n, batch):
                some = order[start : start + batch]
                x, want = vectors[some], targets[some]
                inner = x @ weights[0] + weights[1]
                active = np.maximum(inner, 0)
                score = active @ weights[2] + weights[3]
                chance = np.exp(score - score.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                off = (chance - want) / len(some)
                back = (off @ weights[2].T) * (inner > 0)
                slopes = [x.T @ back, back.sum(axis=0), active.T @ off, off.sum(axis=0)]
                step += 1
                pace = 0.004 * (1 - step / total) + 1e-5
                for w, m, v, g in zip(weights, mean, spread, slopes, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return cls(*weights)


def fit_router(sample: np.ndarray, depth: int, seed: int = 0) -> Router:
    """Partition the sample's neighbour graph into 2**depth parts and learn where neighbours lie."""
    sample = sample.astype(np.float32)
    graph = neighbour_graph(sample)
    part = balanced_parts(graph, depth, seed)
    targets = np.zeros((len(sample), 2**depth), dtype=np.float32)
    np.add.at(targets, (np.repeat(np.arange(len(sample)), graph.shape[1]), part[graph].ravel()), 1)
    targets[np.arange(len(sample)), part] += 1
    return Router.fit(sample, targets / targets.sum(axis=1, keepdims=True), seed=seed)
