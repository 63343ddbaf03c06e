"""Exact search for vectors by inner product, with a tree of nearest split points.

A node picks some of its vectors as split points and gives each vector to the
nearest one. It stores how near and how far the vectors of every branch are
from every split point. A search asks for inner products within a window, which
is a ring of distances around the query. By the triangle inequality a branch
whose stored range misses that ring, seen from any split point, is left out.
What remains is compared in full in the leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BRANCHES, LEAF = 16, 256
#: Leaves with many equal vectors are compared in slices of this many.
SLICE = 1024
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    rows: np.ndarray  # of a leaf; empty otherwise
    points: np.ndarray | None = None  # split points
    near: np.ndarray | None = None  # [split point, branch]: least distance
    far: np.ndarray | None = None
    norms: np.ndarray | None = None  # [branch]: least and greatest squared length
    branches: list[Node] | None = None


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))


def spread_out(vectors: np.ndarray, number: int) -> np.ndarray:
    """Some of ``vectors``, each far from those before it."""
    sample = vectors[:: max(1, len(vectors) // (3 * number))]
    chosen = [0]
    away = distances(sample, sample[:1])[:, 0]
    while len(chosen) < number and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def grow(vectors: np.ndarray, rows: np.ndarray) -> Node:
    if len(rows) <= LEAF:
        return Node(rows)
    own = vectors[rows]
    points = spread_out(own, BRANCHES)
    away = distances(own, points)
    nearest = away.argmin(1)
    parts = [np.flatnonzero(nearest == k) for k in range(len(points))]
    kept = [k for k, part in enumerate(parts) if len(part)]
    if len(kept) < 2:  # equal vectors
        return Node(rows)
    parts = [parts[k] for k in kept]
    squares = (own * own).sum(1)
    return Node(
        rows[:0], points[kept],
        np.array([away[part][:, kept].min(0) for part in parts]).T,
        np.array([away[part][:, kept].max(0) for part in parts]).T,
        np.array([[squares[part].min(), squares[part].max()] for part in parts]),
        [grow(vectors, rows[part]) for part in parts],
    )


class Search:
    """The best vectors for each query and window, by inner product and then by place.

    ``low`` and ``high`` hold the windows as [query, window], both ends
    included. Vectors are integers, and ``ids`` ascend. A query takes only
    vectors of its own label, itself left out, or (``same`` false) of others.
    """

    def __init__(self, vectors, ids, labels, queries, query_ids, query_labels, low, high, number, same):
        self.v, self.ids, self.labels = vectors.astype(np.float64), ids, labels
        self.q, self.query_ids, self.query_labels = queries.astype(np.float64), query_ids, query_labels
        self.low, self.high = low.astype(np.float64), high.astype(np.float64)
        self.number, self.same = number, same
        self.squares = (self.q * self.q).sum(1)
        largest = max(np.abs(self.v).max(initial=0), np.abs(self.q).max(initial=0))
        if largest**2 * self.v.shape[1] * (len(ids) + 1) >= 2**62 or largest**2 * self.v.shape[1] >= 2**53:
            raise ValueError("vector components are too large for exact scores")
        #: A score and the place of its vector as one number; greater is better, and no two are equal.
        self.best = np.full((*self.low.shape, number), NONE)
        self.home: dict[int, np.ndarray] = {}

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Found vectors as query, window, place and score."""
        tree = grow(self.v, np.arange(len(self.v)))
        everyone = np.arange(len(self.q))
        self.go_home(tree, everyone)
        self.visit(tree, everyone)
        query, window, _ = found = np.nonzero(self.best > NONE)
        score, back = np.divmod(self.best[found], len(self.v))
        return query, window, len(self.v) - 1 - back, score

    def go_home(self, node: Node, queries: np.ndarray) -> None:
        """Compare each query with the leaf where it belongs itself, for a first bound."""
        if not len(queries):
            return
        if node.branches is None:
            self.home[id(node)] = queries
            self.compare(node.rows, queries)
            return
        nearest = distances(self.q[queries], node.points).argmin(1)
        for k, branch in enumerate(node.branches):
            self.go_home(branch, queries[nearest == k])

    def visit(self, node: Node, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if node.branches is None:
            self.compare(node.rows, np.setdiff1d(queries, self.home.get(id(node), ()), assume_unique=True))
            return
        away = distances(self.q[queries], node.points)
        for k, branch in enumerate(node.branches):
            self.visit(branch, queries[self.meets(node, k, queries, away)])

    def meets(self, node: Node, k: int, queries: np.ndarray, away: np.ndarray) -> np.ndarray:
        """Whether a branch can hold vectors within the windows that are still open."""
        own = self.squares[queries]
        outer = own + node.norms[k, 1] - 2 * self.low[queries].min(1)
        inner = own + node.norms[k, 0] - 2 * self.high[queries].max(1)
        slack = 1e-6 * (1 + away.max(1) + np.sqrt(own))  # for rounding
        ring_end = np.sqrt(np.maximum(outer, 0)) + slack
        ring_start = np.sqrt(np.maximum(inner, 0)) - slack
        apart = (away - ring_end[:, None] > node.far[:, k]) | (away + ring_end[:, None] < node.near[:, k])
        inside = away + node.far[:, k] < ring_start[:, None]
        return (outer >= -slack) & ~(apart | inside).any(1)

    def compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        for start in range(0, len(rows) if len(queries) else 0, SLICE):
            part = rows[start : start + SLICE]
            scores = self.q[queries] @ self.v[part].T
            fits = self.query_labels[queries, None] == self.labels[part]
            fits = fits & (self.query_ids[queries, None] != self.ids[part]) if self.same else ~fits
            keys = scores.astype(np.int64) * len(self.v) + (len(self.v) - 1 - part)
            for w in range(self.low.shape[1]):
                inside = fits & (scores >= self.low[queries, w, None]) & (scores <= self.high[queries, w, None])
                some = inside.any(1)
                if not some.any():
                    continue
                own = queries[some]
                both = np.concatenate([self.best[own, w], np.where(inside[some], keys[some], NONE)], 1)
                top = np.partition(both, both.shape[1] - self.number, 1)[:, -self.number :]
                self.best[own, w] = top
                full = top.min(1) > NONE
                self.low[own[full], w] = np.maximum(self.low[own[full], w], top[full].min(1) // len(self.v))
