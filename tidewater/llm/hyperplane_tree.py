"""A multiway tree of split points that knows how far each point is from its siblings' subtrees.

A vector belongs to the nearest of a node's split points, so hyperplanes part the subtrees.  For
each split point and each subtree beside it the tree keeps the range of their distances.  A search
for vectors whose inner product with a query lies in a window looks for distances in a ring around
the query; subtrees whose ranges cannot meet that ring are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Split points of a node, at most.
WAYS = 16
# Room for rounding, relative to the lengths compared.
SLACK = 1e-6


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (points**2).sum(1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(0, squares))


def _spread_points(vectors: np.ndarray) -> np.ndarray:
    """Different vectors that lie far from each other, each the farthest from those before it."""
    chosen, gap = [0], distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < WAYS and gap.max() > SLACK * np.abs(vectors).max():
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(vectors, vectors[chosen[-1] :][:1])[:, 0])
    return vectors[chosen]


class HyperplaneTree:
    """Built over a sample; its leaves, called cells, tile the whole space."""

    def __init__(self, sample: np.ndarray, cell_rows: int):
        self.points: list[np.ndarray] = []
        # For each node the numbers of its children: nodes from 0, cells as -1, -2, ...
        self.children: list[np.ndarray] = []
        self.cells = 0
        self.root = self._grow(sample, cell_rows)
        shape = (len(self.points), WAYS + 1, WAYS)
        # Ranges of the distances from split point i to subtree j; the last row is squared length.
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)

    def _grow(self, vectors: np.ndarray, cell_rows: int) -> int:
        points = _spread_points(vectors) if len(vectors) > cell_rows else vectors[:1]
        if len(points) < 2:
            self.cells += 1
            return -self.cells
        node = len(self.points)
        self.points.append(points)
        self.children.append(np.zeros(len(points), np.int64))
        nearest = distances(vectors, points).argmin(1)
        for j in range(len(points)):
            self.children[node][j] = self._grow(vectors[nearest == j], cell_rows)
        return node

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node met, with the rows that come by, their distances to its points, and the child they take."""
        todo = [(self.root, np.arange(len(vectors)))] if self.root >= 0 else []
        while todo:
            node, rows = todo.pop()
            apart = distances(vectors[rows], self.points[node])
            nearest = apart.argmin(1)
            yield node, rows, apart, nearest
            todo += [(int(c), rows[nearest == j]) for j, c in enumerate(self.children[node]) if c >= 0 and (nearest == j).any()]

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector, from 0."""
        cells = np.zeros(len(vectors), np.int64)
        for node, rows, _, nearest in self.descend(vectors):
            cells[rows] = -1 - self.children[node][nearest]
        return cells

    def widen(self, vectors: np.ndarray) -> None:
        """Let the ranges cover these vectors too."""
        lengths = (vectors**2).sum(1)
        for node, rows, apart, nearest in self.descend(vectors):
            values = np.column_stack([apart, np.zeros((len(rows), WAYS - apart.shape[1])), lengths[rows]])
            for j in np.unique(nearest):
                own = values[nearest == j]
                self.low[node, :, j] = np.minimum(self.low[node, :, j], own.min(0))
                self.high[node, :, j] = np.maximum(self.high[node, :, j], own.max(0))

    def live(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each query and cell, whether it can hold a vector with an inner product from ``low`` to ``high``."""
        out = np.zeros((len(queries), self.cells), bool)
        lengths = (queries**2).sum(1)
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows, -1 - node] = True
                continue
            ways = len(self.points[node])
            apart = distances(queries[rows], self.points[node])
            for j, child in enumerate(self.children[node]):
                least, most = self.low[node, :, j], self.high[node, :, j]
                if most[-1] < 0:
                    continue
                room = SLACK * (1 + np.sqrt(most[-1]) + np.sqrt(lengths[rows]))
                inner = np.sqrt(np.maximum(0, lengths[rows] + least[-1] - 2 * high[rows])) - room
                outer = np.sqrt(np.maximum(0, lengths[rows] + most[-1] - 2 * low[rows])) + room
                may = ((apart - most[:ways]).max(1) <= outer) & ((least[:ways] - apart).max(1) <= outer) & ((apart + most[:ways]).min(1) >= inner)
                if may.any():
                    todo.append((int(child), rows[may]))
        return out
