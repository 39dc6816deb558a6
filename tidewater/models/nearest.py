"""The nearest of many centres, by matrix products in numpy.

Centres are gathered around a few pivots.  By the triangle inequality, a point need not look at a group
whose pivot lies farther off than the nearest centre found so far and the group's radius together.  What
is left is compared by blocked matrix products; their rounding is allowed for, and the few centres that
may be the nearest are then measured exactly, so ties go to the lower index as with any other method.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Points compared at a time.
BLOCK_POINTS = 4_096


def _exact(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances row by row, the coordinates added up from first to last."""
    total = np.zeros(len(points))
    for j in range(points.shape[1]):
        total += (points[:, j] - centres[:, j]) ** 2
    return total


class Centres:
    """Centres to be searched; ``compared`` counts the distances computed so far."""

    def __init__(self, centres: Sequence[Sequence[float]]):
        self.centres = np.array(centres, float)
        self.squares = (self.centres**2).sum(1)
        count = int(np.ceil(np.sqrt(len(self.centres))))
        self.pivots = np.linspace(0, len(self.centres) - 1, count).astype(int)
        own = np.concatenate([((self.centres[i : i + 1_000, None] - self.centres[self.pivots]) ** 2).sum(2).argmin(1) for i in range(0, len(self.centres), 1_000)])
        self.groups = [np.flatnonzero(own == g) for g in range(count)]
        reach = np.sqrt(((self.centres - self.centres[self.pivots][own]) ** 2).sum(1)) * (1 + 1e-9)
        self.radius = np.array([reach[g].max(initial=0) for g in self.groups])
        self.compared = 0

    def _products(self, points: np.ndarray, squares: np.ndarray, which: np.ndarray) -> np.ndarray:
        self.compared += len(points) * len(which)
        return squares[:, None] - 2 * points @ self.centres[which].T + self.squares[which]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The squared distance to, and index of, each point's nearest centre (ties: lower)."""
        parts = [self._block(points[i : i + BLOCK_POINTS]) for i in range(0, len(points), BLOCK_POINTS)]
        if not parts:
            return np.zeros(0), np.zeros(0, int)
        return np.concatenate([d for d, _ in parts]), np.concatenate([c for _, c in parts])

    def _block(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index = np.zeros(len(points), int)
        # A point with an infinite or missing coordinate is as far from one centre as from any other.
        rows = np.flatnonzero(np.isfinite((points**2).sum(1)))
        some = points[rows]
        squares = (some**2).sum(1)
        # More than the rounding error of a product.
        slack = (4 * points.shape[1] + 16) * np.finfo(float).eps * (np.sqrt(squares) + np.sqrt(self.squares.max())) ** 2
        to_pivots = self._products(some, squares, self.pivots)
        best, home = to_pivots.min(1), to_pivots.argmin(1)
        pivot_distance = np.sqrt(np.maximum(to_pivots - slack[:, None], 0))
        at, centre, found = [], [], []
        for own_group in (True, False):
            for g, members in enumerate(self.groups):
                near = pivot_distance[:, g] - self.radius[g] <= np.sqrt(np.maximum(best, 0) + slack)
                ask = np.flatnonzero(near & ((home == g) == own_group))
                if len(ask) and len(members):
                    distance = self._products(some[ask], squares[ask], members)
                    best[ask] = np.minimum(best[ask], distance.min(1))
                    i, j = np.nonzero(distance <= (best[ask] + 2 * slack[ask])[:, None])
                    at.append(ask[i])
                    centre.append(members[j])
                    found.append(distance[i, j])
        if len(rows):
            at, centre, found = np.concatenate(at), np.concatenate(centre), np.concatenate(found)
            keep = found <= best[at] + 2 * slack[at]
            at, centre = at[keep], centre[keep]
            order = np.lexsort([centre, _exact(some[at], self.centres[centre]), at])
            first = order[np.unique(at[order], return_index=True)[1]]
            index[rows[at[first]]] = centre[first]
        return _exact(points, self.centres[index]), index


def nearest_of_many(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """``struct(d, c)``: squared distance to, and index of, the nearest centre (ties: lower).

    A point that is null, or has a null coordinate, gets a null distance and index 0.
    """
    search = Centres(centres)
    width = search.centres.shape[1]

    @F.arrow_udf("struct<d:double,c:int>")
    def nearest(points: pa.Array) -> pa.Array:
        values = points.fill_null([None] * width).flatten()
        numbers = values.to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
        missing = values.is_null().to_numpy(zero_copy_only=False).reshape(-1, width).any(1)
        distance, index = search.nearest(numbers)
        return pa.StructArray.from_arrays([pa.array(distance, mask=missing), pa.array(index, pa.int32())], ["d", "c"])

    return nearest(features)
