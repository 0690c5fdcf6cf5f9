"""Vectorized exact nearest-neighbour search in a codebook using Orchard's method (1991).

By the triangle inequality, if a point is at distance d from its current best entry, no entry more than 2d from that
entry can be closer. The search therefore scans only a prefix of the best entry's neighbour list, and switches lists
whenever it finds a better entry. All distances are integer squared distances, so there is no rounding error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class NearestEntries(NamedTuple):
    """Each point's nearest entry and squared distance, and the total number of distance computations."""

    entries: np.ndarray
    distances: np.ndarray
    n_measured: int


class OrchardIndex:
    """Index over a codebook (one entry per row) that stores each entry's `neighbours` sorted by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        distances = np.array([_squared_norms(entries - entry) for entry in entries])
        self.neighbours = np.argsort(distances, axis=1, kind="stable")
        # Append a sentinel distance to each list so that the scan always terminates.
        self.gaps = np.pad(
            np.sort(distances, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.iinfo(np.int64).max,
        )

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find the nearest entry for each point, breaking ties by lowest index."""
        best = self._first_guess(points)
        distances = _squared_norms(points - self.entries[best])
        n_measured = len(points)
        active = np.arange(len(points))
        cursors = np.zeros(len(points), int)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[active, best] = True
        # The bound is inclusive because an entry at exactly twice the distance may tie.
        while len(
            active := active[
                self.gaps[best[active], cursors[active]] <= 4 * distances[active]
            ]
        ):
            candidates = self.neighbours[best[active], cursors[active]]
            cursors[active] += 1

            unvisited = ~visited[active, candidates]
            rows = active[unvisited]
            candidates = candidates[unvisited]
            visited[rows, candidates] = True
            candidate_distances = _squared_norms(
                points.take(rows, axis=0) - self.entries.take(candidates, axis=0)
            )
            n_measured += len(rows)

            is_better = candidate_distances < distances[rows] + (
                candidates < best[rows]
            )
            rows = rows[is_better]
            best[rows], distances[rows], cursors[rows] = (
                candidates[is_better],
                candidate_distances[is_better],
                0,
            )
        return NearestEntries(best, distances, n_measured)

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Pick an initial entry adjacent to each point along the codebook axis with the largest range."""
        axis = np.ptp(self.entries, axis=0).argmax()
        order = np.argsort(self.entries[:, axis])
        return order[np.searchsorted(self.entries[order[:-1], axis], points[:, axis])]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
